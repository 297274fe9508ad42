"""Exact top-k inner-product search over integer vectors.

Vectors are cut into segments.  The means and deviations of the segments bound how
close two vectors can be, and so how large their inner product can get:
the product of two segments of length n is at most n * (mean * mean + dev * dev).
Each candidate is bounded with few segments first, then with more, and only the
pairs that may still enter a query's best k are computed in full.

Queries are searched in blocks of bounded size.  A block goes to every task, each
task keeps the best k of its own candidates, and these few rows are merged.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.session import run_dir
from tripline.sources.tables import read_table

K = 5
SCALE = 256
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 2048
RESOLUTIONS = (1, 4, 16)
# Below one in so many, pairs are multiplied singly.
FEW_PAIRS = 32
# Sums of whole numbers up to here are exact in floating point.
EXACT_FLOATS = 2.0 ** 52
PARTIAL = "query_id long, vec_id long, score long"


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of `vectors` from above."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    return np.hstack([np.column_stack((p.mean(1), p.std(1))) * np.sqrt(p.shape[1]) for p in parts])


def products(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of the rows of `left` with those of `right`, as a matrix; -inf for pairs that are not `wanted`.

    One matrix product takes less time than single pairs do, unless these are few.
    """
    if np.count_nonzero(wanted) * FEW_PAIRS > wanted.size:
        return np.where(wanted, left @ right.T, -np.inf)
    found = np.full(wanted.shape, -np.inf)
    at, other = np.nonzero(wanted)
    found[at, other] = np.einsum("ij,ij->i", left[at], right[other])
    return found


class BestMatches:
    """The best k candidates so far of each query in a block of equally long vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floats = vectors.astype(float)
        self.norms = np.sqrt((self.floats ** 2).sum(1))
        self.features = [segment_features(self.floats, n) for n in RESOLUTIONS]
        self.found = np.empty((0, 3), np.int64)  # query's position, score, candidate's id
        self.least = np.full(len(ids), -np.inf)

    def survivors(self, floats: np.ndarray, largest: float) -> np.ndarray:
        """Which pairs of query and candidate no resolution rules out, as a matrix; `largest` bounds their products."""
        # Bounds are rounded sums, so they get a margin far above the rounding error.
        least = self.least[:, None] - 1e-9 * (1 + largest)
        possible = np.ones((len(self.ids), len(floats)), bool)
        for own, segments in zip(self.features, RESOLUTIONS):
            possible &= products(own, segment_features(floats, segments), possible) >= least
        return possible

    def reached(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A score that k candidates of each query reach, so that none below it has to be sorted."""
        different = np.unique(ids, return_index=True)[1]
        if len(different) < self.k or np.isfinite(self.least).all():
            return self.least
        return np.maximum(self.least, np.partition(scores[:, different], -self.k)[:, -self.k])

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floats = vectors.astype(float)
        largest = self.norms.max() * np.sqrt((floats ** 2).sum(1)).max()
        possible = self.survivors(floats, largest) & (self.ids[:, None] != ids)
        if largest < EXACT_FLOATS:
            scores = products(self.floats, floats, possible)
            possible &= scores >= self.reached(scores, ids)[:, None]
        else:
            scores = self.vectors @ vectors.T
        query, row = np.nonzero(possible)
        scores = scores[query, row].astype(np.int64)
        found = np.vstack((self.found, np.column_stack((query, scores, ids[row]))))
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        found = found[np.r_[True, (found[1:] != found[:-1]).any(1)][:len(found)]]  # a repeated row counts once
        first = np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[np.arange(len(found)) - first < self.k]
        counts = np.bincount(self.found[:, 0], minlength=len(self.ids))
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.least[full] = self.found[last[full], 1]


def by_length(ids, vectors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors grouped by their number of components, as arrays."""
    lengths = np.array([len(v) for v in vectors])
    ids = np.asarray(ids, np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), ids[at], np.array([vectors[i] for i in at], np.int64).reshape(len(at), length)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the components as integers; rows with null or non-finite components are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    integers = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    return vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(sound).select(
        F.col("vec_id").cast("long"), integers.alias("vector"))


def search_block(candidates: DataFrame, queries: list, k: int) -> DataFrame:
    """Each task's best k candidates for a bounded list of queries."""
    shared = candidates.sparkSession.sparkContext.broadcast(
        {length: (ids, vectors) for length, ids, vectors in by_length([q.vec_id for q in queries], [q.vector for q in queries])})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {length: BestMatches(*block, k) for length, block in shared.value.items()}
        for batch in batches:
            for length, ids, vectors in by_length(batch.vec_id, batch.vector.tolist()):
                for at in range(0, len(ids) if length in best else 0, CANDIDATE_BLOCK):
                    best[length].add(ids[at:at + CANDIDATE_BLOCK], vectors[at:at + CANDIDATE_BLOCK])
        for block in best.values():
            yield pd.DataFrame({"query_id": block.ids[block.found[:, 0]], "vec_id": block.found[:, 2], "score": block.found[:, 1]})

    return candidates.mapInPandas(search, PARTIAL)


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k highest scores of each query among all candidates but the query's own id.

    Ties go to the smaller id.  Vectors that are null, empty, or hold a null or non-finite
    component take no part, and vectors of different lengths are not compared.  A query with
    fewer candidates returns them all.  Each block's result is written to the shared folder,
    so a lost executor repeats one block at most and the driver holds one block at a time.
    """
    spark = candidates.sparkSession
    out = run_dir(spark, "vector-search")
    candidates = whole_vectors(candidates)
    block, number = [], 0
    spark.createDataFrame([], PARTIAL).write.parquet(f"{out}/block=0")
    for row in whole_vectors(queries).toLocalIterator():
        block.append(row)
        if len(block) == query_block:
            number += 1
            search_block(candidates, block, k).write.parquet(f"{out}/block={number}")
            block = []
    if block:
        search_block(candidates, block, k).write.parquet(f"{out}/block={number + 1}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(PARTIAL).parquet(f"{out}/*")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
