"""Remove passages that already stand in the corpus, by hashes of sliding sentence spans.

Every run of three consecutive sentences is hashed, and runs with equal hashes are joined over the
whole corpus.  Each sentence that a run covers goes, unless that run is the first of its kind.

Passages may also begin or end inside a sentence.  For these, sentences are cut into parts before words
that have the smallest hash of their surroundings, so that two copies are cut alike, and runs of parts are
joined in the same way.  Where all runs of a long enough stretch stand earlier, its parts are removed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.fingerprints import RangeHashes, mix
from tripline.llm.steps import bound_batches, written
from tripline.session import run_dir
from tripline.sources.tables import read_table

SPAN_SENTENCES = 3
# A stretch of sentence parts needs this many words; whole sentences go whatever their length.
PASSAGE_WORDS = 32
# Parts have three to four words on average, so a run has about 14 and is well inside any passage.
RUN_PARTS = 4
SURROUNDINGS = 2

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_STOP = np.isin(np.arange(256), list(b".!?"))


def parts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, first word and sentence of each part, with a last entry for the end of the text, and two kinds of hashes.

    These are of the runs of parts and of the runs of whole sentences.

    A sentence ends after a word with a full stop, exclamation or question mark, and at a line break.
    """
    values = np.frombuffer(data, np.uint8)
    space = np.r_[True, _SPACE[values], True]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return *np.zeros((3, 1), np.int64), *np.empty((2, 0), np.uint64)
    breaks = np.r_[0, np.cumsum(values == 10)]
    after = _STOP[values[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    sentence = np.r_[0, np.cumsum(after)]
    edges = np.r_[0, np.cumsum(ends - starts + 1)]
    hashes = RangeHashes(b" ".join(data.split()) + b" ")
    words, smallest = hashes.of(edges[:-1], edges[1:]), np.ones(len(starts), bool)
    for away in range(1, SURROUNDINGS + 1):
        # Words of other sentences do not count, so whole sentences are cut alike wherever they stand.
        same = sentence[away:] == sentence[:-away]
        smallest[away:] &= ~same | (words[away:] <= words[:-away])
        smallest[:-away] &= ~same | (words[:-away] <= words[away:])
    first = np.flatnonzero(smallest | np.r_[True, after])
    bounds = np.r_[first, len(starts)]
    runs = hashes.of(edges[bounds[:-RUN_PARTS]], edges[bounds[RUN_PARTS:]])
    whole = np.r_[np.flatnonzero(np.r_[True, after]), len(starts)]
    # Mixed once more, so that a run of parts never meets a run of sentences.
    spans = mix(hashes.of(edges[whole[:-SPAN_SENTENCES]], edges[whole[SPAN_SENTENCES:]]))
    return np.r_[starts[first], len(data)], bounds, np.r_[sentence[first], sentence[-1] + 1], runs, spans


def cut(text: str, repeated: dict[int, int], spans: dict[int, int]) -> tuple[str, int, list[int]]:
    """The text without its repeated passages, the number of sentences they touch, and the documents that have them.

    `repeated` has the first part of each run that stands earlier, and the document where it does; `spans` has
    the same for the first sentence of each run of sentences.
    """
    data = text.encode("utf-8")
    starts, words, sentence, _, _ = parts(data)
    keep, sources = np.ones(len(starts) - 1, bool), set(spans.values())
    for first in spans:
        keep[slice(*np.searchsorted(sentence, [first, first + SPAN_SENTENCES]))] = False
    runs = np.array(sorted(repeated), int)
    for stretch in np.split(runs, np.flatnonzero(np.diff(runs) > 1) + 1) if repeated else []:
        first, end = stretch[0], stretch[-1] + RUN_PARTS
        if words[end] - words[first] >= PASSAGE_WORDS:
            keep[first:end] = False
            sources.update(repeated[r] for r in stretch.tolist())
    left = b"".join(data[starts[i]:starts[i + 1]] for i in np.flatnonzero(keep))
    return left.decode("utf-8") if sources else text, len(np.unique(sentence[:-1][~keep])), sorted(sources)


def corpus_runs(docs: DataFrame) -> DataFrame:
    """Every run of parts and, with `whole`, of sentences: its document, where it begins, and its hash."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [parts((t or "").encode("utf-8"))[3:] for t in part.text]
                for whole, runs in enumerate(zip(*found)):
                    yield pd.DataFrame({"doc_id": np.repeat(part.doc_id.to_numpy(), [len(r) for r in runs]),
                                        "first": np.concatenate([np.arange(len(r)) for r in runs]),
                                        "whole": bool(whole), "run": np.concatenate(runs).view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id long, first int, whole boolean, run long")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) without repeated passages: doc_id, text, n_removed and first_docs.

    The occurrence in the smallest doc_id, and there the earliest, stays.  A passage is three or more whole sentences
    of any length, or 32 words or more that may begin and end inside sentences.  n_removed counts
    the sentences that lose words, and first_docs lists the documents that hold what was removed.  Every row comes back; null texts stay
    null, and a text that repeats others entirely becomes empty.  Rows with the same doc_id are one document.
    """
    bound_batches(docs.sparkSession)
    out = run_dir(docs.sparkSession, "passages")
    found = written(corpus_runs(docs), f"{out}/runs")
    at = F.struct("doc_id", "first")
    # Most runs stand once and go before anything else is known of them.
    several = written(found.groupBy("run").count().where("count > 1").select("run"), f"{out}/several")
    shared = written(found.join(several, "run"), f"{out}/shared")
    # Written tables on both sides let Spark split the join where one run fills a partition.
    origins = written(shared.groupBy("run").agg(F.min(at).alias("origin")), f"{out}/origins")
    # Where a text repeats one sentence over and over, the first run of it stays whole.
    overlaps = F.expr(f"whole and doc_id = origin.doc_id and first < origin.first + {SPAN_SENTENCES}")
    later = shared.join(origins, "run").where((at != F.col("origin")) & ~F.coalesce(overlaps, F.lit(False)))
    removed = later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "whole", F.col("origin.doc_id").alias("source"))).alias("runs"))

    @F.pandas_udf("text string, n_removed long, first_docs array<long>")
    def without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            kinds = [{r["first"]: r["source"] for r in found if r["whole"] == whole} for whole in (False, True)] if found is not None else []
            rows.append(cut(text, *kinds) if kinds and text is not None else (text, 0, []))
        return pd.DataFrame(rows, columns=["text", "n_removed", "first_docs"])

    marked = docs.select("doc_id", "text").join(removed, "doc_id", "left")
    return marked.select("doc_id", without("text", "runs").alias("left")).select("doc_id", "left.text", "left.n_removed", "left.first_docs")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
