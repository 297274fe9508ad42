"""Score texts for toxicity with a factorization machine over hashed terms.

A text is the set of its words and of their first letters, so that an insult is known in all its inflections.
Terms are hashed.  Those that stand in toxic texts much more or less often than in others are kept, and a
factorization machine learns a weight for each and a vector for each; the product of two vectors weighs the
pair.  So it learns, for example, that an insult next to the mention of a group is toxic though neither is alone.

The machine is fitted on a bounded sample of the labelled texts, in which equal texts count once.  Every text is scored whole.
"""

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.steps import bound_batches, only, written
from tripline.session import run_dir
from tripline.sources.tables import read_table

SAMPLE_TEXTS = 20_000
HASHED_TERMS = 1 << 20
PREFIX_CHARS = (4, 5, 6)
# Twice the log-likelihood ratio that a term must reach: by chance, one in 100,000 terms does.
LEAST_EVIDENCE = 20.0
FACTORS = 4
# The fit makes a hundred passes over its few thousand short rows, so fewer tasks are faster.
FIT_TASKS = 4
TOXIC_SCORE = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The different words of a text in small letters; only what is not a bare word already has to be searched for some."""
    parts = set((text or "").lower().split())
    words = set(filter(str.isalpha, parts))
    return words.union(_WORD.findall(" ".join(parts - words)))


def terms_of(text: str | None) -> np.ndarray:
    """Hashes of the different words of a text and of their beginnings, once more for a second and a third word with the same one.

    They are different and in ascending order.
    """
    words = words_of(text)
    terms = [word + " " for word in words]
    for chars in PREFIX_CHARS:
        counts = Counter([word[:chars] for word in words if len(word) >= chars])
        terms += counts
        repeated = [start for start, count in counts.items() if count > 1]
        terms += [start + "*" for start in repeated] + [start + "**" for start in repeated if counts[start] > 2]
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, terms)), np.int64, len(terms)) % HASHED_TERMS
    hashes.sort()
    return hashes[np.diff(hashes, prepend=-1) > 0]


class PairwiseScorer:
    """A fitted factorization machine: its terms, in ascending order, with their weights and vectors."""

    def __init__(self, terms: list[int], intercept: float, weights: np.ndarray, vectors: np.ndarray):
        self.terms = np.array(terms, np.int64)
        self.intercept, self.weights, self.vectors = intercept, weights, vectors

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for texts more likely to be toxic."""
        rows = np.intersect1d(self.terms, terms_of(text), assume_unique=True, return_indices=True)[1]
        vectors = self.vectors[rows]
        pairs = (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[rows].sum() + pairs, -500, 500))))


def telling_terms(sample: DataFrame, least: float = LEAST_EVIDENCE) -> list[int]:
    """Terms whose share among the toxic rows of `sample` (terms, toxic) is not that among the others."""
    totals = sample.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r.toxic == label) for label in (1, 0))
    if not toxic or not clean:
        return []
    counts = sample.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    share = f"(a + b) / {toxic + clean}"
    cells = [("a", f"{toxic} * {share}"), ("b", f"{clean} * {share}"),
             (f"({toxic} - a)", f"{toxic} * (1 - {share})"), (f"({clean} - b)", f"{clean} * (1 - {share})")]
    evidence = " + ".join(f"if({seen} > 0, {seen} * ln({seen} / ({expected})), 0)" for seen, expected in cells)
    return sorted(r.term for r in counts.where(f"2 * ({evidence}) >= {least}").select("term").collect())


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> PairwiseScorer:
    """Learn from the texts of `docs` (doc_id, text) what `labels` (doc_id, toxic 0 or 1) marks.

    About `sample_texts` labels are used, chosen by a hash of their doc_id.  Labels that are null or without a
    document teach nothing.  If they are all alike, every text gets the share of toxic labels as its score.
    """
    bound_batches(docs.sparkSession)
    out = run_dir(docs.sparkSession, "toxicity")
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    one_in = max(1, labels.count() / sample_texts)
    labels = written(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) / one_in)), f"{out}/labels")

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([terms_of(t) for t in texts])

    texts = only(docs.select("doc_id", "text"), labels.select("doc_id").distinct(), "doc_id").join(labels, "doc_id")
    sample = texts.groupBy(F.xxhash64("text"), "toxic").agg(F.first("text").alias("text")).select("toxic", terms("text").alias("terms"))
    sample = written(sample, f"{out}/sample")
    kept = telling_terms(sample)
    if not kept:
        rate = sample.agg(F.avg("toxic")).first()[0]
        odds = np.clip(0.5 if rate is None else rate, 1e-6, 1 - 1e-6)
        return PairwiseScorer([], float(np.log(odds / (1 - odds))), np.zeros(0), np.zeros((0, FACTORS)))
    vectorizer = CountVectorizerModel.from_vocabulary([str(t) for t in kept], inputCol="words", outputCol="features")
    vectorizer.setBinary(True)
    rows = vectorizer.transform(sample.select("toxic", F.col("terms").cast("array<string>").alias("words"))).select("toxic", "features")
    rows = written(rows.coalesce(FIT_TASKS), f"{out}/features").persist()
    machine = FMClassifier(labelCol="toxic", factorSize=FACTORS, stepSize=0.1, maxIter=100, regParam=1e-4, seed=1).fit(rows)
    rows.unpersist()
    return PairwiseScorer(kept, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def toxicity(text: Column, scorer: PairwiseScorer, spark: SparkSession) -> Column:
    """The score of each text; null and empty texts get that of a text without any known term."""
    shared = spark.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scorer = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), scorer, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
