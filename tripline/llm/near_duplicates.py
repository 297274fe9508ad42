"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its five-word shingles, which weigh more if they repeat: ten times as
often, and the weight grows by one.  Each shingle is a Poisson process with its weight as the rate, whose points
fall on random registers; a register keeps the shingle of its earliest point.  Two documents then agree
in a register with a probability that is their probability Jaccard similarity, by which they are also
verified.  Without repeats this is the plain Jaccard similarity.  Points come in rising order, so a shingle
is done as soon as it is later than every register.

Documents that agree in a band of registers are candidates.  A group of candidates is not
compared pair by pair: all its members are compared with its most central one, and only
those that this leaves in other classes are compared with the rest of the group.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.fingerprints import RangeHashes, mix
from tripline.llm.steps import bound_batches, connected_classes, only, written
from tripline.session import run_dir
from tripline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ROUNDING = 1e-9
BANDS = 20
BAND_ROWS = 6
# Long signatures keep one bit of each register.  A pair with similarity 0.8 differs in 102 of
# the 1,024 bits on average, and in more than the limit once in a thousand times.
SKETCH_BITS = 1024
SKETCH_LIMIT = 132

# All but ASCII letters, digits and non-ASCII characters separates words; A-Z becomes a-z.
_WORD_BYTES = bytes(b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of five words, repeats included; fewer words are one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    run = min(SHINGLE_WORDS, len(words))
    return RangeHashes(joined).of(starts[:len(words) - run + 1], ends[run - 1:])


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Values in (0, 1] from hashes."""
    return ((hashes >> np.uint64(11)).astype(float) + 1) / (1 << 53)


def weighted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some shingles, in order, and their weights."""
    elements, counts = np.unique(found, return_counts=True)
    return elements, 1 + np.log10(counts)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """Signature of a weighted set of distinct, at least one, element hashes."""
    earliest, holder = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    arrival, done = np.zeros(len(elements)), 0
    while len(elements):
        # As many points of each process at once as a few sweeps over the registers need.
        steps = np.arange(done, done + 1 + 2 * registers // len(elements), dtype=np.uint64)
        state = mix(elements[:, None] + steps * np.uint64(0x9E3779B97F4A7C15))
        arrivals = arrival[:, None] - np.cumsum(np.log(uniform(state)), axis=1) / weights[:, None]
        register = (mix(state) % np.uint64(registers)).astype(np.int64)
        soon = np.flatnonzero(arrivals < earliest.max())
        soon = soon[np.argsort(-arrivals.flat[soon], kind="stable")]
        first = np.full(registers, -1)
        first[register.flat[soon]] = soon  # the last write to a register is its earliest point
        hit = np.flatnonzero(first >= 0)
        hit = hit[arrivals.flat[first[hit]] < earliest[hit]]
        earliest[hit], holder[hit] = arrivals.flat[first[hit]], elements[first[hit] // len(steps)]
        arrival, done = arrivals[:, -1], done + len(steps)
        going = arrival < earliest.max()
        elements, weights, arrival = elements[going], weights[going], arrival[going]
    return holder


def band_keys(words: list[bytes]) -> np.ndarray:
    """One hash for each band of the signature; none without words."""
    elements, weights = weighted(shingles(words))
    if not len(elements):
        return np.empty(0, np.int64)
    bands = prob_min_hash(elements, weights, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def sketch(text: str | None) -> np.ndarray:
    """Bits of a long signature."""
    elements, weights = weighted(shingles(words_of(text)))
    holders = prob_min_hash(elements, weights, SKETCH_BITS) if len(elements) else np.zeros(SKETCH_BITS, np.uint64)
    return np.packbits((mix(holders) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of the shingles of two texts.

    It is the sum, over common shingles i, of 1 / sum(max(x[j] / x[i], y[j] / y[i])) over all shingles j.  In falling
    order of x / y the first of the two is the larger one up to i, and the second one after it.
    """
    (of_a, weights_a), (of_b, weights_b) = weighted(a), weighted(b)
    elements = np.union1d(of_a, of_b)
    if not len(elements):
        return 1.0
    x, y = np.zeros((2, len(elements)))
    x[np.searchsorted(elements, of_a)], y[np.searchsorted(elements, of_b)] = weights_a, weights_b
    order = np.argsort(np.arctan2(y, x))
    x, y = x[order], y[order]
    both = (x > 0) & (y > 0)
    before, after = np.cumsum(x)[both], (y.sum() - np.cumsum(y))[both]
    return float((1 / (before / x[both] + after / y[both])).sum())


def compare(pairs: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Which pairs (a, b) are similar enough: a, b, similar."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    @F.pandas_udf("array<long>")
    def sets(batch: pd.Series) -> pd.Series:
        return pd.Series([shingles(words_of(t)).view(np.int64) for t in batch])

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(a, b) >= SIMILARITY - ROUNDING for a, b in zip(left, right)])

    # Written, so that both sides of the pairs read the same sets, and no task needs Python for texts and pairs at once.
    sets_by_id = written(only(texts, needed, "id").select("id", sets("text").alias("shingles")), out)
    left = sets_by_id.withColumnsRenamed({"id": "a", "shingles": "left"})
    right = sets_by_id.withColumnsRenamed({"id": "b", "shingles": "right"})
    return pairs.join(left, "a").join(right, "b").select("a", "b", similar("left", "right").alias("similar"))


def signatures(docs: DataFrame) -> DataFrame:
    """id, a digest of the word sequence, and the band keys of every document (id, text)."""

    @F.pandas_udf("words binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((hashlib.blake2b(b" ".join(words), digest_size=16).digest(), band_keys(words)))
        return pd.DataFrame(rows, columns=["words", "bands"])

    return docs.select("id", sign("text").alias("s")).select("id", "s.words", "s.bands")


def candidate_groups(distinct: DataFrame) -> DataFrame:
    """(key, id, centre) for every document in a group of two or more that share a band."""
    keys = distinct.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    groups = keys.join(shared, "key")
    # The more documents share a document's bands, the more central it is to its group.
    central = groups.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = groups.join(central, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre"))
    return groups.join(centres, "key").select("key", "id", "centre")


def with_class(frame: DataFrame, classes: DataFrame, column: str, name: str) -> DataFrame:
    named = classes.withColumnsRenamed({"node": column, "class": name})
    return frame.join(named, column, "left").withColumn(name, F.coalesce(name, column))


def pairs_across_classes(groups: DataFrame, classes: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Pairs (a, b) that share a group and may be similar, though the group's centre did not join them."""

    @F.pandas_udf("array<long>")
    def sketches(batch: pd.Series) -> pd.Series:
        return pd.Series([sketch(t) for t in batch])

    classed = with_class(with_class(groups, classes, "id", "class"), classes, "centre", "centre_class")
    others = classed.where("id <> centre").select("key", "id", "class", "centre_class")
    split = others.groupBy("key").agg(F.count("*").alias("n"), F.bool_or(F.expr("class <> centre_class")).alias("apart")) \
        .where("n > 1 and apart").select("key")
    members = others.join(split, "key")
    bits = only(texts, members.select("id").distinct(), "id").select("id", sketches("text").alias("bits"))
    members = written(members.join(bits, "id"), out)
    a = members.where("class <> centre_class").select("key", F.col("id").alias("a"), F.col("class").alias("of_a"), F.col("bits").alias("bits_a"))
    b = members.select("key", F.col("id").alias("b"), F.col("class").alias("of_b"), F.col("bits").alias("bits_b"), "centre_class")
    differing = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(SKETCH_BITS // 64))
    # Of two members that are both apart from the centre's class, each pair is taken once.
    return a.join(b, (a.key == b.key) & F.expr(f"of_a <> of_b and (of_b = centre_class or a < b) and {differing} <= {SKETCH_LIMIT}")) \
        .select("a", "b").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row of `docs` (doc_id, text); a class is named by its smallest doc_id.

    Documents belong to one class if a chain of links joins them.  Two are linked if they have the
    same words in the same order, or if the probability Jaccard similarity of their weighted five-word shingles is at
    least 0.8.  Case and punctuation do not count.  Null, empty and wordless texts are one class.
    Whole texts count, however long, and rows that repeat a doc_id come back as often as they are there.
    Banding finds a pair at exactly 0.8 with a probability of 99.7 %, closer ones more surely.
    """
    bound_batches(docs.sparkSession)
    out = run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    signed = written(signatures(texts), f"{out}/signatures")
    distinct = signed.groupBy("words").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))
    distinct = written(distinct, f"{out}/distinct")
    groups = written(candidate_groups(distinct), f"{out}/groups")

    pairs = groups.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = written(compare(written(pairs, f"{out}/pairs"), texts, f"{out}/sets").where("similar"), f"{out}/links")
    classes = connected_classes(links, f"{out}/classes")

    more_pairs = pairs_across_classes(groups, classes, texts, f"{out}/split-groups")
    more = compare(written(more_pairs, f"{out}/more-pairs"), texts, f"{out}/more-sets").where("similar")
    classes = connected_classes(written(links.unionAll(more), f"{out}/all-links"), f"{out}/all-classes")

    named = with_class(distinct.select("words", "id"), classes, "id", "class_id").select("words", "class_id")
    return signed.join(named, "words").select(F.col("id").alias("doc_id"), "class_id")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """`docs` with only the document of the smallest doc_id of each near-duplicate class, as one row."""
    classes = written(near_duplicate_classes(docs), run_dir(docs.sparkSession, "near-duplicates-kept"))
    kept = classes.where("doc_id = class_id").groupBy("doc_id").count()
    docs_kept = only(docs, kept.select("doc_id"), "doc_id")
    return docs_kept.dropDuplicates(["doc_id"]) if kept.where("count > 1").limit(1).count() else docs_kept


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
