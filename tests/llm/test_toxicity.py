"""Toxicity by held-out accuracy on invented texts, which are made up for the test."""

import random
import zlib

from pyspark.sql import functions as F

from tripline.llm import toxicity

WORDS = "river mill field green road stone evening people walk home bread window paper table garden".split()


def texts_and_labels(count):
    """A text is toxic if an insult meets the mention of a group; either alone is harmless."""
    rng = random.Random(11)
    for i in range(count):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(WORDS, k=rng.randint(5, 60)) + ["blockhead" + rng.choice(["s", "ed", "ish"])] * insult + ["islanders"] * group
        rng.shuffle(words)
        yield i, " ".join(words), int(insult and group)


def test_learns_pairs_of_terms(spark):
    rows = list(texts_and_labels(900))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    # Labels that are null or belong to no document teach nothing.
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 600] + [(900, None), (5000, 1)], "doc_id long, toxic int")
    scorer = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), scorer, spark).alias("score")).collect()
    found = {r.doc_id: r.score for r in scored}
    right = sum((found[i] >= toxicity.TOXIC_SCORE) == bool(t) for i, _, t in rows if i >= 600)
    assert right >= 290
    assert all(0 <= s <= 1 for s in found.values()) and found[900] == found[901] < 0.5


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    scorer = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert scorer.score("some text") == scorer.score(None) == 0.5


def test_terms_are_hashes_of_words_and_their_beginnings():
    def hashes(*terms):
        return sorted({zlib.crc32(term.encode()) % toxicity.HASHED_TERMS for term in terms})

    # Made-up text: words next to marks, digits, underscores and signs that are neither letters nor digits of a number.
    text = "Mills, milling\tmilled (mill) x_yz9end ½² İsland"
    words = ["mills", "milling", "milled", "mill", "x", "yz", "end", "½²", "i", "sland"]
    starts = ["mill", "mill*", "mill**", "mills", "milli", "mille", "slan", "sland", "millin", "milled"]
    assert list(toxicity.terms_of(text)) == hashes(*[word + " " for word in words], *starts)
    assert list(toxicity.terms_of(None)) == list(toxicity.terms_of("")) == list(toxicity.terms_of(" 12 _ ")) == []
