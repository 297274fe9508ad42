"""Language identification with one bit-sliced Bloom filter for all languages.

Character n-grams that are common in a language, and not much commoner in another, go
into the filter.  Each slot holds one bit for each language, in as many 64-bit words as they need, so one
lookup returns every language that has an n-gram.  A text's hits are counted for each language, the
false positives expected from the filter's load are taken off, and the highest
count decides; of equal counts, that of the language whose label comes first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.fingerprints import mix
from tripline.llm.steps import bound_batches
from tripline.sources.tables import read_table

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
# The model is fitted on about this many different texts of each language, chosen by a hash.
SAMPLE_TEXTS = 2000
MIN_SHARE = 0.01
MIN_OF_HIGHEST = 0.5
SLOTS = 1 << 20
WORD_BITS = 64
PROBES = 3
# A text with fewer known n-grams than this share is in none of the languages.
MIN_KNOWN = 0.1


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_grams(text: str | None) -> np.ndarray:
    """Hashes of the n-grams of a text's lower-case words, word boundaries included; none without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, np.uint64)
    codes = np.where(letters, codes, 32).astype(np.uint64)
    codes = codes[letters | np.r_[True, letters[:-1]]]
    codes = np.r_[np.uint64(32), codes, np.uint64(32)]
    grams, hashes = codes, []
    for size in range(2, max(GRAM_SIZES) + 1):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:]
        if size in GRAM_SIZES:
            hashes.append(mix(grams))
    return np.concatenate(hashes)


def bit_counts(words: np.ndarray, languages: int) -> np.ndarray:
    """How many columns of `words` (a row for every 64 languages) have the bit of each language."""
    return np.array([np.count_nonzero(words[i // WORD_BITS] & np.uint64(1 << i % WORD_BITS)) for i in range(languages)])


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that have it."""
        found = ~np.zeros((len(self.slots), len(grams)), np.uint64)
        for probe in range(PROBES):
            found &= self.slots[:, (grams >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1)]
        return found

    def decide(self, text: str | None) -> tuple[str, float, float]:
        """Language, score (its lead over the next, 0.5 if level, to 1) and share of known n-grams."""
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        hits = bit_counts(self.masks(grams), len(self.languages))
        true_hits = np.clip((hits - len(grams) * self.false_rates) / (1 - self.false_rates), 0, None)
        order = np.argsort(-true_hits, kind="stable")
        best, second = true_hits[order[0]], true_hits[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float(best / (best + second)) if best else 0.0, float(best / len(grams))


def build_filter(languages: list[str], grams: np.ndarray, masks: np.ndarray) -> LanguageFilter:
    """A filter from distinct n-gram hashes and the bits of the languages that each belongs to, a row for every 64 languages."""
    slots = np.zeros((len(masks), SLOTS), np.uint64)
    for probe in range(PROBES):
        for row, bits in zip(slots, masks):
            np.bitwise_or.at(row, (grams >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1), bits)
    return LanguageFilter(languages, slots, (bit_counts(slots, len(languages)) / SLOTS) ** PROBES)


def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch: language, n-gram, and in how many texts of that language it stands."""
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            grams, texts_with = np.unique(np.concatenate([np.unique(letter_grams(t)) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "texts": texts_with})


def fit_filter(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """Learn from rows of (text, lang); rows lacking either teach nothing.

    Every language with a label can be predicted.  The n-grams that reach the driver each stand
    in a hundredth of a language's sample texts, so their number does not grow with the table.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return build_filter([], np.empty(0, np.uint64), np.empty((0, 0), np.uint64))
    rates = F.create_map(*[F.lit(x) for l, n in totals.items() for x in (l, min(1.0, sample_texts / max(1, n)))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000).select("lang", "text").distinct()
    sampled = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    counts = sample.mapInPandas(gram_counts, "lang string, gram long, texts long")
    sizes = F.create_map(*[F.lit(x) for l in languages for x in (l, float(sampled.get(l, 1)))])
    shares = counts.groupBy("gram", "lang").agg((F.sum("texts") / sizes[F.col("lang")]).alias("share"))
    common = shares.groupBy("gram").agg(F.max("share").alias("highest"), F.collect_list(F.struct("lang", "share")).alias("by_lang")) \
        .where(F.col("highest") >= MIN_SHARE) \
        .select("gram", F.expr(f"transform(filter(by_lang, x -> x.share >= {MIN_OF_HIGHEST} * highest), x -> x.lang)").alias("langs")) \
        .toPandas()
    places = {lang: divmod(i, WORD_BITS) for i, lang in enumerate(languages)}
    masks = np.zeros((-(-len(languages) // WORD_BITS), len(common)), np.uint64)
    for gram, langs in enumerate(common.langs):
        for lang in langs:
            row, bit = places[lang]
            masks[row, gram] |= np.uint64(1 << bit)
    return build_filter(languages, common.gram.to_numpy(np.int64).view(np.uint64), masks)


def identify(text: Column, model: LanguageFilter, spark: SparkSession) -> Column:
    """A struct of lang, score and known for a text column; null and letterless texts are `und`, 0 and 0."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, known double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decide(t) for t in texts], columns=["lang", "score", "known"])

    return decide(text)


def in_known_language(found: Column) -> Column:
    return (found.lang != UNDETERMINED) & (found.known >= MIN_KNOWN)


def is_held_out(doc_id: Column) -> Column:
    """A fourth of the documents, set aside to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three fourths that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_filter(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.known")
