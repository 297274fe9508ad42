"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the sure spans.  Looser patterns add candidates, such as phone numbers
without a country code, on which labelers vote: the strict form, lists of known endings
and number prefixes, words nearby, and the number's shape.  Expectation-maximisation over the counts
of all vote patterns estimates how far each labeler can be trusted and how likely each pattern is
personal data.  A logistic classifier learns from these estimates and decides on each candidate.
"""

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.steps import written
from tripline.session import run_dir
from tripline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("strict form", "known parts", "words nearby", "shape")
NEARBY_CHARS = 40
ROUNDS = 50

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_loose = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,6}", re.I),
    "phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-]?[0-9])"),
}

# Common ends of host names, first digits of card issuers, and cue words near each kind.
TOP_DOMAINS = frozenset("com org net edu gov io info biz eu de fr es uk us ch at it nl".split())
ISSUER_DIGITS = frozenset("3456")
CUES = {
    "email": frozenset("mail email contact write kontakt courriel correo".split()),
    "ip": frozenset("ip host server address login adresse".split()),
    "card": frozenset("card visa mastercard credit payment karte carte tarjeta".split()),
    "phone": frozenset("phone call tel telephone mobile cell fax whatsapp telefon handy téléphone teléfono".split()),
}
# Words before numbers that are not personal.
OTHER_CUES = frozenset("order invoice version isbn issn ref part item serial figure page table code".split())

_word = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest addresses; looks back from each @ so that long words cost no more than once."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _local:
            start -= 1
        domain = _domain.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            after = domain.end()
        at = text.find("@", max(at + 1, after))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every strict match, in that order."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _ip.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in _card.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _phone.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def words_before(text: str, start: int) -> set[str]:
    return set(_word.findall(text[max(0, start - NEARBY_CHARS):start].lower()))


def loose_spans(text: str, sure: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Further candidates, none of which overlaps a sure span or an earlier candidate."""
    taken = sorted((start, end) for start, _, end in sure)
    found = sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in _loose.items() for m in pattern.finditer(text))
    # A number that fails the checksum may be a mistyped card number, but only where the text speaks of cards.
    found += [(m.start(), 2, m.end()) for m in _card.finditer(text)
              if len(m[0]) >= 15 and 15 <= len(digits_of(m[0])) <= 16 and words_before(text, m.start()) & CUES["card"]]
    i, after = 0, 0
    for start, kind, end in sorted(found):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start >= after and (i == len(taken) or taken[i][0] >= end):
            after = end
            yield start, kind, end


def votes(text: str, start: int, kind: int, end: int, sure: bool) -> tuple[int, ...]:
    """1, -1 or 0 (no opinion) of each labeler."""
    span, name = text[start:end], KINDS[kind]
    digits = digits_of(span)
    if name == "email":
        known = 1 if re.split(r"[\W_]+", span.lower())[-1] in TOP_DOMAINS else -1
        shape = 1 if len(span) <= 80 else -1
    elif name == "card":
        known = 1 if digits[0] in ISSUER_DIGITS else -1
        shape = 1 if len(digits) in (15, 16) else 0
    elif name == "phone":
        known = -1 if digits[0] in "01" and span[0] != "+" else 1
        shape = 1 if 10 <= len(digits) <= 13 else -1
    else:
        known = -1 if digits[0] == "0" else 1
        shape = 0
    near = words_before(text, start)
    nearby = 1 if near & CUES[name] else -1 if near & OTHER_CUES else 0
    return 1 if sure else -1 if name == "card" else 0, known, nearby, shape


def candidates(text: Column) -> Column:
    """All spans of a text with their votes; null and empty texts have none."""

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,sure:boolean,votes:array<int>>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            text = text or ""
            sure = sure_spans(text)
            rows.append([{"start": s, "kind": k, "end": e, "sure": known, "votes": votes(text, s, k, e, known)}
                         for known, spans in ((True, sure), (False, list(loose_spans(text, sure)))) for s, k, e in spans])
        return pd.Series(rows)

    return find(text)


def label_patterns(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each vote pattern is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has its own chance of voting
    -1, 0 and 1 on personal and on other spans.  It starts from the plain majority.
    """
    likely = np.clip(0.5 + patterns.sum(1) / (2.5 * patterns.shape[1]), 0.05, 0.95)
    for _ in range(ROUNDS):
        scores = np.zeros((2, len(patterns)))
        for truth, weight in enumerate((counts * (1 - likely), counts * likely)):
            scores[truth] = np.log(weight.sum() + 1)
            for column in patterns.T:
                chances = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                scores[truth] += np.log(chances / chances.sum())[column + 1]
        likely = 1 / (1 + np.exp(scores[0] - scores[1]))
    return likely


def features(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    return np.column_stack((kinds[:, None] == np.arange(len(KINDS)), patterns)).astype(float)


def fit_classifier(inputs: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression on uncertain labels, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (likely - chance)) - weights
        bend = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def learn(found: DataFrame) -> dict[tuple[int, ...], bool]:
    """The classifier's decision for each kind and vote pattern, learned from the candidates of all rows.

    Only counts reach the driver, at most one for each of the 324 kinds and patterns.
    """
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().toPandas()
    likely = np.zeros(len(counts))
    patterns = np.array(counts.votes.tolist(), int).reshape(len(counts), len(LABELERS))
    for kind in counts.kind.unique():
        at = (counts.kind == kind).to_numpy()
        likely[at] = label_patterns(patterns[at], counts["count"].to_numpy()[at])
    weights = fit_classifier(features(counts.kind.to_numpy(), patterns), likely, counts["count"].to_numpy(float))
    every = np.array(list(product(range(len(KINDS)), *[(-1, 0, 1)] * len(LABELERS))))
    return dict(zip(map(tuple, every.tolist()), (features(every[:, 0], every[:, 1:]) @ weights > 0).tolist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs` (doc_id, text).

    A span has start and end (characters, end exclusive), kind (its place in KINDS) and sure, which is true for the
    strict matches.  These always stay; of the other candidates those stay that the classifier accepts.
    """
    spark = docs.sparkSession
    found = written(docs.select("doc_id", candidates(F.col("text")).alias("spans")), run_dir(spark, "personal-data"))
    accepted = [F.lit("".join(map(str, pattern))) for pattern, yes in learn(found).items() if yes]
    pattern = lambda s: F.concat(s.kind.cast("string"), F.array_join(s.votes.cast("array<string>"), ""))
    return found.select("doc_id", F.filter("spans", lambda s: s.sure | F.array_contains(F.array(F.lit(""), *accepted), pattern(s))).alias("spans"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, by start and kind, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s.start, s.end)), ",")


def sure_count(kind: int) -> Column:
    """How many of the `spans` are strict matches of a kind."""
    return F.size(F.filter("spans", lambda s: s.sure & (s.kind == kind))).cast("long")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s.sure)
    counts = [sure_count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(sure).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
