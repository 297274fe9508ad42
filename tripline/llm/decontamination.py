"""Find passages of benchmark items in documents by Wu-Manber search over words.

Words are compared in lower case (A-Z only) and without punctuation.  The search
looks at the last two words of the current position: a shift table tells how many
positions cannot match and are skipped, up to eleven at a time for windows of
thirteen words; where the shift is nought, the windows that end in those two words
are compared in full.
"""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.steps import bound_batches
from tripline.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_CHARS = 20_000_000

# Everything but digits, a-z and the bytes of non-ASCII characters separates words.
_WORD_BYTES = bytes(b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(_WORD_BYTES).split() if text else []


class WindowSearch:
    """Finds windows of one length; each belongs to one or more items."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.by_suffix: dict[tuple, set[tuple]] = defaultdict(set)
        for window in windows:
            for end in range(self.block, length + 1):
                words = window[end - self.block:end]
                self.shifts[words] = min(length - end, self.shifts.get(words, length))
            self.by_suffix[window[length - self.block:]].add(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence, from left to right, and its items."""
        end, size, farthest = self.length, len(words), self.length - self.block + 1
        while end <= size:
            last = tuple(words[end - self.block:end])
            shift = self.shifts.get(last, farthest)
            if not shift:
                window = tuple(words[end - self.length:end])
                if window in self.by_suffix[last]:
                    yield end - self.length, self.windows[window]
                shift = 1
            end += shift


def build_searches(items: list[tuple[str | None, str]]) -> list[WindowSearch]:
    """One search for each window length: shorter items are one window of their own length."""
    windows: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW_WORDS, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ids = windows[length][tuple(words[start:start + length])]
            if item_id is not None:
                ids.add(item_id)
    return [WindowSearch(length, found) for length, found in windows.items()]


def scan(words: list[bytes], searches: list[WindowSearch], hit: bytearray, items: set[str]) -> None:
    """Mark in `hit` each word that an occurrence covers and collect the items."""
    for search in searches:
        covered = 0
        for start, found in search.find(words):
            covered, first = start + search.length, max(start, covered)
            hit[first:covered] = b"\1" * (covered - first)
            items |= found


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size; items without text have nothing to find."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), "text").dropna(subset="text")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(text: Column, items: DataFrame) -> Column:
    """What a text shares with benchmark `items` (item_id, text).

    A struct of n_words, n_hit (words inside any occurrence) and items (ids with an
    occurring window, in no order).  Items without an id count in n_hit only.  Null texts and texts without words give 0, 0 and [].
    Items are broadcast in blocks of bounded size, and each text is searched for every block.
    """
    bound_batches(items.sparkSession)
    context = items.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in item_blocks(items)]

    @F.pandas_udf("n_words long, n_hit long, items array<string>")
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = build_searches(blocks[0].value) if len(blocks) == 1 else None
        for texts in batches:
            hits, found = [bytearray(len(words_of(t))) for t in texts], [set() for _ in texts]
            for block in blocks:
                searches = kept or build_searches(block.value)
                for text, hit, ids in zip(texts, hits, found):
                    scan(words_of(text), searches, hit, ids)
            yield pd.DataFrame({"n_words": [len(h) for h in hits], "n_hit": [sum(h) for h in hits],
                                "items": [list(ids) for ids in found]})

    return report(text)


def is_contaminated(report: Column) -> Column:
    """At least a twentieth of the words belongs to benchmark passages."""
    return (report.n_hit > 0) & (20 * report.n_hit >= report.n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", contamination(F.col("text"), read_table(spark, data_dir, "benchmark")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"))
