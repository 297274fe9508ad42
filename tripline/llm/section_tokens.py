"""Token counts of a document's sections, from one encoding of the whole text.

Encoding each section alone gives other tokens at its edges than the document has.  Here
the whole document is encoded once, the tokens' offsets are joined to the sections'
intervals, and a token that crosses a boundary goes to the section that holds most of its
bytes, to the earlier one of two equals.  The counts of the sections add up to the document's.
"""

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.byte_pairs import SPLIT_PATTERN, read_ranks, ship_ranks
from tripline.sources.tables import read_table


class OffsetEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def token_ends(self, text: str) -> np.ndarray:
        """The byte after each token of the text."""
        return np.cumsum(self.sizes[np.array(self.encoding.encode_ordinary(text), np.int64)])


def count_by_section(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section; both arrays hold ends of intervals that cover the text from its start."""
    starts = np.r_[0, token_ends[:-1]]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    for token in np.flatnonzero(first < last):
        edges = np.r_[starts[token], section_ends[first[token]:last[token]], token_ends[token]]
        first[token] += np.argmax(np.diff(edges))
    return np.bincount(first, minlength=len(section_ends))


_encoders: dict[str, OffsetEncoder] = {}


def shared_encoder(name: str) -> OffsetEncoder:
    """This process's encoder for a rank file that was shipped with the job."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as lines:
            _encoders[name] = OffsetEncoder(read_ranks(lines))
    return _encoders[name]


def line_tokens(text: Column, ranks: str) -> Column:
    """Number of tokens of each line, its line break included; null and empty texts have no lines."""

    @F.pandas_udf("array<long>")
    def count(texts: pd.Series) -> pd.Series:
        encoder, rows = shared_encoder(ranks), []
        for text in texts:
            data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
            ends = np.unique(np.r_[np.flatnonzero(data == 10) + 1, len(data)])
            rows.append(count_by_section(encoder.token_ends(text), ends) if text else [])
        return pd.Series(rows)

    return count(text)


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each line of every document: doc_id, its number from 0, and its tokens.

    A document without text has one row with a null number and no tokens.
    """
    ranks = ship_ranks(spark)
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.posexplode_outer(line_tokens(F.col("text"), ranks)).alias("line", "n_tokens"))
    return counted.withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)))
