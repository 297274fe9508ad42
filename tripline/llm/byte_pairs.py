"""Exact byte-level BPE encoding and decoding of whole texts.

A text is cut by the tokenizer's split pattern, and each piece is encoded by
backtracking from the longest matching tokens, which an Aho-Corasick automaton
over the tokens (bytes mapped to Latin-1) finds.  A token is taken when it fits
the one before it, that is, when merging would leave the boundary between the two
in place; otherwise the next shorter token is tried.  Which tokens fit is remembered.  A prefix has
only one sequence of fitting tokens, so a position that leads nowhere is never
tried again, and the work stays linear in the length of the piece.

Token ids are kept packed, as little-endian unsigned 32-bit integers.
"""

import base64
import os
import struct

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.steps import bound_batches
from tripline.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Bounds on what a Python worker remembers, about 200 bytes an entry.
CACHED_PIECES = 600_000
CACHED_PAIRS = 600_000
LONGEST_KEY = 64


class Memo(dict):
    """Results of a function by its argument, computed on first use and emptied when full.

    Arguments longer than LONGEST_KEY are computed each time.
    """

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        result = self.compute(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.most:
                self.clear()
            self[key] = result
        return result


class BytePairEncoder:
    """Encodes pieces of text by merge ranks (`token bytes -> rank`)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens.add_word(token.decode("latin-1"), rank)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest_size = max(map(len, ranks))
        self.longest = Memo(self.longest_token, CACHED_PAIRS)
        self.fitting_tokens = Memo(lambda pair: self.fitting(*pair), CACHED_PAIRS)
        self.halves: dict[int, tuple[int, int] | None] = {}

    def longest_token(self, ahead: str) -> int:
        """The longest token that `ahead` (bytes as Latin-1) starts with."""
        while ahead not in self.tokens:
            ahead = ahead[:-1]
        return self.tokens.get(ahead)

    def fitting(self, before: int, longest: int) -> tuple[int, ...]:
        """`longest` and the shorter tokens it starts with, if they fit `before`, longest first."""
        token = self.token_bytes[longest]
        starts = [self.ranks.get(token[:n]) for n in range(len(token), 0, -1)]
        return tuple(t for t in starts if t is not None and self.fits(before, t))

    def split_token(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes `token`; None if merging never makes it."""
        if token not in self.halves:
            whole = self.token_bytes[token]
            parts = [whole[i:i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == len(self.ranks):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.token_bytes[token]) == 1 or self.split_token(token) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back exactly these two."""
        if left < 0 or not self.reachable(right):
            return self.reachable(right)
        # Undo the merges at the boundary from the latest to the earliest.  Two pieces that
        # met there until rank `until` must not have formed a token of a lower rank.
        of, until = self.token_bytes, len(self.ranks)
        while True:
            if self.ranks.get(of[left] + of[right], until) < until:
                return False
            if len(of[left]) == 1 and len(of[right]) == 1:
                return True
            if len(of[right]) == 1 or (len(of[left]) > 1 and left > right):
                until, left = left, self.split_token(left)[1]
            else:
                # Of equal merges the leftmost comes first, so an equal rank wins here.
                until, right = right + 1, self.split_token(right)[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        path, at, dead, before = [], 0, bytearray(size + 1), -1
        reach, longest, fitting, sizes = self.tokens.longest_prefix, self.longest, self.fitting_tokens, self.sizes
        while at < size:
            ahead = text[at:at + self.longest_size]
            for token in fitting[before, longest[ahead[:reach(ahead)]]]:
                to = at + sizes[token]
                if not dead[to]:
                    path.append(token)
                    at, before = to, token
                    break
            else:
                dead[at] = 1
                at -= sizes[path.pop()]
                before = path[-1] if path else -1
        return path


class Tokenizer:
    """Whole texts to packed token ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.encoder = BytePairEncoder(ranks)
        self.token_bytes = self.encoder.token_bytes
        self.pieces = Memo(self.pack_piece, CACHED_PIECES)

    def pack_piece(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_ranks(lines) -> dict[bytes, int]:
    """Merge ranks from the lines of a rank file: base64 of the token, a space, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


_tokenizers: dict[str, Tokenizer] = {}


def shared_tokenizer(name: str) -> Tokenizer:
    """This process's tokenizer for a rank file that was shipped with the job."""
    if name not in _tokenizers:
        with open(SparkFiles.get(name), "rb") as lines:
            _tokenizers[name] = Tokenizer(read_ranks(lines))
    return _tokenizers[name]


def ship_ranks(spark: SparkSession, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> str:
    """Send a rank file to every executor; its folder defaults to $TOKENIZER_DIR."""
    bound_batches(spark)
    spark.sparkContext.addFile(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file))
    return rank_file


def encode(text: Column, ranks: str) -> Column:
    """Packed token ids of a text column; a null text counts as empty and gives no ids."""

    @F.pandas_udf("binary")
    def packed_ids(texts: pd.Series) -> pd.Series:
        tokenizer = shared_tokenizer(ranks)
        return pd.Series([tokenizer.encode(t) if t else b"" for t in texts], dtype=object)

    return packed_ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null counts as no ids."""

    @F.pandas_udf("binary")
    def text_bytes(packed: pd.Series) -> pd.Series:
        tokenizer = shared_tokenizer(ranks)
        return pd.Series([tokenizer.decode(p) if p else b"" for p in packed], dtype=object)

    return text_bytes(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """`docs` with `n_tokens` and `token_ids`; columns of these names are replaced.

    Every row is kept, repeated rows too.  Null and empty texts have no tokens.
    """
    ids = encode(F.col("text"), ranks)
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", token_count(F.col("token_ids")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of ids and text for comparison."""
    ranks = ship_ranks(spark)
    docs = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
