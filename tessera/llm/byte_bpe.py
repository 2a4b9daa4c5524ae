"""Byte-level BPE by merge ranks, and back from ids to bytes.

A pre-token's merges wait in a queue with a bucket for each merge rank.  A
hierarchical bitmap says which buckets hold anything, so that the next rank
is found by two find-first-set steps whatever the length of the pre-token;
the symbols form a linked list, and an entry whose symbols have changed since
is skipped when it comes up.  A pre-token of n bytes takes O(n log n) steps,
so a single one of a megabyte does no harm.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import id_and_text

#: How the texts are split into pre-tokens for the rank files used here.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens a worker remembers before it starts afresh, and the longest it remembers.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 64

_codecs: dict[int, ByteBpe] = {}


class RankQueue:
    """A queue of list positions in order of merge rank, then of position."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}  # 256 bits each: which ranks have a bucket
        self.top = 0                     # which words have a bit set

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heapq.heappush(self.buckets[rank], position)
        else:
            self.buckets[rank] = [position]
            word = rank >> 8
            self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
            self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        """The least rank and its leftmost position; the queue must hold something."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heapq.heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.words[word] = bits = bits & (bits - 1)
            if not bits:
                self.top &= self.top - 1
        return rank, position


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def of(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        key = zlib.crc32(rank_file + pattern.encode())
        if key not in _codecs:
            _codecs[key] = ByteBpe(rank_file, pattern)
        return _codecs[key]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always the pair of least rank merges next, the leftmost of equals."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        n = len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the symbol that starts here; its predecessor
        queue = RankQueue()
        for i in range(n - 1):
            if (rank := ranks.get(piece[i:i + 2])) is not None:
                queue.push(rank, i)
        while queue.top:
            rank, i = queue.pop()
            middle = ends[i]
            if not middle or middle >= n:
                continue  # no symbol starts here any more, or it is now the last
            end = ends[middle]
            if ranks.get(piece[i:end]) != rank:
                continue  # one of the two has grown since
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i:ends[end]])) is not None:
                    queue.push(rank, i)
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
                queue.push(rank, left)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return out

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = tuple(self.merge(piece.encode()))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _in_slices(docs: DataFrame, rank_file: bytes, pattern: str, id_col: str, text_col: str, decode: bool) -> DataFrame:
    """Ids of every text and, on demand, the bytes they stand for; a few texts at a time, so that a task never holds a whole batch's."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # a vocabulary file, under a MB or so

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe.of(shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.array(codec.encode(t.as_py()), np.int32) for t in rows.column("text")]
                out = {"doc_id": rows.column("doc_id"), "ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))}
                if decode:
                    out["decoded"] = pa.array([codec.decode(x.tolist()) for x in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    return id_and_text(docs, id_col, text_col).mapInArrow(convert, "doc_id BIGINT, ids ARRAY<INT>" + (", decoded BINARY" if decode else ""))


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row.

    ``rank_file`` is the content of a file of base64 tokens and their ranks;
    it must hold every single byte.  A null text counts as empty and gives no
    ids; repeated rows are all returned, and an empty table gives no rows.
    """
    return _in_slices(docs, rank_file, pattern, id_col, text_col, decode=False)


def encode_and_decode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of :func:`encode` with ``decoded``, the bytes that the ids stand for, in one pass."""
    return _in_slices(docs, rank_file, pattern, id_col, text_col, decode=True)


def decode_column(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that arrays of ids stand for; null for null.  An unknown id is an error."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        codec = ByteBpe.of(shared.value)
        return ids.map(lambda x: None if x is None else codec.decode(x.tolist()))

    return decoded(ids)
