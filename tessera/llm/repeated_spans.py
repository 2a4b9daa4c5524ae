"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that starts at another
place too is removed.  Which strings are equal is read off suffix arrays, but
first most text is settled without one:

* The least hash of the short strings inside a window of ``LENGTH`` bytes, its
  anchor, depends on the window alone, so equal windows have equal anchors.
  Neighbouring windows with one anchor form a span.
* A span whose anchor no other span has is unique; equal spans are repeated as
  a whole.
* Only different spans with a common anchor are compared byte by byte.  They
  meet under their anchor, each text once, and a suffix array over their words
  finds the windows they share.  Where very many texts share an anchor,
  their windows are counted by 128-bit hashes instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import runs
from tessera.llm.suffix_array import suffix_array
from tessera.llm.text import text_of
from tessera.sources.snapshot import materialize

LENGTH = 400
#: Bytes of the short strings whose least hash is a window's anchor; a power of two.
ANCHOR_BYTES = 64
#: Windows looked at together in a long text, and bytes of text in one suffix array.
CHUNK, ARRAY_BYTES = 1 << 20, 1 << 21
#: Different texts around one anchor that still meet in one task.
MEETING = 4096

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(raw: np.ndarray, length: int, anchor_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``anchor_bytes``, and for each window of ``length`` the least hash inside it."""
    hashes, size, factor = _BYTES[raw], 1, _BASE
    while size < anchor_bytes:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least, size, wide = hashes, 1, length - anchor_bytes + 1
    while 2 * size <= wide:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return hashes, np.minimum(least[:len(least) - (wide - size)], least[wide - size:])


def spans_of(raw: bytes, length: int, anchor_bytes: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Anchor, digest, start and end of each span, and whether its anchor stands in it more than once."""
    import xxhash

    for at in range(0, len(raw) - length + 1, CHUNK):
        part = raw[at:at + CHUNK + length - 1]
        hashes, least = anchors(np.frombuffer(part, np.uint8), length, anchor_bytes)
        cuts = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), len(least)]
        for a, b in zip(cuts, cuts[1:]):
            end = b + length - 1
            again = np.count_nonzero(hashes[a:end - anchor_bytes + 1] == least[a]) > 1
            yield int(least[a].view(np.int64)), xxhash.xxh3_64_intdigest(part[a:end]) - (1 << 63), at + a, at + end, again


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its windows of ``length`` bytes that also start elsewhere in ``texts``.

    The suffix array is built over words, each with the blank that ends it.
    A window that starts inside a word is its rest of that word and what
    follows: windows with equal rests are compared at the words after them.
    """
    whole = b"".join(t + b"\0" for t in texts)
    raw = np.frombuffer(whole, np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1  # where each text's separator stands
    blank = (raw == 32) | (raw == 10)
    first = np.zeros(len(raw), bool)
    first[0] = True
    first[1:] = blank[:-1]
    first[ends] = True
    first[ends[:-1] + 1] = True
    words = np.flatnonzero(first)
    tokens = [whole[a:b] for a, b in zip(words.tolist(), [*words[1:].tolist(), len(whole)])]
    order = {t: i for i, t in enumerate(sorted(set(tokens)), len(texts))}
    symbols = list(map(order.__getitem__, tokens))
    for i, at in enumerate(np.searchsorted(words, ends).tolist()):
        symbols[at] = i  # a symbol of its own ends each text
    sorted_words = np.array(suffix_array(symbols), np.int64)
    rank = np.empty(len(words), np.int64)
    rank[sorted_words] = np.arange(len(words))

    # Hashes of any stretch from running sums, to see how far neighbours agree.
    n = len(raw)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[raw] * powers[:n], dtype=np.uint64))
    stretch = lambda at, size: (sums[at + size] - sums[at]) * powers[n - at]
    text_end = ends[np.searchsorted(ends, np.arange(n))]
    places = words[sorted_words]
    a, b = places[:-1], places[1:]
    room = np.minimum(np.minimum(text_end[a] - a, text_end[b] - b), length)
    agree, step = np.zeros(len(a), np.int64), 1 << (length.bit_length() - 1)
    while step:
        longer = np.minimum(agree + step, room)
        agree = np.where(stretch(a, longer) == stretch(b, longer), longer, agree)
        step //= 2
    levels = [np.append(agree, 0)]
    while 1 << len(levels) < len(places):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1], np.append(levels[-1][half:], np.zeros(half, np.int64))))

    starts = np.flatnonzero(text_end - np.arange(n) >= length)
    if not len(starts):
        return [np.zeros(0, np.int64) for _ in texts]
    word = np.searchsorted(words, starts, "right")  # the next one, also where a window starts with a word
    rest = np.minimum(words[np.minimum(word, len(words) - 1)] - starts, length)
    key, following = stretch(starts, rest) + rest.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F), rank[np.minimum(word, len(words) - 1)]
    by = np.lexsort((following, key))
    low, high = following[by[:-1]], following[by[1:]]
    depth = np.maximum(np.frexp(np.maximum(high - low, 1))[1] - 1, 0)
    shared = np.full(len(low), length)
    for d in np.unique(depth).tolist():
        at = np.flatnonzero((depth == d) & (high > low))
        shared[at] = np.minimum(levels[d][low[at]], levels[d][high[at] - (1 << d)])
    same = (key[by[:-1]] == key[by[1:]]) & (shared >= length - rest[by[:-1]])
    found = np.zeros(n, bool)
    found[starts[by[:-1][same]]] = True
    found[starts[by[1:][same]]] = True
    begins = [0, *(ends[:-1] + 1).tolist()]
    return [np.flatnonzero(found[x:y]) for x, y in zip(begins, ends.tolist())]


def covered(starts: np.ndarray, length: int) -> list[list[int]]:
    """The stretches that windows at ``starts`` (ascending) cover, as [start, end] pairs."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    return [[int(s[0]), int(s[-1]) + length] for s in np.split(starts, cuts)]


RANGES = "array<array<int>>"


def _document(id_col: str, text_col: str) -> Column:
    """A key that tells documents apart also where ids are null or repeated."""
    return F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text_of(text_col)).alias("hash"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES, meeting: int = MEETING,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (id and hash of the text) and ``ranges``: stretches of bytes covered by repeated strings, which may overlap."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for i in range(batch.num_rows):
                raw = texts[i].as_py().encode("utf-8", "surrogatepass")
                if found := list(spans_of(raw, length, anchor_bytes)):
                    anchor, digest, start, end, again = zip(*found)
                    yield pa.RecordBatch.from_pydict({
                        "doc": pa.array([keys[i].as_py()] * len(found), keys.type), "anchor": pa.array(anchor, pa.int64()), "digest": pa.array(digest, pa.int64()),
                        "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()), "again": pa.array(again)})

    rows = docs.select(_document(id_col, text_col).alias("doc"), text_of(text_col).alias("text"))
    spans = materialize(rows.mapInArrow(cut, "doc STRUCT<id:BIGINT,hash:BIGINT>, anchor BIGINT, digest BIGINT, start INT, end INT, again BOOLEAN"), "spans")

    distinct = materialize(spans.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "end")).alias("at"), F.first("again").alias("again")), "spans")
    meet = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts"), F.max("again").alias("again")).where("texts > 1 OR again").select("anchor", "texts"), "anchors")
    asked = distinct.join(meet, "anchor").groupBy("at.doc").agg(F.collect_list(F.struct("anchor", "digest", "texts", "at.start", "at.end")).alias("spans"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = text.as_py().encode("utf-8", "surrogatepass")
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([w["anchor"] for w in wanted], pa.int64()), "digest": pa.array([w["digest"] for w in wanted], pa.int64()),
                    "texts": pa.array([w["texts"] for w in wanted], pa.int64()), "piece": pa.array([raw[w["start"]:w["end"]] for w in wanted], pa.binary())})

    pieces = materialize(rows.join(asked, "doc").select("text", "spans").mapInArrow(fetch, "anchor BIGINT, digest BIGINT, texts BIGINT, piece BINARY"), "pieces")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = {}, 0, None
        for (anchor,), part in runs(batches, "anchor"):
            if anchor != last and size > ARRAY_BYTES:
                yield ranges_of(held)
                held, size = {}, 0
            last = anchor
            for digest, piece in zip(part.column("digest").to_pylist(), part.column("piece").to_pylist()):
                held[anchor, digest] = piece  # repeated rows give a piece twice
                size += len(piece)
        if held:
            yield ranges_of(held)

    def ranges_of(held: dict) -> pa.RecordBatch:
        found = [covered(x, length) for x in repeated_windows(list(held.values()), length)]
        return pa.RecordBatch.from_pydict({"anchor": pa.array([a for a, _ in held], pa.int64()), "digest": pa.array([d for _, d in held], pa.int64()),
                                           "ranges": pa.array(found, pa.list_(pa.list_(pa.int32())))})

    shape = f"anchor BIGINT, digest BIGINT, ranges {RANGES}"
    few = pieces.where(F.col("texts") <= meeting).select("anchor", "digest", "piece").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, shape)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = len(r["piece"]) - length + 1
                keys = [hashlib.blake2b(r["piece"][i:i + length], digest_size=16).digest() for i in range(n)]
                yield pa.RecordBatch.from_pydict({"anchor": pa.array([r["anchor"]] * n, pa.int64()), "digest": pa.array([r["digest"]] * n, pa.int64()),
                                                  "at": pa.array(range(n), pa.int32()), "window": pa.array(keys, pa.binary())})

    many = pieces.where(F.col("texts") > meeting).dropDuplicates(["anchor", "digest"]).mapInArrow(windows, "anchor BIGINT, digest BIGINT, at INT, window BINARY")
    twice = many.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = many.join(twice, "window").groupBy("anchor", "digest").agg(F.collect_list(F.array(F.col("at"), F.col("at") + length)).alias("ranges"))

    whole = distinct.where("n > 1").select("anchor", "digest", F.array(F.array(F.lit(0), F.col("at.end") - F.col("at.start"))).alias("ranges"))
    known = materialize(whole.unionByName(few.unionByName(crowded).where(F.size("ranges") > 0)).groupBy("anchor", "digest").agg(F.flatten(F.collect_list("ranges")).alias("ranges")), "ranges")
    moved = F.transform("ranges", lambda r: F.transform(r, lambda x: x + F.col("start")))
    return spans.join(known, ["anchor", "digest"]).select("doc", moved.alias("ranges")).groupBy("doc").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES, meeting: int = MEETING,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` ([start, end] of each maximal run of removed bytes) and ``kept`` (the other bytes, joined).

    Texts count as UTF-8 bytes, null ones as empty.  Strings are judged on
    the input, not on what is left, and never reach from one document into
    another; of repeated rows each is a document.  An empty table gives no rows.
    """
    @F.pandas_udf("n_bytes BIGINT, removed ARRAY<ARRAY<BIGINT>>, kept BINARY")
    def cut_out(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, ranges):
            raw, runs_, kept, at = text.encode("utf-8", "surrogatepass"), [], [], 0
            for a, b in sorted(map(tuple, found)) if found is not None else ():
                if runs_ and a <= runs_[-1][1]:
                    runs_[-1][1] = max(runs_[-1][1], int(b))
                else:
                    runs_.append([int(a), int(b)])
            for a, b in runs_:
                kept.append(raw[at:a])
                at = b
            out.append((len(raw), runs_, b"".join([*kept, raw[at:]])))
        return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])

    found = materialize(repeated_ranges(docs, length, anchor_bytes, meeting, id_col, text_col), "ranges")
    rows = docs.select(F.col(id_col).alias("doc_id"), _document(id_col, text_col).alias("doc"), text_of(text_col).alias("text"))
    return rows.join(found, "doc", "left").select("doc_id", cut_out("text", "ranges").alias("r")).select("doc_id", "r.*")
