"""Scores texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts up to five bytes long with the counts of
the byte that followed.  A byte that a context has not seen costs an escape
to the next shorter one, where the symbols of the longer are excluded.  A
text's score is the sum over its bytes and its end.

The trie grows with the corpus, so no machine ever holds it.  Documents are
packed into blocks of bounded size, and each block asks for the byte strings
and words that occur in it.  The requests are dealt out by context, where the
counts of all blocks are added up and the probabilities worked out, and the
answers go back to their blocks, in which the texts are then scored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import runs
from tessera.llm.text import text_of
from tessera.sources.snapshot import materialize

#: Longest context in bytes.  A context and the byte after it fit one 64-bit number.
ORDER = 5
#: Text in a block, and text looked at together, in bytes.
BLOCK_BYTES, CHUNK_BYTES = 24 << 20, 2 << 20
#: Stands before and after each text; UTF-8 has no such byte.
EDGE = b"\xff"

GRAMS, WORDS, PAIRS, TEXTS = 0, 1, 2, 3
ROW = "kind INT, bucket INT, block BIGINT, keys BINARY, counts BINARY, sizes ARRAY<BIGINT>, ids ARRAY<BIGINT>, flags ARRAY<BOOLEAN>"
ROW_ARROW = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                       ("sizes", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("flags", pa.list_(pa.bool_()))])


def _row(kind: int, bucket: int, block: int, keys: bytes, counts: bytes = b"", sizes=None, ids=None, flags=None) -> pa.RecordBatch:
    values = (kind, bucket, block, zstandard.compress(keys, 1), zstandard.compress(counts, 1), sizes, ids, flags)
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ROW_ARROW)], schema=ROW_ARROW)


def _packed(sorted_numbers: np.ndarray) -> bytes:
    return np.diff(sorted_numbers, prepend=np.uint64(0)).tobytes()


def _unpacked(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(keys), np.uint64), dtype=np.uint64)


def _counts(row: dict, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row["counts"]), kind)


def _grams(texts: list[bytes]) -> np.ndarray:
    """For each byte of each text and for its end: the ``ORDER`` bytes before it and itself, as one number."""
    raw = np.frombuffer(b"".join(EDGE * ORDER + t + EDGE for t in texts) + EDGE * ORDER, np.uint8)
    out = np.zeros(len(raw) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        out = out << np.uint64(8) | raw[i:len(raw) - ORDER + i]
    ends = np.cumsum([len(t) + ORDER + 1 for t in texts])
    own = np.ones(len(out), bool)
    for i in range(1, ORDER + 1):
        own[ends - i] = False  # these reach into the next text
    return out[own]


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _chunks(texts: list[bytes], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= most or i == len(texts) - 1:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0


def _tokens(text: bytes) -> list[bytes]:
    return text.lower().split()


def _requests(block: int, ids: list, texts: list[bytes], learn: list[bool], buckets: int) -> Iterator[pa.RecordBatch]:
    """A block's texts, and what it asks for: strings and words with their counts in the texts to learn from."""
    yield _row(TEXTS, -1, block, b"".join(texts), sizes=[len(t) for t in texts], ids=ids, flags=learn)
    found, words = [], Counter()
    for taught in (True, False):
        own = [t for t, x in zip(texts, learn) if x == taught]
        for _, chunk in _chunks(own):
            keys, n = np.unique(_grams(chunk), return_counts=True)
            found.append((keys, n if taught else np.zeros(len(keys), np.int64)))
            for t in chunk:
                words.update(_tokens(t)) if taught else words.update(dict.fromkeys(_tokens(t), 0))
    keys, n = _added(*(np.concatenate(x) for x in zip(*found)))
    pairs, n_pairs = _added(keys & np.uint64(0xFFFF), n)
    yield _row(PAIRS, -1, block, _packed(pairs), n_pairs.astype(np.int64).tobytes())
    where = ((keys >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(40503) >> np.uint64(4)) % np.uint64(buckets)
    order = np.argsort(where, kind="stable")
    cuts = np.searchsorted(where[order], np.arange(buckets + 1))
    by_bucket: list[list[bytes]] = [[] for _ in range(buckets)]
    for w in words:
        by_bucket[zlib.crc32(w) % buckets].append(w)
    for b in range(buckets):
        at = order[cuts[b]:cuts[b + 1]]
        if len(at):
            yield _row(GRAMS, b, block, _packed(keys[at]), n[at].astype(np.int64).tobytes())
        if by_bucket[b]:
            yield _row(WORDS, b, block, b"\n".join(by_bucket[b]), np.array([words[w] for w in by_bucket[b]], np.int64).tobytes())


def _look_up(table: tuple[np.ndarray, ...], keys: np.ndarray) -> list[np.ndarray]:
    """Each column of a table with sorted keys at ``keys``; 0 where it lacks them."""
    at = np.minimum(np.searchsorted(table[0], keys), max(len(table[0]) - 1, 0))
    if not len(table[0]):
        return [np.zeros(len(keys), np.int64) for _ in table[1:]]
    return [np.where(table[0][at] == keys, c[at], 0) for c in table[1:]]


class Places:
    """Where numbers stand in a sorted array: a hash table first, a binary search for those that share a slot."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint64(64 - min(24, len(keys).bit_length() + 2))
        self.slots = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return at


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the model's probability for the last byte of each key after the others.

    ``keys`` hold all strings with their last two context bytes, so that every
    longer context is complete; ``pairs`` are the counts of all two-byte strings.
    """
    byte = np.uint64(8)
    every = np.arange(1 << 16, dtype=np.uint64)
    levels = {1: (every[pairs > 0], pairs[pairs > 0]), 0: _added(every & np.uint64(255), pairs)}
    levels[0] = tuple(x[levels[0][1] > 0] for x in levels[0])
    known = keys[counts > 0], counts[counts > 0]
    for k in range(ORDER, 1, -1):
        levels[k] = known = _added(known[0] & np.uint64((1 << 8 * (k + 1)) - 1), known[1])
    out = np.zeros(len(keys))
    done = np.zeros(len(keys), bool)
    seen_symbols = seen_below = np.zeros(len(keys), np.int64)
    for k in range(ORDER, -1, -1):
        strings, n = levels[k]
        # Of each context: what followed it, how many different symbols, and how often those follow the next shorter one.
        below = _look_up(levels[k - 1], strings & np.uint64((1 << 8 * k) - 1))[0] if k else np.zeros(len(n), np.int64)
        contexts, total = _added(strings >> byte, n)
        symbols, short = _added(strings >> byte, np.ones(len(n), np.int64))[1], _added(strings >> byte, below)[1]
        own = keys & np.uint64((1 << 8 * (k + 1)) - 1)
        count = _look_up(levels[k], own)[0]
        all_n, n_symbols, n_below = _look_up((contexts, total, symbols, short), own >> byte)
        new = n_symbols - seen_symbols  # symbols that no longer context has ruled out
        mass = (all_n - seen_below + new).clip(1)
        hit, escape = ~done & (count > 0), ~done & (count == 0) & (new > 0)
        out[hit] += np.log10(count[hit] / mass[hit])
        out[escape] += np.log10(new[escape] / mass[escape])
        done |= hit
        seen_symbols, seen_below = n_symbols, n_below
    out[~done] -= np.log10(256 - len(levels[0][0]) if len(levels[0][0]) < 256 else 1)
    return out


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The model's and a plain word model's log10 probability of every whole text.

    The models learn from the rows where ``learn`` holds.  ``score`` is the
    byte model's.  ``base_score`` is that of single words, one count added to
    each: words are lower-cased (A-Z) and parted by ASCII white space, and
    each text's end is a token too.  ``n_tokens`` counts the text's tokens,
    ``n_known`` those learnt, ``train_tokens`` all that were learnt from.

    A null text is empty, a null ``learn`` false.  Repeated rows are each
    scored, and learnt from; an empty table gives no rows.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, rows = TaskContext.get().partitionId() << 24, 0, []
        for batch in batches:
            for i, text, taught in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append((i, text.encode("utf-8", "surrogatepass"), taught))
                size += len(rows[-1][1])
                if size >= BLOCK_BYTES:
                    yield from _requests(block, *map(list, zip(*rows)), buckets)
                    block, size, rows = block + 1, 0, []
        if rows:
            yield from _requests(block, *map(list, zip(*rows)), buckets)

    rows = docs.select(F.col(id_col).cast("long"), text_of(text_col), F.coalesce(learn, F.lit(False)))
    asked = materialize(rows.mapInArrow(pack, ROW), "lm-requests")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"pair": pa.array(_unpacked(r["keys"]).astype(np.int64)), "n": pa.array(_counts(r, "<i8"))})

    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in asked.where(F.col("kind") == PAIRS).mapInArrow(counted, "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n  # 65,536 rows at most

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for key, part in runs(batches, "kind", "bucket"):
            if place != key and held:
                yield from answered(place, held)
                held = []
            place = key
            held += part.to_pylist()
        if held:
            yield from answered(place, held)

    def answered(place: tuple[int, int], asked_for: list[dict]) -> Iterator[pa.RecordBatch]:
        kind, bucket = place
        if kind == GRAMS:
            keys = [_unpacked(r["keys"]) for r in asked_for]
            whole, n = _added(np.concatenate(keys), np.concatenate([_counts(r, "<i8") for r in asked_for]))
            found = log_probabilities(whole, n, pairs).astype("<f4")
            for r, own in zip(asked_for, keys):
                yield _row(kind, bucket, r["block"], _packed(own), found[np.searchsorted(whole, own)].tobytes())
            return
        totals: Counter = Counter()
        words = [zstandard.decompress(r["keys"]).split(b"\n") for r in asked_for]
        for r, own in zip(asked_for, words):
            for w, n in zip(own, _counts(r, "<i8").tolist()):
                totals[w] += n
        yield _row(PAIRS, bucket, -1, b"", sizes=[sum(totals.values()), sum(n > 0 for n in totals.values())])
        for r, own in zip(asked_for, words):
            yield _row(kind, bucket, r["block"], b"\n".join(own), np.array([totals[w] for w in own], np.int64).tobytes())

    requests = asked.where(F.col("kind") < PAIRS).repartition(buckets, "kind", "bucket").sortWithinPartitions("kind", "bucket")
    answers = materialize(requests.mapInArrow(answer, ROW), "lm-answers")
    sums = answers.where(F.col("kind") == PAIRS).agg(F.sum(F.get("sizes", F.lit(0))), F.sum(F.get("sizes", F.lit(1)))).first()
    taught = asked.where(F.col("kind") == TEXTS).agg(F.sum(F.size(F.filter("flags", lambda x: x)))).first()[0] or 0
    n_all, n_distinct = (sums[0] or 0) + taught, (sums[1] or 0) + (taught > 0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, strings, words = None, [], {}
        for key, part in runs(batches, "block", "kind"):
            if key[0] != block:
                block, strings, words = key[0], [], {}
            for r in part.to_pylist():
                if r["kind"] == GRAMS:
                    strings.append((_unpacked(r["keys"]), _counts(r, "<f4")))
                elif r["kind"] == WORDS:
                    words.update(zip(zstandard.decompress(r["keys"]).split(b"\n"), _counts(r, "<i8").tolist()))
                else:
                    yield from score_block(r, strings, words)

    def score_block(r: dict, strings: list, words: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
        keys, values = (np.concatenate(x) for x in zip(*strings))
        order = np.argsort(keys)
        places, values = Places(keys[order]), values[order].astype(float)
        raw, ends = zstandard.decompress(r["keys"]), np.cumsum(r["sizes"]).tolist()
        texts = [raw[a:b] for a, b in zip([0, *ends], ends)]
        for start, chunk in _chunks(texts):
            firsts = np.cumsum([0, *(len(t) + 1 for t in chunk[:-1])])
            model = np.add.reduceat(values[places.of(_grams(chunk))], firsts)
            counts = [np.array([*map(words.__getitem__, _tokens(t)), taught], np.int64) for t in chunk]
            at = slice(start, start + len(chunk))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(r["ids"][at], pa.int64()), "held_out": pa.array([not x for x in r["flags"][at]]),
                "n_tokens": pa.array([len(c) for c in counts], pa.int64()), "n_known": pa.array([int((c > 0).sum()) for c in counts], pa.int64()),
                "train_tokens": pa.array([n_all] * len(chunk), pa.int64()),
                "base_score": pa.array([float(np.log10((c + 1) / (n_all + n_distinct + 1)).sum()) for c in counts]), "score": pa.array(model)})

    texts = asked.where(F.col("kind") == TEXTS)
    joined = answers.where(F.col("kind") < PAIRS).unionByName(texts).repartition("block").sortWithinPartitions("block", "kind")
    return joined.mapInArrow(scored, "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE")
