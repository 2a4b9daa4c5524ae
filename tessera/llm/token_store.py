"""Token-id files: one zstandard frame per document under a shared dictionary.

A store is a folder of three Parquet datasets, so that any store Spark can
write to (and its commit protocol, which survives lost executors) will do:

``dictionary``  one row: the trained dictionary and its CRC-32
``packs``       rows of ordered documents: the frames joined in ``payload``, and
                beside it the index (``doc_ids``, ``n_tokens`` and byte ``offsets``),
                the dictionary's hash and the range of ids, so that one short
                document is read by decompressing one small frame
``shards``      tokens before each shard, so that positions are global

Documents are in ascending id order over the whole store.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import id_and_text

#: Documents whose ids train the dictionary (about so many, at most twice that), and the tokens taken from each.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_TOKENS = 4000
DICTIONARY_BYTES = 65536

#: Compressed bytes after which a pack is closed; a longer document has a pack of its own.
PACK_BYTES = 1 << 22

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

#: Letters for which Python's tables and the library's can be of different age: all beyond Cyrillic.
NEWER_SCRIPTS = re.compile("[\u0530-\U0010ffff]")

#: Parts words that are encoded together.
MARK = "\x01"

PACK_SCHEMA = ("shard INT, first_id BIGINT, last_id BIGINT, before BIGINT, total BIGINT, width INT, dictionary_crc32 BIGINT, "
               "doc_ids ARRAY<BIGINT>, n_tokens ARRAY<BIGINT>, offsets ARRAY<BIGINT>, payload BINARY")

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that knows neither case nor blanks.

    Such a vocabulary composes letters (NFC), puts them in lower case and
    encodes runs of letters apart from all else, so a text can be cut at its
    blanks, and each distinct word is encoded once by the library and remembered.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        if [x["type"] for x in (json.loads(vocabulary)["normalizer"] or {}).get("normalizers", [])] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the vocabulary must compose letters, ignore the kind of blank and put letters in lower case")
        self.normalizer = self.tokenizer.normalizer
        self.tokenizer.normalizer = normalizers.Sequence([])  # done for whole texts below
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() < 1 << 16 else 4
        (self.mark,) = self._ids(MARK)
        self.model, self.byte_letters = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.raw = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def of(vocabulary: str) -> WordEncoder:
        key = zlib.crc32(vocabulary.encode())
        if key not in _encoders:
            _encoders[key] = WordEncoder(vocabulary)
        return _encoders[key]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned integers of ``width`` bytes."""
        familiar = not NEWER_SCRIPTS.search(text)
        if not familiar:
            text = self.normalizer.normalize_str(text)
        else:  # the same, and faster
            text = unicodedata.normalize("NFC", text)
            # A sigma's lower case would depend on its place in the word.
            text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, new = {}, set(words)
            self._learn(new, familiar)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str], familiar: bool) -> None:
        """Remember the ids of ``words``.

        Letters and the signs after them are encoded apart.  Where all letters
        are ``familiar`` to every Unicode version, a word of letters alone is
        one piece, so the library's model takes it as it is.  The other words
        go to the whole library together, parted by a control character that,
        between blanks, is always one id that no other text has.
        """
        known = self.known
        ending = [(w, stem, w[len(stem):]) for w in words if (stem := w.rstrip(punctuation)) != w and stem.isalpha()]
        plain = words.difference([w for w, _, _ in ending])
        plain.update(part for _, *parts in ending for part in parts if part not in known)
        if familiar:
            letters = [w for w in plain if w.isalpha()]
            known.update([(w, self._piece(w)) for w in letters])
            plain.difference_update(letters)
        odd = [w for w in plain if MARK in w]
        known.update((w, np.array(self._ids(w), f"<u{self.width}").tobytes()) for w in odd)
        plain = list(plain.difference(odd))
        for i in range(0, len(plain), 1000):
            part = plain[i:i + 1000]
            ids = np.array(self._ids(f" {MARK} ".join(part)), f"<u{self.width}")
            cuts = (np.flatnonzero(ids == self.mark) * self.width).tolist()
            raw = ids.tobytes()
            known.update(zip(part, (raw[a:b] for a, b in zip([0, *(c + self.width for c in cuts)], [*cuts, len(raw)]))))
        known.update([(w, known[stem] + known[signs]) for w, stem, signs in ending])

    def _piece(self, word: str) -> bytes:
        """The ids of a word that the library would not split."""
        if not word.isascii():
            ((word, _),) = self.byte_letters.pre_tokenize_str(word)
        return b"".join([self.raw[token.id] for token in self.model.tokenize(word)])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for id arrays like ``samples``; of their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return (b"".join(samples)[-DICTIONARY_BYTES:] + bytes(8))


def dictionary_sample(rows: DataFrame, n_rows: int) -> DataFrame:
    """The rows that train the dictionary, chosen by id and text together, as many rows can share either."""
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(n_rows, 1))) < DICTIONARY_DOCUMENTS
    return rows.where(chosen).limit(2 * DICTIONARY_DOCUMENTS)


def write_token_store(docs: DataFrame, vocabulary: str, path: str, end_id: int,
                      shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the store to the new folder ``path``.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file.  A null text
    counts as empty; a null id sorts first; rows that repeat an id are all
    kept, next to each other.  An empty table gives a store without packs.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    n_rows = rows.count()
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(vocabulary)  # a vocabulary file, a few MB

    @F.pandas_udf("binary")
    def sample_ids(texts: pd.Series) -> pd.Series:
        encoder = WordEncoder.of(shared.value)
        return texts.map(lambda t: encoder.encode(t)[:encoder.width * DICTIONARY_TOKENS])

    samples = [r[0] for r in dictionary_sample(rows, n_rows).select(sample_ids("text")).collect()]
    dictionary = train_dictionary(sorted(bytes(x) for x in samples))
    crc, width = zlib.crc32(dictionary), WordEncoder.of(vocabulary).width
    spark.createDataFrame([(crc, bytearray(dictionary))], "crc32 BIGINT, content BINARY").coalesce(1).write.parquet(
        f"{path}/dictionary")

    steps = [i / shards for i in range(1, shards)]
    bounds = (rows.select(F.percentile_approx("doc_id", steps, 10_000)).first()[0] if steps and n_rows else None) or []

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(shared.value)
        prepared = zstandard.ZstdCompressionDict(dictionary)
        prepared.precompute_compress(level=1)  # else each of the small frames pays for it
        squeeze = zstandard.ZstdCompressor(dict_data=prepared)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # so that a task never holds a whole batch's ids
                part, counts, frames = batch.slice(at, 256), [], []
                for text in part.column("text"):
                    got = encoder.encode(text.as_py()) + end
                    counts.append(len(got) // encoder.width)
                    frames.append(squeeze.compress(got))
                ids = part.column("doc_id")
                found = np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(), "right")
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "shard": pa.array(found, pa.int32()),
                                                  "n_tokens": pa.array(counts, pa.int64()), "frame": pa.array(frames, pa.binary())})

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, ids, counts, frames, size = None, 0, [], [], [], 0

        def closed() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_id": pa.array([min(known, default=None)], pa.int64()),
                "last_id": pa.array([max(known, default=None)], pa.int64()), "before": pa.array([before], pa.int64()),
                "total": pa.array([sum(counts)], pa.int64()), "width": pa.array([width], pa.int32()),
                "dictionary_crc32": pa.array([crc], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                "offsets": pa.array([np.cumsum([0, *map(len, frames)]).tolist()], pa.list_(pa.int64())),
                "payload": pa.array([b"".join(frames)], pa.binary())})

        for batch in batches:
            for s, i, n, frame in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "n_tokens", "frame"))):
                if ids and (s != shard or size + len(frame) > PACK_BYTES):
                    yield closed()
                    before = before + sum(counts) if s == shard else 0
                    ids, counts, frames, size = [], [], [], 0
                shard, size = s, size + len(frame)
                ids.append(i)
                counts.append(n)
                frames.append(frame)
        if ids:
            yield closed()

    (rows.mapInArrow(encoded, "doc_id BIGINT, shard INT, n_tokens BIGINT, frame BINARY")
     .repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "n_tokens", "frame")
     .mapInArrow(packs, PACK_SCHEMA).write.parquet(f"{path}/packs"))
    stored = spark.read.schema(PACK_SCHEMA).parquet(f"{path}/packs")
    totals = sorted(stored.groupBy("shard").agg(F.sum("total")).collect())  # a row for each shard
    starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
    spark.createDataFrame([(s, b) for (s, _), b in zip(totals, starts)], "shard INT, start BIGINT").coalesce(
        1).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens before the document), ``n_tokens`` and ``ids`` (little-endian uint32).

    With ``doc_id``, Spark skips the packs outside its range of ids and only
    that document's frames are decompressed.
    """
    crc, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    starts = dict(map(tuple, spark.read.parquet(f"{path}/shards").collect()))  # a row for each shard
    packs = spark.read.schema(PACK_SCHEMA).parquet(f"{path}/packs")
    if doc_id is not None:
        packs = packs.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    dictionary = bytes(dictionary)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for pack in batch.to_pylist():
                if pack["dictionary_crc32"] != crc:
                    raise ValueError("a pack was written under another dictionary")
                start, out, payload = starts[pack["shard"]] + pack["before"], [], memoryview(pack["payload"])
                for i, n, a, b in zip(pack["doc_ids"], pack["n_tokens"], pack["offsets"], pack["offsets"][1:]):
                    if doc_id is None or i == doc_id:
                        ids = np.frombuffer(expand.decompress(payload[a:b]), f"<u{pack['width']}").astype("<u4")
                        out.append((i, start, n, ids.tobytes()))
                    start += n
                if out:
                    columns = zip(("doc_id", "start", "n_tokens", "ids"), zip(*out),
                                  (pa.int64(), pa.int64(), pa.int64(), pa.binary()))
                    yield pa.RecordBatch.from_pydict({name: pa.array(v, kind) for name, v, kind in columns})

    return packs.mapInArrow(documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
