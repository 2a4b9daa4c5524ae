"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits.

A fingerprint is cut into two halves.  Of two fingerprints that differ in at
most two bits, one half is equal or differs in a single bit, so each
fingerprint is indexed under its halves and under the first half with each
bit in turn left out; an equality join on these variants finds every pair,
and a pair is checked and told once, at the one variant that is its own.
Equal fingerprints are one row throughout, however many documents have them,
and a fingerprint can have no more than 2,080 others within two bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import id_and_text
from tessera.operators.graph import connected_components
from tessera.sources.snapshot import materialize

SHINGLE_WORDS = 3
#: The index finds pairs up to this distance.
MAX_BITS = 2
SEED = 42


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text, A-Z in lower case; 0 for a text without words.

    A bit is set if it is set in over half of the XXH64 values of all word
    shingles, repeats included.
    """
    import xxhash

    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line, digest = b" ".join(parts), xxhash.xxh64_intdigest
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    ends = starts[min(words, len(parts)):] - 1
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        pairs = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(ends), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a signed BIGINT of the same bits; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).astype(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def links(prints: DataFrame) -> DataFrame:
    """``a`` and ``b``: the ids of each two rows of (``id``, ``fp``) whose fingerprints differ in 1 or 2 bits.

    ``prints`` has each fingerprint once.  The index is 34 times as long, which
    the planner doesn't count in: without the hint it would take the index
    for small and send it whole to the driver and every executor.
    """
    high, low = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF)
    one_out = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.struct(
        (i + 2).alias("kind"), high.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))).alias("part")))
    whole = F.array(F.struct(F.lit(0).alias("kind"), high.alias("part")), F.struct(F.lit(1).alias("kind"), low.alias("part")))
    index = prints.select("id", "fp", F.inline(F.concat(whole, one_out)))
    a, b = index.alias("a"), index.alias("b")
    differs = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    in_high = F.bit_count(F.shiftrightunsigned(differs, 32))
    # Two that agree in the first half meet under each of its variants, and so do not count there.
    own = F.when(F.col("a.kind") == 0, F.lit(True)).when(F.col("a.kind") == 1, in_high == MAX_BITS).otherwise(in_high == 1)
    return (a.join(b.hint("merge"), (F.col("a.kind") == F.col("b.kind")) & (F.col("a.part") == F.col("b.part"))
                   & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differs) <= MAX_BITS) & own)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (BIGINT) and ``component_id`` for every row.

    ``component_id`` is the smallest id that links reach, from fingerprint to
    fingerprint, its own included.  Rows whose id is null get null there
    unless another document shares their component; repeated rows are all
    returned.  Null texts count as empty.  An empty table gives no rows.
    """
    rows = materialize(id_and_text(docs, id_col, text_col).select(
        "doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")), "simhash")
    prints = materialize(rows.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("least")), "simhash")
    arcs = links(prints.select("id", F.col("id").alias("fp"))).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    joined = materialize(prints.join(connected_components(prints.select("id"), arcs), "id"), "simhash")
    least = joined.groupBy("label").agg(F.min("least").alias("component_id"))
    labels = joined.join(least, "label").select(F.col("id").alias("fingerprint"), "component_id")
    return rows.join(materialize(labels, "simhash"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id; all columns stay.

    A null id comes after all others.  Rows that share their id are told apart
    by their texts, and of rows alike in both any one stays.
    """
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = materialize(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), fingerprint_column(F.col(text_col), words).alias("fp"))
                       .groupBy("fp", "id", "digest").agg(F.count("*").alias("n")), "simhash")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest", "n")
    prints = materialize(rows.groupBy("fp").agg(F.min(order).alias("first")), "simhash")
    ids = prints.select(F.col("fp").alias("id"), "fp")
    joined = connected_components(ids.select("id"), links(ids).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = materialize(prints.join(joined, prints["fp"] == joined["id"]).select("fp", "first", "label"), "simhash")
    kept = materialize(labels.groupBy("label").agg(F.min("first").alias("kept")), "simhash")
    chosen = labels.join(kept, "label").select("fp", "kept")
    same = lambda keys: docs[id_col].eqNullSafe(keys["_id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == keys["_digest"])
    gone = materialize(rows.join(chosen, "fp").where(~(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("digest") == F.col("kept.digest"))))
                       .select(F.col("id").alias("_id"), F.col("digest").alias("_digest")), "simhash")
    left = docs.join(gone, same(gone), "left_anti")
    repeated = materialize(kept.where("kept.n > 1").select(F.col("kept.id").alias("_id"), F.col("kept.digest").alias("_digest")), "simhash")
    if repeated.isEmpty():
        return left
    return left.join(repeated, same(repeated), "left_anti").unionByName(left.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))
