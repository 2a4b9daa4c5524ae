"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if tiles - stretches of words that both
have, each word used once - cover most of the item, in whatever order they
stand.  Runs of a few words that the two share are the seeds: only documents
with a seed of an item are tiled against it.  Tiling marks the longest
matches first and finds them by rolling hashes (running Karp-Rabin).

The benchmark is a query set held against all documents, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import text_of

#: Fewest words of a tile, and the part of an item's words that tiles must cover.
TILE_WORDS = 5
COVERAGE = 0.8
#: Characters of benchmark text held against the documents at a time.
BLOCK_CHARS = 8_000_000

#: Letters A-Z in lower case; ASCII punctuation and control characters as blanks.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(PLAIN).split()


def rolling(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive ids, by Horner's rule over all places at once."""
    if len(ids) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        out = out * BASE + ids[i:len(ids) - n + 1 + i]
    return out


def tiles(item: list[int], text: list[int], least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (start in ``item``, start in ``text``, length), the longest marked first."""
    free_item, free_text, out = [True] * len(item), [True] * len(text), []
    length = max(least, min(len(item), len(text)))
    while True:
        matches, longest = [], 0
        places = defaultdict(list)
        for at in windows(item, free_item, length):
            places[at[1]].append(at[0])
        for t, key in windows(text, free_text, length):
            for p in places.get(key, ()):
                n = 0
                while p + n < len(item) and t + n < len(text) and free_item[p + n] and free_text[t + n] and item[p + n] == text[t + n]:
                    n += 1
                if n >= length:  # else only the hashes agree
                    matches.append((-n, p, t))
                    longest = max(longest, n)
        if longest > 2 * length:
            length = longest
            continue
        for n, p, t in sorted(matches):
            if all(free_item[p:p - n]) and all(free_text[t:t - n]):
                free_item[p:p - n] = free_text[t:t - n] = [False] * -n
                out.append((p, t, -n))
        if length == least:
            return out
        length = max(least, length // 2)


def windows(ids: list[int], free: list[bool], n: int):
    """Start and Karp-Rabin hash of each ``n`` consecutive unmarked ids."""
    mask, top = (1 << 61) - 1, pow(1_000_003, n - 1, (1 << 61) - 1)
    value = run = 0
    for i, x in enumerate(ids):
        if not free[i]:
            value = run = 0
            continue
        if run >= n:
            value = (value - (ids[i - n] + 1) * top) % mask
        value, run = (value * 1_000_003 + x + 1) % mask, run + 1
        if run >= n:
            yield i - n + 1, value


class Benchmark:
    """One block of benchmark items, indexed by their seeds."""

    def __init__(self, items: list[tuple[int, str]], least: int = TILE_WORDS):
        self.least, self.ids, self.items = least, {}, {}
        seeds = defaultdict(set)
        for item_id, text in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            self.items[item_id] = ids
            for seed in rolling(np.array(ids, np.uint64), least).tolist():
                seeds[seed].add(item_id)
        self.seeds = dict(seeds)
        self.sorted = np.array(sorted(seeds), np.uint64)

    def leaks(self, text: str, coverage: float) -> list[tuple[int, float, int, int]]:
        """Item, covered share, number of tiles and longest tile, for items covered to ``coverage`` or more."""
        get = self.ids.get
        ids = np.array([get(w, 0) for w in words_of(text)], np.uint64)
        if len(ids) < self.least or not len(self.sorted):
            return []
        known = np.convolve(ids > 0, np.ones(self.least, np.int8), "valid") == self.least
        at = np.flatnonzero(known)
        if not len(at):
            return []
        keys = rolling(ids, self.least)[at]
        near = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        shared = defaultdict(list)
        for place, key in zip(at[self.sorted[near] == keys].tolist(), keys[self.sorted[near] == keys].tolist()):
            for item_id in self.seeds[key]:
                shared[item_id].append(place)
        out = []
        for item_id, places in shared.items():
            item = self.items[item_id]
            keep = np.zeros(len(ids), bool)  # a tile is made of seeds, so all other words can't match
            for i in range(self.least):
                keep[np.array(places) + i] = True
            found = tiles(item, np.where(keep, ids, 0)[keep | np.append(keep[1:], False)].tolist(), self.least)
            covered = sum(n for _, _, n in found) / len(item)
            if covered >= coverage:
                out.append((item_id, covered, len(found), max(n for _, _, n in found)))
        return sorted(out)


def blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, one at a time."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")).where("id IS NOT NULL").distinct()
    n = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for i in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id"), F.lit(n)) == i).collect()]


def leaks_column(docs: DataFrame, items: list[tuple[int, str]], text: Column, least: int, coverage: float) -> Column:
    """:meth:`Benchmark.leaks` of one block for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(items)  # a block of bounded size

    @F.pandas_udf("array<struct<item_id:bigint,coverage:double,n_tiles:int,longest:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Benchmark(shared.value, least)
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("item_id", "coverage", "n_tiles", "longest"), x)) for x in index.leaks(t, coverage)])

    return found(F.coalesce(text, F.lit("")))


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = TILE_WORDS, coverage: float = COVERAGE,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage``, ``n_tiles`` and ``longest`` (words) for each item that a document leaks.

    Case and ASCII punctuation do not count.  Null texts are empty; items of
    fewer than ``least`` words are too short to be told from ordinary prose
    and are never found.  Repeated rows are each returned; empty tables give
    no rows.
    """
    out = []
    for items in blocks(benchmark, "item_id", "text"):
        found = docs.select(F.col(id_col).cast("long").alias("doc_id"), leaks_column(docs, items, F.col(text_col), least, coverage).alias("found"))
        out.append(found.select("doc_id", F.inline("found")))
    return reduce(DataFrame.unionByName, out)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: int = TILE_WORDS, coverage: float = COVERAGE,
                  text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that leak an item of the benchmark; all columns stay."""
    for items in blocks(benchmark, "item_id", "text"):
        docs = docs.where(F.size(leaks_column(docs, items, F.col(text_col), least, coverage)) == 0)
    return docs
