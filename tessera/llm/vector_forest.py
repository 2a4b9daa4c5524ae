"""Approximate nearest neighbours by cosine: a forest of sorted hash strings.

The vectors are dealt out to shards of bounded size.  For each of its trees a
shard keeps its vectors sorted by a long string of random-hyperplane bits.  A
query finds, by binary search, the vectors that share its longest prefix in
any tree, then goes up one bit at a time in all trees together until it has
gathered enough candidates; their cosines are computed from the vectors
themselves.  Every query visits every shard, so neither a cluster nor a
vector with very many copies makes one shard larger than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import runs

#: Trees, and bits of each hash string.
TREES, BITS = 48, 32
#: A query's candidates are at least this share of a shard.  Vectors without any clusters need as
#: much for a recall over 0.9; where neighbours are close, the longest prefixes hold them already.
CANDIDATE_SHARE = 0.45
SHARD_ROWS = 8192


class Forest:
    """The sorted hash strings of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        planes = np.random.default_rng(seed).standard_normal((TREES, BITS, vectors.shape[1]))
        self.planes, self.trees = planes, []
        for tree in planes:
            strings = self.strings(tree, vectors)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    @staticmethod
    def strings(tree: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ tree.T > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the ``k`` nearest candidates of each query, its own id left out."""
        enough = int(np.ceil(CANDIDATE_SHARE * len(self.ids))) + k + 1
        masks = (1 << np.arange(BITS + 1, dtype=np.int64)) - 1  # by bits left out at the end
        spans = []
        for tree, (strings, _) in zip(self.planes, self.trees):
            own = self.strings(tree, queries)[:, None]
            spans.append((np.searchsorted(strings, own & ~masks), np.searchsorted(strings, own | masks, "right")))
        sizes = sum(b - a for a, b in spans)
        for q, query in enumerate(queries):
            found = np.zeros(len(self.ids), bool)
            for left_out in range(min(int(np.searchsorted(sizes[q], enough)), BITS), BITS + 1):
                for (a, b), (_, order) in zip(spans, self.trees):
                    found[order[a[q, left_out]:b[q, left_out]]] = True
                if np.count_nonzero(found) >= enough:
                    break
            at = np.flatnonzero(found & (self.ids != query_ids[q]))
            cosines = np.einsum("ij,j->i", self.vectors[at], query) / (self.norms[at] * np.sqrt(np.einsum("i,i", query, query)))
            best = np.lexsort((self.ids[at], -cosines))[:k]
            yield self.ids[at][best], cosines[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    The score is the cosine in double precision; of equal scores the smaller
    id comes first, and rows with the query's own id are no candidates.
    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without id; exactly repeated rows count once.  Vectors
    of different lengths are not compared.  Empty tables give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).distinct())

    index = usable(vectors)
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = index.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "vector")
    asked = usable(queries).select(F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, forest = None, [], None
        for (width, shard, kind), rows in runs(batches, "width", "shard", "kind"):
            if place != (width, shard):
                place, parts, forest = (width, shard), [], None
            part = rows.column("id").to_numpy(), rows.column("vector").flatten().to_numpy().reshape(-1, width)
            if kind == 0:
                parts.append(part)
                continue
            if forest is None and parts:
                forest = Forest(*(np.concatenate(x) for x in zip(*parts)))
                parts = []
            if forest is None:
                continue
            for query_id, (ids, scores) in zip(part[0], forest.nearest(part[1], part[0], k)):
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(np.full(len(ids), query_id)), "vec_id": pa.array(ids), "score": pa.array(scores)})

    found = (dealt.unionByName(asked).repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "kind")
             .mapInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
