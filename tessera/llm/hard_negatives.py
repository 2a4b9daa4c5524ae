"""Hard negatives: rows of another label that score close below an anchor's best matches.

Every row is scored against every anchor, block by block, but few pairs
leave a block: first the block's best matches of each anchor's own label,
and, once the best of all blocks are settled, the first rows of other labels
in each match's window.  These pairs are shuffled by anchor and sorted by
falling score within their partitions (a secondary sort), so that an iterator
can read them as a stream: a match opens a window, the negatives that follow
go to the windows that are open, and a window closes when it is full or the
scores fall below it.  No anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import runs
from tessera.llm.vectors import all_finite, as_matrix
from tessera.operators.relational import top_n_per_group
from tessera.sources.snapshot import materialize

#: Most rows and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 16_384
#: Scores computed at once.
TILE = 4_000_000
#: Components are whole numbers of less than this size, so that scores fit 64 bits.
LARGEST_COMPONENT = 2**26


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All exact inner products of two lists of integer vectors."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision, which is much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_of_each(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores in every row; of equal ones, those with the smaller ids."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, col = np.nonzero(allowed)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def _blocks(rows: DataFrame, anchors: DataFrame, pick, schema: str) -> DataFrame:
    """``pick(anchor columns, row columns)`` for the anchors of a block and some of the rows that meet them, over all pairs of blocks."""
    n, m = rows.count(), anchors.count()
    row_blocks, anchor_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-m // BLOCK_ANCHORS))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(df: DataFrame, blocks: int):
        return F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")

    asked = anchors.select(F.size("vector").alias("width"), every(row_blocks).alias("row_block"), dealt(anchors, anchor_blocks).alias("anchor_block"),
                           F.lit(0).alias("kind"), "id", "label", "vector", "matches")
    met = rows.select(F.size("vector").alias("width"), dealt(rows, row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"),
                      F.lit(1).alias("kind"), "id", "label", "vector", F.lit(None).cast("array<bigint>").alias("matches"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, anchor = None, [], None
        for (*here, kind), part in runs(batches, "width", "row_block", "anchor_block", "kind"):
            if place != here:
                place, parts, anchor = here, [], None
            if kind == 0:
                parts.append(part)
                continue
            if anchor is None and parts:
                table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                anchor, parts = (table.column("id").to_numpy(), table.column("label").to_numpy(),
                                 as_matrix(table.column("vector")), table.column("matches")), []
            if anchor is None:
                continue
            row = part.column("id").to_numpy(), part.column("label").to_numpy(), as_matrix(part.column("vector"))
            step = max(1, TILE // part.num_rows)
            for a in range(0, len(anchor[0]), step):
                yield pa.RecordBatch.from_pydict(pick(tuple(x[a:a + step] for x in anchor), row))

    return (asked.unionByName(met).repartition(row_blocks * anchor_blocks, "width", "row_block", "anchor_block")
            .sortWithinPartitions("width", "row_block", "anchor_block", "kind").mapInArrow(meet, schema))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component is multiplied by ``scale`` and rounded down; a score is the
    exact integer inner product of two such vectors.  An anchor's positives
    are the ``positives`` highest scoring other rows of its label; for each,
    the first ``negatives`` rows of other labels are returned that score from
    ``lowest`` to ``highest`` percent of it.  Equal scores go by the smaller id.

    Rows without id or label take no part, nor do vectors that are null, empty,
    hold null or non-finite components, or components of ``LARGEST_COMPONENT``
    once multiplied.  Exactly repeated rows count once.  Rows with an anchor's
    own id are neither its positives nor its negatives.  Of different anchors
    with one id, the one with the least label and vector counts.  Vectors of
    different lengths are not compared.  Empty tables give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        small = F.forall(x, lambda c: F.abs(c.cast("double") * scale) < LARGEST_COMPONENT)
        return (df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & all_finite(vector_col)).where(small)
                .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("vector")).distinct())

    rows = materialize(usable(vectors), "scored-rows")
    asked = (usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
             .select("id", "a.label", "a.vector", F.lit(None).cast("array<bigint>").alias("matches")))
    asked = materialize(asked, "anchors")

    def alike(anchor, row):
        ids, labels, x, _ = anchor
        scores = inner_products(x, row[2])
        a, r = first_of_each(scores, (labels[:, None] == row[1]) & (ids[:, None] != row[0]), row[0], positives)
        return {"anchor_id": ids[a], "score": scores[a, r], "id": row[0][r]}

    found = _blocks(rows, asked, alike, "anchor_id BIGINT, score BIGINT, id BIGINT")
    best = materialize(top_n_per_group(found, ["anchor_id"], [F.desc("score"), F.col("id")], positives), "positives")
    matches = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("matches"))
    scored = asked.drop("matches").join(matches, "id")

    def different(anchor, row):
        ids, labels, x, windows = anchor
        scores = inner_products(x, row[2])
        other = (labels[:, None] != row[1]) & (ids[:, None] != row[0])
        hits = [np.empty(0, np.int64)]
        sizes = np.diff(windows.offsets.to_numpy())
        flat = windows.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for w in range(sizes.max(initial=0)):
            has = np.flatnonzero(sizes > w)
            match = flat[starts[has] + w][:, None]
            near = scores[has]
            a, r = first_of_each(near, other[has] & (lowest * match <= 100 * near) & (100 * near <= highest * match), row[0], negatives)
            hits.append(has[a] * scores.shape[1] + r)
        a, r = np.divmod(np.unique(np.concatenate(hits)), scores.shape[1])
        return {"anchor_id": ids[a], "score": scores[a, r], "id": row[0][r]}

    negative = _blocks(rows, scored, different, "anchor_id BIGINT, score BIGINT, id BIGINT")
    pairs = negative.withColumn("negative", F.lit(1)).unionByName(best.drop("rank").withColumn("negative", F.lit(0)))
    # A score of zero is its own window: matches come before negatives of the same score.
    streamed = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, opened = None, []  # windows: positive's id, its score, negatives so far
        for batch in batches:
            out = []
            for anchor, score, key, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "id", "negative"))):
                if anchor != here:
                    here, opened = anchor, []
                if not negative:
                    opened.append([key, score, 0])
                    continue
                opened = [w for w in opened if w[2] < negatives and lowest * w[1] <= 100 * score]
                for w in opened:
                    if 100 * score <= highest * w[1]:
                        w[2] += 1
                        out.append((anchor, w[0], w[2], key, w[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, types)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return streamed.mapInArrow(windows_of, "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT")
