"""Graph operators: arcs, bounded minimum-label spreading, components, Pregel.

Data model
    ``adj``    (id, neighbors ARRAY<BIGINT>) - one row per parsed line
    ``arcs``   (src, dst)                     - one row per neighbour entry
    ``labels`` (id, label)                    - one row per vertex

Bounded label spreading
    Each round gives every vertex the minimum of its own label and the
    pre-round labels of the heads of its in-arcs.  Three vertex policies
    are supported (see :func:`spread_labels`).

How a round is executed
    The arc table never changes, so it is prepared once: sources with a very
    high out-degree are split into several *pieces* (a salt taken from a hash
    of the target) and the arcs are written as a table bucketed by
    (src, piece).  Per round only the vertices whose label changed in the
    last round send; their label rows are copied once per piece of their
    source and shuffled to the arc buckets, so the join reads the arcs in
    place.  Messages are pre-aggregated (``min``) inside each task before
    the shuffle by target, so a vertex that many others point at receives
    one row per task, not one per arc.  Each round's labels are written to
    their own folder, bucketed by vertex id, so the next merge of messages
    reads them in place; the folders bound the plan, survive executor loss
    and let a stopped job resume.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import least_of
from tessera.operators.relational import broadcast_if_small, emit_when
from tessera.session import HadoopFS, new_run_dir
from tessera.sources.snapshot import (bucketed_snapshot, completed_rounds, materialize, read_snapshot,
                                      round_path, snapshot_state)

# Arcs in a bucket: so few that a task can hold the labels they ask for, and
# so many that it is worth a task.
BUCKET_ARCS, LEAST_BUCKET_ARCS = 500_000, 20_000

# Rounds of a vertex program that run as one job where its rules allow that.
ROUNDS_AT_ONCE = 6

# From so many vertices on, a round in which fewer than one in FEW of them have
# news costs less on its own, without moving the others, than as part of such a job.
MANY_VERTICES, FEW = 1_000_000, 10

# Rounds of page ranks that run as one job.
RANK_ROUNDS_AT_ONCE = 7

# Saved per-round state: a vertex, its label, and whether the label changed.
STATE_SCHEMA = "id BIGINT, label BIGINT, changed BOOLEAN"

# Policies for which vertices take part in bounded label spreading.
ADOPT = "adopt"          # seeds are heads; neighbour-only ids join when reached
DECLARED = "declared"    # only ids that head a line; arcs into others dropped
ENDPOINTS = "endpoints"  # every arc end is a vertex, seeded with its own id


# ---------------------------------------------------------------- basic shapes

def adjacency_to_edges(adj: DataFrame) -> DataFrame:
    """One (src, dst) arc per neighbour entry; duplicates kept, empty lists give none."""
    return adj.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def distinct_heads(adj: DataFrame) -> DataFrame:
    return adj.select("id").distinct()


def all_vertices(adj: DataFrame) -> DataFrame:
    """Distinct ids of all heads and all neighbours."""
    return adj.select(F.explode(F.concat(F.array("id"), "neighbors")).alias("id")).distinct()


def initial_labels(vertices: DataFrame) -> DataFrame:
    """Label every vertex with its own id."""
    return vertices.select("id", F.col("id").alias("label"))


def graph_from_edges(arcs: DataFrame) -> DataFrame:
    """Distinct arc endpoints, each labelled with its own id."""
    ends = arcs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return initial_labels(ends)


def arc_least_end(arcs: DataFrame) -> DataFrame:
    """Each arc with the smaller of its two ends."""
    return arcs.select("src", "dst", least_of("src", "dst").alias("least"))


def vertex_degrees(adj: DataFrame) -> DataFrame:
    """Out- and in-degree of every head and neighbour.

    Each line yields its head with its out-degree and every neighbour entry
    with an in-degree of one, from a single scan; one aggregate, partial
    within each task, adds them up, so a hub costs one row per task.
    """
    entries = F.concat(
        F.array(F.struct(F.col("id").alias("v"), F.size("neighbors").cast("bigint").alias("o"),
                         F.lit(0).cast("bigint").alias("i"))),
        F.transform("neighbors", lambda n: F.struct(n.alias("v"), F.lit(0).cast("bigint").alias("o"),
                                                    F.lit(1).cast("bigint").alias("i"))))
    return (adj.select(F.inline(entries)).groupBy(F.col("v").alias("id"))
            .agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree")))


def min_neighbour_label(adj: DataFrame) -> DataFrame:
    """Per distinct head: the least of itself and every neighbour on all its lines.

    ``array_min`` works inside each row, so no arc is exploded or shuffled;
    only one row per line reaches the aggregate.
    """
    per_line = adj.select("id", F.least("id", F.array_min("neighbors")).alias("m"))
    return per_line.groupBy("id").agg(F.min("m").alias("min_id"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """(label, size): vertices per label, in label order."""
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
            .orderBy("label"))


# ------------------------------------------------------------ prepared arcs

@dataclass
class PreparedArcs:
    """Arcs bucketed by source in a catalog table, by (src, piece) if any is split, plus the split vertices."""

    arcs: DataFrame        # src, dst, piece (and target_piece where targets are split)
    hot: DataFrame | None           # id, pieces   (sources split into several pieces; None: no such source)
    hot_targets: DataFrame | None   # the same for targets
    partitions: int
    table: str
    path: str

    @property
    def keys(self) -> list[str]:
        """The columns that the arcs are bucketed by and joined on."""
        return _bucket_keys(self.hot)

    def release(self) -> None:
        """Drop the table and its folder, both made by :func:`prepare_arcs`."""
        spark = self.arcs.sparkSession
        spark.sql(f"DROP TABLE IF EXISTS `{self.table}`")
        HadoopFS(spark).delete_own(self.path)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _buckets(spark: SparkSession, arcs: int) -> int:
    """Buckets that hold at most ``BUCKET_ARCS`` arcs each, and more of them to use all partitions where that pays."""
    return max(1, math.ceil(arcs / BUCKET_ARCS), min(_shuffle_partitions(spark), arcs // LEAST_BUCKET_ARCS))


def _split_vertices(degrees: DataFrame, most: int) -> DataFrame | None:
    """(id, pieces) of the vertices with more than ``most`` arcs, from (id, n); None if there are none."""
    hot = degrees.where(F.col("n") > most).select("id", F.ceil(F.col("n") / F.lit(most)).cast("int").alias("pieces"))
    hot = materialize(hot, "split-vertices")
    return None if hot.isEmpty() else broadcast_if_small(hot)


def _bucket_keys(hot: DataFrame | None) -> list[str]:
    """Without split sources every piece is 0, which the planner leaves out of a join, and so wouldn't use buckets by it."""
    return ["src"] if hot is None else ["src", "piece"]


def _with_piece(arcs: DataFrame, end: str, other: str, hot: DataFrame | None, name: str) -> DataFrame:
    """Arcs with the piece of their ``end`` vertex that they belong to, told by a hash of the ``other`` end."""
    if hot is None:
        return arcs.withColumn(name, F.lit(0))
    piece = F.pmod(F.xxhash64(other), F.coalesce("pieces", F.lit(1))).cast("int").alias(name)
    return arcs.join(hot.withColumnRenamed("id", end), end, "left").select(*arcs.columns, piece)


def prepare_arcs(arcs: DataFrame, hot_degree: int | None = None,
                 partitions: int | None = None, split_targets: bool = False, columns: tuple[str, ...] = ()) -> PreparedArcs:
    """Split high-degree vertices and store the arcs, with their ``columns``, bucketed for repeated joins.

    ``hot_degree`` is the most arcs one (src, piece) group may hold; by
    default half of a partition's fair share.  Out-degrees are counted once
    (a partial aggregate) and stored; the split sources number at most
    ``arcs / hot_degree`` and are broadcast only when counted small.
    ``split_targets`` does the same for the vertices that very many arcs
    lead to, for joins on the target.

    The salted arcs are written once as a table bucketed by its ``keys``
    into a run folder of the shared work folder.  Reading a bucketed table
    reports its hash partitioning, so every later join on them
    shuffles only the other side, and a lost executor costs a re-read of
    its bucket files rather than a recomputation.
    """
    spark = arcs.sparkSession
    base = arcs.select("src", "dst", *columns)
    deg = materialize(base.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")), "out-degrees")
    total = deg.agg(F.sum("n")).first()[0] or 0
    p = partitions or _buckets(spark, total)
    if hot_degree is None:
        hot_degree = max(1, math.ceil(total / (2 * p)))
    hot, hot_targets = _split_vertices(deg, hot_degree), None
    salted = _with_piece(base, "src", "dst", hot, "piece")
    if split_targets:
        hot_targets = _split_vertices(base.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")), hot_degree)
        salted = _with_piece(salted, "dst", "src", hot_targets, "target_piece")
    table = f"tessera_arcs_{uuid.uuid4().hex[:12]}"
    path = new_run_dir(spark, "bucketed-arcs")
    keys = _bucket_keys(hot)
    (salted.repartition(p, *keys).write.format("parquet")
     .bucketBy(p, *keys).option("path", path).saveAsTable(table))
    return PreparedArcs(spark.table(table), hot, hot_targets, p, table, path)


def _copies_per_piece(vertices: DataFrame, hot: DataFrame | None) -> DataFrame:
    """The rows of ``vertices`` with a ``piece``: one copy for each piece of a split vertex."""
    if hot is None:
        return vertices.withColumn("piece", F.lit(0))
    piece = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("piece")
    return vertices.join(hot, "id", "left").select(*vertices.columns, piece)


def _copies_at_arcs(vertices: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """The rows of ``vertices``, one for each piece, dealt like the arcs out of them and ready to join on their ``keys``."""
    copies = vertices if prepared.hot is None else _copies_per_piece(vertices, prepared.hot)
    return copies.withColumnRenamed("id", "src").repartition(prepared.partitions, *prepared.keys).hint("shuffle_hash")


def _from_sources(vertices: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """Every arc out of ``vertices`` with their columns.

    The copies are shuffled to the arcs' bucketing and hashed per
    partition; the bucketed arcs are streamed through in place and never
    shuffled or broadcast, however small they look to the planner.
    """
    return _copies_at_arcs(vertices, prepared).join(prepared.arcs, prepared.keys)


def arcs_from(vertices: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """(src, dst): every arc out of the ``id`` of ``vertices``."""
    return _from_sources(vertices.select("id"), prepared).select("src", "dst")


def values_at_targets(values: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """(id, value): for every arc, its target and the value of its source."""
    return _from_sources(values.select("id", "value"), prepared).select(F.col("dst").alias("id"), "value")


def messages_min(labels: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """(id, msg): per target, the least label among sending sources."""
    sent = _from_sources(labels.select("id", "label"), prepared)
    return sent.groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("msg"))


# ------------------------------------------------------ bounded label spreading

def seeds_and_arcs(adj: DataFrame, policy: str) -> tuple[DataFrame, DataFrame]:
    """Seed labels and usable arcs of a policy."""
    arcs = adjacency_to_edges(adj)
    if policy == ADOPT:
        return initial_labels(distinct_heads(adj)), arcs
    if policy == DECLARED:
        # A round drops what is sent to ids that head no line.
        return initial_labels(distinct_heads(adj)), arcs
    if policy == ENDPOINTS:
        return graph_from_edges(arcs), arcs
    raise ValueError(f"unknown policy {policy!r}")


def propagate_step(labels: DataFrame, prepared: PreparedArcs, allow_new: bool = True,
                   senders: DataFrame | None = None) -> DataFrame:
    """One synchronous round: (id, label, changed).

    ``senders`` (default: all of ``labels``) are the vertices whose label
    may have changed; the others' messages were already taken in.
    ``allow_new`` lets targets without a label join with the label they
    receive.
    """
    msgs = messages_min(senders if senders is not None else labels, prepared)
    how = "full_outer" if allow_new else "left"
    # Messages (at most one per receiving vertex) are the hashed side, so the
    # state is streamed through without being sorted.
    joined = labels.select("id", "label").join(msgs.hint("shuffle_hash"), "id", how)
    new_label = F.least(F.col("label"), F.col("msg"))
    changed = F.col("label").isNull() | (F.col("msg") < F.col("label"))
    return joined.select("id", new_label.alias("label"), F.coalesce(changed, F.lit(False)).alias("changed"))


def spread_labels(adj: DataFrame, policy: str = ADOPT, rounds: int = 5,
                  state_dir: str | None = None, stop_after: int | None = None,
                  hot_degree: int | None = None) -> DataFrame:
    """Labels (id, label) after ``rounds`` rounds of minimum-label spreading.

    Policies:
        ``adopt``     seeds are the distinct heads; a neighbour that heads no
                      line joins when a label first reaches it and takes it
                      (its own id never competes).
        ``declared``  seeds are the distinct heads; arcs into ids that head
                      no line are dropped.
        ``endpoints`` every arc end is a vertex seeded with its own id;
                      heads without neighbours are not vertices.

    Every round is written under ``state_dir/round=<n>`` (round 0 holds
    the seeds), bucketed by vertex id into as many buckets as the arcs, whose
    number follows the graph's size, so merging the next round's messages into it
    reads the state in place.  If ``state_dir`` already holds completed
    rounds, the job resumes after the last one.  ``stop_after`` ends the run
    early after that round, leaving the state for a later resume.  The
    parsed lines are persisted for the duration of the run, so the input is
    parsed once.
    """
    spark = adj.sparkSession
    state_dir = state_dir or new_run_dir(spark, f"labels-{policy}")
    tables = f"tessera_state_{uuid.uuid4().hex[:12]}"
    registered: list[str] = []

    def save(df: DataFrame, rnd: int) -> DataFrame:
        name = f"{tables}_r{rnd}"
        out = bucketed_snapshot(df, state_dir, rnd, "id", buckets, name)
        registered.append(name)
        return out

    adj = adj.select("id", "neighbors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        buckets = _buckets(spark, adj.agg(F.sum(F.size("neighbors"))).first()[0] or 0)
        seeds, arcs = seeds_and_arcs(adj, policy)
        done = [r for r in completed_rounds(spark, state_dir) if r <= rounds]
        if done:
            start = done[-1]
            state = read_snapshot(spark, state_dir, start, STATE_SCHEMA)
        else:
            start = 0
            state = save(seeds.select("id", "label", F.lit(True).alias("changed")), 0)
        last = rounds if stop_after is None else min(rounds, stop_after)
        if start < last:
            prepared = prepare_arcs(arcs, hot_degree, buckets)
            try:
                for rnd in range(start + 1, last + 1):
                    senders = state.where("changed").select("id", "label")
                    step = propagate_step(state, prepared, allow_new=(policy == ADOPT), senders=senders)
                    state = save(step, rnd)
            finally:
                prepared.release()
    finally:
        adj.unpersist()
    final_round = max(r for r in completed_rounds(spark, state_dir) if r <= last)
    result = read_snapshot(spark, state_dir, final_round, STATE_SCHEMA)
    for name in registered:
        # Only the catalog entries are dropped; the round folders stay for
        # resuming and for reading snapshots.
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return result.select("id", "label")


def labels_per_line(adj: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, label, neighbors) for every line, joining the head's label."""
    return adj.join(labels, "id", "inner").select("id", "label", "neighbors")


# ------------------------------------------------------------------ triplets

def attach_ends(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """(src, dst, src_label, dst_label): each arc with both endpoint labels.

    Both joins are shuffled on the vertex id; adaptive execution splits the
    partitions of very popular vertices on the arc side.
    """
    ls = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    ld = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return arcs.join(ls, "src", "inner").join(ld, "dst", "inner").select(
        "src", "dst", "src_label", "dst_label")


SendRule = Callable[[Column, Column, Column, Column], list[tuple[Column, Column]]]


def min_id_or_label_rule(src: Column, dst: Column, src_label: Column, dst_label: Column):
    """Send the source id if below the target's label, else the source label if below its id."""
    return [(src < dst_label, src), (src_label < src, src_label)]


def first_message_round(arcs: DataFrame) -> DataFrame:
    """First messages (id, message) of the id-or-label send rule, when every vertex's label is its own id."""
    src, dst = F.col("src"), F.col("dst")
    return emit_when(arcs, min_id_or_label_rule(src, dst, src, dst), "message", keep=(dst.alias("id"),))


def pregel(vertices: DataFrame, arcs: DataFrame, send: SendRule,
           merge: Callable[[Column], Column] = F.min, update: Callable[[Column, Column], Column] = F.least,
           initial: Column | None = None, max_rounds: int | None = None,
           target_values: bool = True, hot_degree: int | None = None) -> DataFrame:
    """Run a vertex program over (id, value) rows of any value type; returns the last (id, value).

    ``initial``  a message that every vertex takes in before the first round
                 (an expression of ``id`` and ``value``).
    ``send``     gets an arc's source id, target id and their values; returns
                 (condition, message) branches.  The first true one is sent
                 to the target; where none is true, nothing is.
    ``merge``    aggregates a vertex's messages into one.
    ``update``   gives the new value from the old one and that message.

    A round looks only at arcs with an end whose value changed in the last
    one.  It ends after ``max_rounds`` rounds (default: no limit) or when no
    value changes.  With ``target_values=False`` the rule doesn't read the
    target's value: it then sees NULL, only changed sources send, and several
    rounds run as one job (see :func:`_rounds_at_once`), or only the changed
    vertices of a large graph move once they are few (see :func:`_round_of_few`).

    Arcs are stored once, bucketed by source; vertices with very many arcs
    in or out are split, so that neither join gathers a hub's arcs in one
    task.  Messages are merged within each task before their shuffle.
    """
    spark = vertices.sparkSession
    work, fs = new_run_dir(spark, "pregel"), HadoopFS(spark)
    value = F.col("value")
    first = value if initial is None else update(value, initial)
    state = snapshot_state(vertices.select("id", first.alias("value"), F.lit(True).alias("changed")), work, 0)
    if target_values:
        prepared, step, together = prepare_arcs(arcs, hot_degree, split_targets=True), _round, 1
    else:
        own = state.select(F.col("id").alias("src"), F.lit(None).cast("bigint").alias("dst"))
        prepared, step, together = prepare_arcs(arcs.select("src", "dst").union(own), hot_degree), _rounds_at_once, ROUNDS_AT_ONCE
    rnd, changes, vertex_count = 0, 1, 0
    try:
        while changes and (max_rounds is None or rnd < max_rounds):
            if not target_values and vertex_count >= MANY_VERTICES and changes * FEW < vertex_count:
                step, together = _round_of_few, 1
            before, rnd = rnd, rnd + together if max_rounds is None else min(rnd + together, max_rounds)
            seen = Observation()
            stepped = step(state, prepared, send, merge, update, rnd - before).observe(
                seen, F.count_if("changed").alias("changes"), F.count(F.lit(1)).alias("vertices"))
            state = snapshot_state(stepped, work, rnd)
            changes, vertex_count = seen.get["changes"], seen.get["vertices"]
            fs.delete_own(round_path(work, before))  # written above by this call
    finally:
        prepared.release()
    return state.select("id", "value")


def _stepped(old: Column, message: Column, update: Callable[[Column, Column], Column]) -> tuple[Column, Column]:
    """A vertex's ``value`` after a round, and whether it ``changed``."""
    after = F.when(message.isNotNull(), update(old, message)).otherwise(old)
    return after.alias("value"), (~after.eqNullSafe(old)).alias("changed")


def _round(state: DataFrame, prepared: PreparedArcs, send: SendRule, merge, update, rounds: int = 1) -> DataFrame:
    """One round in which the send rule sees the values of both ends."""
    ends = _copies_per_piece(state, prepared.hot_targets).toDF("dst", "dst_value", "dst_changed", "target_piece")
    sent = (_from_sources(state, prepared).join(ends, ["dst", "target_piece"])
            .where(F.col("changed") | F.col("dst_changed")))
    branches = send(F.col("src"), F.col("dst"), F.col("value"), F.col("dst_value"))
    merged = (emit_when(sent, branches, "message", keep=(F.col("dst").alias("id"),))
              .groupBy("id").agg(merge(F.col("message")).alias("message")))
    return state.join(merged, "id", "left").select("id", *_stepped(F.col("value"), F.col("message"), update))


def _rounds_at_once(state: DataFrame, prepared: PreparedArcs, send: SendRule, merge, update, rounds: int) -> DataFrame:
    """Several rounds in one job, for send rules that only see the source's value.

    The arcs hold one without target for each vertex, over which it hands its
    value to itself.  So one join and one aggregate make a round, and each
    reads the last round's state once: the rounds follow each other without
    being stored.  Rounds after the last change alter nothing.
    """
    for _ in range(rounds):
        sent = _from_sources(state, prepared)
        dst, value, branches = F.col("dst"), F.col("value"), send(F.col("src"), F.col("dst"), F.col("value"), F.lit(None))
        own = [(dst.isNull(), F.struct(value.alias("old"), F.lit(None).alias("message")))]
        news = [(F.col("changed") & condition, F.struct(F.lit(None).alias("old"), message.alias("message"))) for condition, message in branches]
        rows = emit_when(sent, own + news, "sent", keep=(F.coalesce(dst, "src").alias("id"), dst.isNull().alias("own")))
        state = (rows.groupBy("id").agg(F.first(F.when(F.col("own"), F.struct("sent.old")), True).alias("kept"),
                                        merge(F.col("sent.message")).alias("message"))
                 .where(F.col("kept").isNotNull()).select("id", *_stepped(F.col("kept.old"), F.col("message"), update)))
    return state


def _round_of_few(state: DataFrame, prepared: PreparedArcs, send: SendRule, merge, update, rounds: int = 1) -> DataFrame:
    """One round in which few vertices send, for send rules that only see the source's value.

    The messages are stored first: where they are small enough to broadcast,
    neither arcs nor state are shuffled.
    """
    sent = _from_sources(state.where("changed"), prepared).where("dst IS NOT NULL")
    branches = send(F.col("src"), F.col("dst"), F.col("value"), F.lit(None))
    merged = (emit_when(sent, branches, "message", keep=(F.col("dst").alias("id"),))
              .groupBy("id").agg(merge(F.col("message")).alias("message")))
    merged = broadcast_if_small(materialize(merged, "messages"))
    return state.join(merged, "id", "left").select("id", *_stepped(F.col("value"), F.col("message"), update))


def hop_distances(vertices: DataFrame, arcs: DataFrame, source: int) -> DataFrame:
    """(id, hops): fewest arcs on a path from ``source``, NULL where there is none."""
    out = pregel(vertices.select("id", F.lit(None).cast("bigint").alias("value")), arcs,
                 send=lambda src, dst, hops, _: [(hops.isNotNull(), hops + 1)],
                 initial=F.when(F.col("id") == F.lit(source), F.lit(0).cast("bigint")), target_values=False)
    return out.withColumnRenamed("value", "hops")


def page_ranks(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, tolerance: float = 0.008) -> DataFrame:
    """(id, rank): PageRank over distinct arcs, each within ``tolerance`` of its exact value, relatively.

    A vertex's score is 1 and ``damping`` of its neighbours' scores, which
    each hands on in equal parts.  Starting from 1, scores only ever rise.
    If no score rises by more than a share ``g`` between round n and round 2n,
    none rises by more than ``g * g / (1 - g)`` after that, as the n rounds
    that follow hand on what those before them added: that tells when to stop, and a hub
    needs no more rounds than others.  Vertices without neighbours spread their
    rank evenly over all: that only scales the scores, which the final
    division by their sum settles.

    A round reads nothing but scores and arcs, so only the scores that arcs
    lead to are shuffled; any other score stays 1.
    """
    arcs = materialize(arcs.select("src", "dst").distinct(), "distinct-arcs")
    degree = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    shares = arcs.join(degree, "src").select("src", "dst", (F.lit(damping) / F.col("degree")).alias("share"))
    prepared, after, rnd, left = prepare_arcs(shares, columns=("share",)), {}, 0, math.inf
    try:
        scores = prepared.arcs.groupBy(F.col("dst").alias("id")).agg((1 + F.sum("share")).alias("value"))
        while left > tolerance:
            for _ in range(RANK_ROUNDS_AT_ONCE if rnd else RANK_ROUNDS_AT_ONCE - 1):
                scores = _next_scores(scores, prepared)
            rnd += RANK_ROUNDS_AT_ONCE
            scores = after[rnd] = materialize(scores, "scores")
            if rnd / 2 in after:
                rise = after[rnd // 2].withColumnRenamed("value", "old").join(scores, "id").agg(F.max(F.col("value") / F.col("old") - 1)).first()[0] or 0.0
                left = rise * rise / (1 - rise) if rise < 1 else math.inf
    finally:
        prepared.release()
    scores = materialize(vertices.select("id").distinct().join(scores, "id", "left").select("id", F.coalesce("value", F.lit(1.0)).alias("value")), "scores")
    total = scores.agg(F.sum("value")).first()[0]
    return scores.select("id", (F.col("value") / F.lit(total)).alias("rank"))


def _next_scores(scores: DataFrame, prepared: PreparedArcs) -> DataFrame:
    """(id, value) of every vertex that arcs lead to: 1 and the shares of its sources' scores, which are 1 where not given."""
    handed = F.coalesce("value", F.lit(1.0)) * F.col("share")
    return (prepared.arcs.join(_copies_at_arcs(scores, prepared), prepared.keys, "left").groupBy(F.col("dst").alias("id"))
            .agg((1 + F.sum(handed)).alias("value")))


# ------------------------------------------------------ connected components

def _downhill(a: Column, b: Column) -> Column:
    """The edge between two ids, from the larger end ``hi`` to the smaller ``lo``."""
    return F.struct(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a vertex to the least of the vertex and its neighbours.

    Only a vertex's smaller neighbours can give a lesser end than itself, so
    the least ends are a plain minimum.  They are stored before they are
    joined: with two plain shuffles below it, adaptive execution can split
    the join where a vertex has very many edges.
    """
    least = materialize(edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m")), "least-ends")
    return (edges.join(least, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the least of them."""
    least = materialize(edges.groupBy("hi").agg(F.min("lo").alias("m")), "least-ends")
    moved = edges.join(least, "hi").select(F.inline(F.array(
        _downhill(F.col("lo"), F.col("m")), _downhill(F.col("hi"), F.col("m")))))
    return moved.where("hi > lo").distinct()


def connected_components(vertices: DataFrame, arcs: DataFrame, work: str | None = None) -> DataFrame:
    """(id, label): label is the least id of the vertex's undirected component.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until a pass
    leaves the edges as they were; they then form stars around each
    component's least id.  That takes O(log^2 n) passes rather than the
    graph's diameter, so long chains converge quickly.

    Each pass is written under ``work`` (a fresh folder in the shared work
    folder by default) and read back, which cuts the lineage; its edge count
    and checksum are gathered while it is written.
    """
    work = work or new_run_dir(arcs.sparkSession, "components")
    fs = HadoopFS(arcs.sparkSession)

    def stored(edges: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        seen = Observation()
        kept = snapshot_state(edges.observe(seen, F.count(F.lit(1)).alias("n"),
                                            F.bit_xor(F.xxhash64("hi", "lo")).alias("sum")), work, n)
        return kept, (seen.get["n"], seen.get["sum"])

    ends = arcs.where("src <> dst").select(F.inline(F.array(_downhill(F.col("src"), F.col("dst"))))).distinct()
    edges, state = stored(ends, 0)
    before, n = None, 0
    while state != before and state[0]:
        n, before = n + 2, state
        larger = snapshot_state(_large_star(edges), work, n - 1)
        edges, state = stored(_small_star(larger), n)
        # Both folders were written above by this call and are consumed by now.
        fs.delete_own(round_path(work, n - 1))
        fs.delete_own(round_path(work, n - 2))
    centre = edges.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("c"))
    return (vertices.select("id").distinct().join(centre, "id", "left")
            .select("id", F.coalesce("c", "id").alias("label")))
