"""How a graph holds together: strong components, triangles, cores, spanning forests and communities.

All of them contract or thin out the graph round by round.  What a round
leaves is stored in the shared work folder before the next one reads it,
and messages are aggregated within each task before they are shuffled, so
that a vertex with very many arcs is no burden for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators.relational import broadcast_if_small
from tessera.sources.snapshot import materialize

#: Rounds of core numbers that run as one job.
ROUNDS_AT_ONCE = 5
#: From so many vertices on, only those whose neighbours' values fell are looked at, once such a job lowers the sum of
#: all values by less than one part in FEW.
MANY_VERTICES, FEW = 1_000_000, 50


def links(arcs: DataFrame) -> DataFrame:
    """(low, high, weight): two different vertices that arcs join in either direction, and how many arcs do."""
    return (arcs.where("src <> dst").groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _both_ways(pairs: DataFrame, a: str, b: str, *more: str) -> DataFrame:
    """Every pair as (src, dst) and as (dst, src)."""
    def way(x: str, y: str) -> Column:
        return F.struct(F.col(x).alias("src"), F.col(y).alias("dst"), *more)
    return pairs.select(F.inline(F.array(way(a, b), way(b, a))))


def _stored(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """A table stored and read back, and its row count, gathered while it is written."""
    seen = Observation()
    kept = materialize(df.observe(seen, F.count(F.lit(1)).alias("n")), name)
    return kept, seen.get["n"]


def _relabel(pairs: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with each id in ``columns`` replaced by its label, where it has one."""
    for c in columns:
        found = labels.select(F.col("id").alias(c), F.col("label").alias("_new"))
        pairs = pairs.join(found, c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
    return pairs


# ------------------------------------------------------- strong components

def strong_components(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """(id, label): label is the least id among a vertex and those that it reaches and is reached by.

    Vertices that point at each other belong together: they are contracted
    first, which is most of the work where arcs mostly go both ways.  Then
    vertices without an arc in or out are trimmed away.  In what is left each
    vertex takes the least id that reaches it as its colour, and of each
    colour those are a component that also reach that id (Orzan's colouring).
    The three steps repeat until no arc is left.
    """
    left, n = _stored(arcs.where("src <> dst").select("src", "dst").distinct(), "one-way-arcs")
    steps: list[DataFrame] = []  # labels of one contraction after the other
    while n:
        pair = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
        mutual, found = _stored(left.groupBy(*pair).agg(F.count(F.lit(1)).alias("ways")).where("ways = 2").drop("ways"), "mutual-arcs")
        if found:
            joined = materialize(g.connected_components(_ends(mutual), mutual), "joined-vertices")
            steps.append(joined)
            left, n = _stored(_relabel(left, joined, "src", "dst").where("src <> dst").distinct(), "one-way-arcs")
            continue
        before = n
        left, n = _stored(left.join(left.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                          .join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), "one-way-arcs")
        if n < before:
            continue
        coloured = _reached(left)
        steps.append(coloured.where("whole").select("id", F.col("colour").alias("label")))
        # Components that are complete go, and so do arcs between colours: no cycle uses them.
        open_ends = coloured.where("NOT whole").select("id", "colour")
        left, n = _stored(left.join(open_ends.toDF("src", "colour"), "src").join(open_ends.toDF("dst", "colour"), ["dst", "colour"])
                          .select("src", "dst"), "one-way-arcs")
    labels = vertices.select("id", F.col("id").alias("label")).distinct()
    for step in steps:
        labels = _relabel(labels, step, "label")
    return labels.select("id", "label")


def _ends(arcs: DataFrame) -> DataFrame:
    return arcs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _reached(arcs: DataFrame) -> DataFrame:
    """(id, colour, whole): the least id that reaches a vertex, and whether the vertex reaches it as well."""
    colours = g.pregel(_ends(arcs).select("id", F.col("id").alias("value")), arcs,
                       send=lambda src, dst, colour, _: [(colour.isNotNull(), colour)], target_values=False)
    colours = materialize(colours.withColumnRenamed("value", "colour"), "colours")
    back = (arcs.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "colour"), ["dst", "colour"])
            .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    start = colours.select("id", (F.col("id") == F.col("colour")).alias("value"))
    whole = g.pregel(start, materialize(back, "arcs-within-colours"), merge=F.max, update=F.greatest,
                     send=lambda src, dst, reached, _: [(reached, F.lit(True))], target_values=False)
    return materialize(colours.join(whole.withColumnRenamed("value", "whole"), "id"), "coloured")


# ---------------------------------------------------------------- triangles

def triangle_counts(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """(id, triangles): how many sets of three linked vertices each vertex belongs to.

    Every link is directed from the end with fewer links to the one with
    more.  No vertex then has more than about the square root of twice all
    links going out, so the pairs of them to check stay few even at a hub.
    """
    every = materialize(links(arcs).select("low", "high"), "links")
    degrees = _both_ways(every, "low", "high").groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    degrees = materialize(degrees, "degrees")
    ends = every.join(degrees.toDF("low", "n_low"), "low").join(degrees.toDF("high", "n_high"), "high")
    low, high = F.struct("n_low", "low"), F.struct("n_high", "high")
    uphill = materialize(ends.select(F.when(low < high, F.struct(F.col("low").alias("a"), F.col("high").alias("b")))
                                     .otherwise(F.struct(F.col("high").alias("a"), F.col("low").alias("b"))).alias("x")).select("x.*"), "uphill-links")
    wedges = uphill.join(uphill.select("a", F.col("b").alias("c")), "a").where("b < c")
    triangles = wedges.join(every.toDF("b", "c"), ["b", "c"])
    counts = triangles.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").distinct().join(counts, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


# --------------------------------------------------------------------- cores

def core_numbers(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """(id, core): the greatest k so that the vertex is in a set whose members are each linked to k others of it.

    Every vertex starts with its number of links.  Round by round it takes
    the greatest h so that h of its neighbours have at least h, which ends at
    the core numbers (Lu et al., "The H-index of a network node", 2016).
    Values only ever fall, so their sum tells when they have settled.
    Neighbours are counted by value, so a hub's are never gathered.  In a
    large graph the last values settle slowly, along chains: then only the
    vertices that this can concern are looked at (see :func:`_settled`).
    """
    both = materialize(_both_ways(links(arcs), "low", "high"), "links-both-ways")
    values = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("value"))
    prepared = g.prepare_arcs(both)
    total, last = None, -1
    try:
        while total != last:
            last = total
            seen = Observation()
            values = materialize(values.observe(seen, F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")), "core-bounds")
            total = seen.get["total"]
            if last is not None and seen.get["n"] >= MANY_VERTICES and 0 < (last - total) * FEW < total:
                values = _settled(values, prepared)
                break
            for _ in range(ROUNDS_AT_ONCE if total != last else 0):
                values = _h_indexes(g.values_at_targets(values, prepared))
    finally:
        prepared.release()
    return vertices.select("id").distinct().join(values, "id", "left").select("id", F.coalesce("value", F.lit(0)).cast("long").alias("core"))


def _settled(values: DataFrame, prepared: g.PreparedArcs) -> DataFrame:
    """The (id, value) that rounds of :func:`_h_indexes` end at, for values of which few still fall.

    A vertex's value can only fall if a neighbour's fell from at least that
    value to below it.  Such vertices are found from the neighbours that fell in
    the last round, and only theirs are counted anew.
    """
    lower = _h_indexes(g.values_at_targets(values, prepared)).withColumnRenamed("value", "lower")
    values = values.join(lower, "id").select("id", F.col("lower").alias("value"), F.col("value").alias("old"))
    while True:
        seen = Observation()
        values = materialize(values.observe(seen, F.count_if(F.col("value") < F.col("old")).alias("fallen")), "core-bounds")
        if not seen.get["fallen"]:
            return values.select("id", "value")
        fallen = values.where("value < old").select("id", F.struct("value", "old").alias("value"))
        told = (g.values_at_targets(fallen, prepared).groupBy("id")
                .agg(F.min("value.value").alias("least"), F.max("value.old").alias("most")))
        told = broadcast_if_small(materialize(told, "fallen-neighbours"))
        asked = materialize(values.join(told, "id").where("least < value AND most >= value").select("id"), "vertices-to-count")
        around = broadcast_if_small(materialize(g.arcs_from(asked, prepared), "links-to-count"))
        lower = _h_indexes(around.join(values.select(F.col("id").alias("dst"), "value"), "dst").select(F.col("src").alias("id"), "value"))
        lower = broadcast_if_small(materialize(lower.withColumnRenamed("value", "lower"), "counted-vertices"))
        values = values.join(lower, "id", "left").select("id", F.coalesce("lower", "value").alias("value"), F.col("value").alias("old"))


def _h_indexes(received: DataFrame) -> DataFrame:
    """(id, value): the greatest h with at least h values of h or more, from (id, value) rows."""
    counted = received.groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
    falling = F.sort_array(F.collect_list(F.struct("value", "n")), asc=False)
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h"))
    return counted.groupBy("id").agg(falling.alias("counts")).select("id", F.aggregate(
        "counts", start, lambda s, c: F.struct((s["seen"] + c["n"]).alias("seen"), F.greatest(s["h"], F.least(c["value"], s["seen"] + c["n"])).alias("h")),
        lambda s: s["h"]).alias("value"))


# ------------------------------------------------------------ spanning forest

def spanning_forest(arcs: DataFrame) -> DataFrame:
    """(low, high, weight): the links of the minimum spanning forest, ordered by weight, then low, then high.

    Boruvka's rounds: every tree takes the first link that leads out of it,
    and trees that a link joins become one.  Of parallel links between two
    trees only the first is kept for the next round.
    """
    left = links(arcs).select(F.struct("weight", "low", "high").alias("link"), F.col("low").alias("src"), F.col("high").alias("dst"))
    left, n = _stored(left, "links-between-trees")
    taken = None
    while n:
        first = _both_ways(left, "src", "dst", "link").groupBy(F.col("src").alias("id")).agg(F.min(F.struct("link", "dst")).alias("out"))
        first = materialize(first.select("id", F.col("out.dst").alias("label"), "out.link"), "links-out")
        new = first.select("link").distinct()
        taken = new if taken is None else taken.union(new)
        labels = _roots(first.select("id", "label"))
        moved = _relabel(left, labels, "src", "dst").where("src <> dst")
        left, n = _stored(moved.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.min("link").alias("link")),
                          "links-between-trees")
    if taken is None:
        return left.select("link.low", "link.high", "link.weight")
    return taken.select("link.low", "link.high", "link.weight")


def _roots(parents: DataFrame) -> DataFrame:
    """(id, label): the root that following the labels leads to; of two that name each other, the lesser is one.

    Each round looks up the label's own label, which doubles the steps taken.
    """
    back = parents.toDF("label", "grand")
    own = F.when((F.col("grand") == F.col("id")) & (F.col("id") < F.col("label")), F.col("id")).otherwise(F.col("label"))
    labels, moved = materialize(parents.join(back, "label").select("id", own.alias("label")), "tree-parents"), 1
    while moved:
        seen = Observation()
        up = labels.join(labels.toDF("label", "up"), "label")
        labels = materialize(up.observe(seen, F.count_if(F.col("up") != F.col("label")).alias("moved")).select("id", F.col("up").alias("label")), "tree-parents")
        moved = seen.get["moved"]
    return labels


# ---------------------------------------------------------------- communities

def communities(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """(id, label): communities with many links inside and few between them; label is a member's id.

    Starts with every vertex alone and merges while that raises the
    modularity.  In each round a hash deals the communities into hosts and
    guests.  A guest asks the host whose company would gain most; a host takes
    those guests that are a gain even if all that asked came, and otherwise
    the best one alone.  As no host is a guest, the gains add up exactly:
    modularity never falls, and no two communities swap places for ever.
    """
    between, n = _stored(links(arcs).select(F.col("low").alias("src"), F.col("high").alias("dst"), F.col("weight").cast("double").alias("w")), "weighted-links")
    labels = vertices.select("id", F.col("id").alias("label")).distinct()
    if not n:
        return labels
    total = between.agg(F.sum("w")).first()[0]
    weights = materialize(_both_ways(between, "src", "dst", "w").groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("d")), "community-weights")
    idle, rnd, steps = 0, 0, []
    while n and idle < 8:  # a gainful pair is dealt to the same side eight times running with a chance of 1 in 256
        rnd += 1
        host = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(rnd)), F.lit(2)) == 0
        asked = (_both_ways(between, "src", "dst", "w").where(~host("src") & host("dst"))
                 .join(weights.toDF("src", "d"), "src").join(weights.toDF("dst", "host_d"), "dst"))
        gain = F.col("w") - F.col("d") * F.col("host_d") / (2 * total)
        best = materialize(asked.withColumn("gain", gain).where("gain > 0").groupBy("src")
                           .agg(F.max(F.struct("gain", (-F.col("dst")).alias("order"), "dst", "w", "d", "host_d")).alias("x")).select("src", "x.*"), "best-hosts")
        hosts = best.groupBy("dst").agg(F.sum("d").alias("all_d"), F.max(F.struct("gain", "src")).alias("first"))
        crowd = F.col("w") - F.col("d") * (F.col("host_d") + F.col("all_d") - F.col("d")) / (2 * total)
        joined = best.join(hosts, "dst").select(F.col("src").alias("id"), F.col("dst").alias("label"), "first", (crowd > 0).alias("fits"))
        some = Window.partitionBy("label")
        joined = joined.withColumn("any", F.max("fits").over(some)).where("fits OR (NOT any AND id = first.src)").select("id", "label")
        moves, moved = _stored(joined, "merged-communities")
        idle = 0 if moved else idle + 1
        if moved:
            steps.append(moves)
            between, n = _stored(_relabel(between, moves, "src", "dst").where("src <> dst")
                                 .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("w").alias("w")), "weighted-links")
            weights = materialize(_relabel(weights, moves, "id").groupBy("id").agg(F.sum("d").alias("d")), "community-weights")
    for step in steps:
        labels = _relabel(labels, step, "label")
    return labels.select("id", "label")


def modularity(labels: DataFrame, arcs: DataFrame) -> float:
    """Share of all links' weight within communities, less what chance would put there; 0 without links."""
    joined = _relabel(links(arcs), labels, "low", "high").withColumn("weight", F.col("weight").cast("double"))
    total, inside = joined.agg(F.sum("weight"), F.sum(F.when(F.col("low") == F.col("high"), F.col("weight")).otherwise(0.0))).first()
    if not total:
        return 0.0
    degrees = joined.select(F.explode(F.array("low", "high")).alias("c"), "weight").groupBy("c").agg(F.sum("weight").alias("d"))
    return inside / total - degrees.agg(F.sum((F.col("d") / (2 * total)) ** 2)).first()[0]
