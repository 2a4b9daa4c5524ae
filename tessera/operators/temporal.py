"""Joins over time: the last row at or before an instant, periods that overlap, and sessions.

None of them gathers the rows of one key in a task: a key that holds most
of the rows is spread over ranges or cells of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.sources.snapshot import materialize


def as_of_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
               take: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Each row of ``left`` with ``match``: the columns ``take`` of the last row of ``right`` at or before its time.

    Only rows that agree on the columns ``by`` are matched.  Of rows of
    ``right`` with one time, the greatest in ``take`` (column by column, NULL
    lowest) counts.  ``match`` is NULL where nothing is early enough or the
    time or a ``by`` column is NULL; repeated rows of ``left`` stay.

    The distinct instants of both sides are sorted by time in ranges, and
    each range hands the last match on to the next ones.  Then every row of
    ``left`` looks its own instant up, so the rows themselves are never
    sorted, nor shuffled while the instants are few enough to broadcast.
    """
    def instants(df: DataFrame, time: str, found: Column, asked: bool) -> DataFrame:
        key = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
        present = df.dropna(subset=[time, *by])
        return present.select(key.alias("key"), F.col(time).alias("at"), found.alias("found"), F.lit(asked).alias("asked"))

    took = F.struct(*take)
    news = instants(right, right_time, took, False)
    none = F.lit(None).cast(news.schema["found"].dataType)
    merged = (news.unionByName(instants(left, left_time, none, True)).groupBy("key", "at")
              .agg(F.max("found").alias("found"), F.max("asked").alias("asked")))
    ranges = materialize(merged.repartitionByRange("key", "at").select("*", F.spark_partition_id().alias("part")), "instants")

    so_far = Window.partitionBy("part", "key").orderBy("at")
    within = ranges.select("part", "key", "at", "asked", F.last("found", True).over(so_far).alias("found")).where("asked")
    # A key that goes on in the next range is the last one of this range and the first one there.
    ends = (ranges.groupBy("part", "key").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.col("at"))).alias("found"))
            .groupBy("part").agg(F.max(F.struct("key", "found")).alias("last"), F.min("key").alias("first")))
    marks = ends.select("part", F.inline(F.array(
        F.struct(F.col("first").alias("key"), none.alias("found"), F.lit(0).alias("end")),
        F.struct(F.col("last.key"), F.col("last.found"), F.lit(1).alias("end")))))
    earlier = Window.partitionBy("key").orderBy("part", "end")
    # Two rows for each partition of one shuffle: always few enough to broadcast.
    carried = (marks.withColumn("carried", F.last("found", True).over(earlier)).where("end = 0 AND carried IS NOT NULL")
               .select("part", "key", "carried"))
    matches = (within.join(F.broadcast(carried), ["part", "key"], "left")
               .select("key", F.col("at").alias(left_time), F.coalesce("found", "carried").alias("match")).where("match IS NOT NULL"))
    on = [*by, left_time]
    matches = matches.select(*(F.col(f"key.{c}").alias(c) for c in by), left_time, "match")
    return left.join(broadcast_if_small(materialize(matches, "matches")), on, "left").select(*left.columns, "match")


def overlapping_pairs(periods: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """(a, b, overlap_start, overlap_end) for every two periods that share an instant, ``a`` being the lesser name.

    ``periods`` holds one row for each name; both ends belong to a period.
    Two periods overlap if one starts while the other lasts.  To find the
    starts within a period, time is cut into cells about as long as the
    period itself, so that it touches two of them at most, however long it
    is; a start is looked up once for each length of cell in use.
    """
    micros = F.unix_micros if dict(periods.dtypes)[start] == "timestamp" else (lambda c: F.col(c).cast("long"))
    length = F.greatest(micros(end) - micros(start), F.lit(1))
    level = F.ceil(F.log2(length.cast("double"))).cast("int")
    p = materialize(periods.select(F.col(name).alias("n"), F.col(start).alias("s"), F.col(end).alias("e"),
                                   micros(start).alias("from"), micros(end).alias("to"), level.alias("level"))
                    .dropna(subset=["n", "s", "e"]), "periods")
    levels = F.broadcast(p.select("level").distinct())  # 64 at most

    def cell(at: str) -> Column:
        return F.expr(f"shiftright(`{at}`, level)")

    lasting = p.select("level", F.explode(F.sequence(cell("from"), cell("to"))).alias("cell"), F.struct("from", "to", "n", "s", "e").alias("x"))
    starting = (p.drop("level").crossJoin(levels).select("level", cell("from").alias("cell"), F.struct("from", "to", "n", "s", "e").alias("y")))
    # Of two periods with one start, the one with the greater name counts as the later.
    later = (F.struct("y.from", "y.n") > F.struct("x.from", "x.n")) & (F.col("y.from") <= F.col("x.to"))
    return (lasting.join(starting, ["level", "cell"]).where(later)
            .select(F.least("x.n", "y.n").alias("a"), F.greatest("x.n", "y.n").alias("b"),
                    F.col("y.s").alias("overlap_start"), F.least("x.e", "y.e").alias("overlap_end")))


def session_parts(events: DataFrame, key: str, time: str, pause_seconds: int) -> DataFrame:
    """(key, started, ended, rows) of all events within one cell of time as long as the pause: always of one session.

    A partial aggregate within each task, so a key with very many events
    costs no more than the time it spans.
    """
    cell = F.floor(F.unix_micros(time) / (pause_seconds * 1_000_000))
    return (events.groupBy(key, cell.alias("cell")).agg(F.min(time).alias("started"), F.max(time).alias("ended"), F.count(F.lit(1)).alias("rows"))
            .drop("cell"))


def merge_sessions(parts: DataFrame, key: str, pause_seconds: int) -> DataFrame:
    """Sessions (key, started, ended, rows) from parts of sessions, in any order and from any number of runs.

    A new session begins where a part starts more than the pause after all
    that came before it has ended.
    """
    before = Window.partitionBy(key).orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(key).orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.unix_micros("started") - F.unix_micros(F.max("ended").over(before)) > pause_seconds * 1_000_000
    return (parts.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int"))
            .withColumn("session", F.sum("new").over(upto)).groupBy(key, "session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("rows").alias("rows")).drop("session"))
