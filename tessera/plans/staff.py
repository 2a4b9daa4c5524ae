"""Relational queries over ``staff``, ``depts`` and ``xy_readings``.

``depts`` is small and does not grow with the other tables, so joins
broadcast it after counting it; ``staff`` (where one department holds a
large share of the rows) is then never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import key_value_text, space_text
from tessera.operators.relational import (broadcast_if_small, distinct_rows, equi_join,
                                          flatten_bag, group_average, group_to_bag)
from tessera.session import new_run_dir
from tessera.sources.delimited import typed_fields
from tessera.sources.snapshot import materialize
from tessera.sources.tables import depts, staff, xy_readings
from tessera.sources.tagged import scan_tagged
from tessera.sources.text import read_key_value, read_lines, require_new, write_key_value, write_lines

# A department's bag is split into parts of about this many staff before
# flattening, so that a very large department never becomes one row.
BAG_ROWS = 10_000


def xy_average_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average y per x, written as ``x<TAB>avg_y`` lines; returns the averages.

    Rows with a NULL x or y are skipped; a NaN makes its group's average NaN.
    """
    out = out_dir or new_run_dir(spark, "xy-average")
    xy = xy_readings(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    avg = group_average(xy, ["x"], "y", "avg_y")
    avg.write.mode("errorifexists").parquet(out + "-values")
    result = spark.read.parquet(out + "-values")
    write_lines(result.select(key_value_text(F.col("x"), F.col("avg_y")).alias("value")), out)
    return result


def average_text_folder(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Average y per x of all ``x,y`` lines in a folder of text files, written to the new folder ``out_dir`` as ``x<TAB>avg_y`` lines.

    Lines without a 32-bit integer and a number go to
    ``<out_dir>-quarantine`` with the file they stand in.
    """
    require_new(spark, out_dir, out_dir + "-quarantine")
    readings = typed_fields(read_lines(spark, input_dir), "x INT, y DOUBLE", keep=("file_name", "line"))
    readings.where("NOT valid").select("file_name", "line").write.parquet(out_dir + "-quarantine")
    average = group_average(readings.where("valid"), ["x"], "y", "avg_y")
    write_key_value(average, F.col("x"), F.col("avg_y"), out_dir)
    return read_key_value(spark, out_dir, "int", "double").select(F.col("k1").alias("x"), F.col("value").alias("avg_y"))


def staff_dept_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every (staff, department) pair sharing a non-NULL dno.

    Writes ``dno<TAB>ename dname`` lines and returns (dno, ename, dname).
    """
    return _pairs_to_text(staff(spark, data_dir).select("ename", "dno"), depts(spark, data_dir).select("dname", "dno"),
                          out_dir or new_run_dir(spark, "staff-dept-join"))


def join_text_folders(spark: SparkSession, staff_dir: str, dept_dir: str, out_dir: str) -> DataFrame:
    """The same join over text files: ``ename,dno,...`` lines in ``staff_dir``, ``dname,dno`` lines in ``dept_dir``.

    Lines without a 32-bit integer as second field go to
    ``<out_dir>-quarantine`` with the file they stand in.  Fails if an output
    folder exists.
    """
    require_new(spark, out_dir, out_dir + "-pairs", out_dir + "-quarantine")
    sides = [typed_fields(read_lines(spark, path), f"{name} STRING, dno INT", keep=("file_name", "line"))
             for path, name in ((staff_dir, "ename"), (dept_dir, "dname"))]
    bad = [side.where("NOT valid").select("file_name", "line") for side in sides]
    bad[0].unionByName(bad[1]).write.parquet(out_dir + "-quarantine")
    s, d = (side.where("valid").drop("file_name", "line", "valid") for side in sides)
    return _pairs_to_text(s, d, out_dir)


def _pairs_to_text(s: DataFrame, d: DataFrame, out: str) -> DataFrame:
    """Join staff and departments on dno; keep the pairs in ``<out>-pairs`` and write them to ``out`` as text."""
    spark = s.sparkSession
    pairs = equi_join(s, d, "dno").select("dno", "ename", "dname")
    pairs.write.mode("errorifexists").parquet(out + "-pairs")
    result = spark.read.parquet(out + "-pairs")
    write_lines(result.select(key_value_text(F.col("dno"), space_text(["ename", "dname"])).alias("value")),
                out)
    return result


def staff_dept_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff (tag 0) and department (tag 1) records in one tagged dataset."""
    tagged = scan_tagged({0: staff(spark, data_dir).select("ename", "dno", "address"),
                          1: depts(spark, data_dir).select("dname", "dno")})
    return tagged.select("tag", "dno", "ename", "address", "dname")


def staff_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of each department row; 0 when none or when its dno is NULL.

    Staff are counted per dno first (a partial aggregate), so only one row
    per department number meets the department table.
    """
    counts = (staff(spark, data_dir).where(F.col("dno").isNotNull())
              .groupBy("dno").agg(F.count(F.lit(1)).alias("headcount")))
    d = depts(spark, data_dir).select("dname", "dno")
    return (d.join(broadcast_if_small(materialize(counts, "headcounts")), "dno", "left")
            .select("dname", "dno", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")))


def staff_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of each department's staff collected into one bag per dno."""
    return group_to_bag(staff(spark, data_dir), ["dno"], ["ename"], bag="names")


def staff_bags_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag the staff per dno, then flatten the bags back to rows."""
    rows = staff(spark, data_dir)
    most = rows.groupBy("dno").count().agg(F.max("count")).first()[0] or 0
    bags = group_to_bag(rows, ["dno"], ["ename", "address"], pieces=1 + most // BAG_ROWS)
    return flatten_bag(bags).select("dno", "ename", "address")


def staff_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(staff(spark, data_dir).select("ename", "dno", "address"))


def staff_dept_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and departments that the join on dno leaves out: (source, name, dno), repeated rows included."""
    s, d = staff(spark, data_dir), depts(spark, data_dir)
    # One row for each department number, so that a large department is no hot key.
    alone = lambda rows, name, others, source: (
        rows.join(others.select("dno").distinct(), "dno", "left_anti").select(F.lit(source).alias("source"), F.col(name).alias("name"), "dno"))
    return alone(s, "ename", d, "staff").unionByName(alone(d, "dname", s, "depts"))
