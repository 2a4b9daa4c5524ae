"""Reads of adjacency lines: ``id,neighbour,neighbour,...``.

A line is split on commas after dropping trailing empty fields; every field
must be a 64-bit integer (blanks trimmed).  The first is the vertex id, the
rest its neighbours in line order.  Malformed lines are kept apart rather
than failing the job, and :func:`graph_quarantine` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import head_tail, numbers_are_valid, split_numbers


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``nums`` (ARRAY<BIGINT>, NULL elements where a field is bad) and ``valid``."""
    parsed = lines.select("*", split_numbers("line").alias("nums"))
    return parsed.select("*", numbers_are_valid("line", "nums").alias("valid"))


def split_number_rows(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the whole integer array of every valid line."""
    return parse_adjacency(lines).where("valid").select("file_name", "line_no", "nums")


def adjacency_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, neighbors) of the valid rows of :func:`parse_adjacency` output."""
    head, _, tail = head_tail("nums")
    return parsed.where("valid").select(*keep, head.alias("id"), tail.alias("neighbors"))


def scan_adjacency(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, neighbors) of every valid line; repeated lines stay."""
    return adjacency_from_parsed(parse_adjacency(lines), keep)


def head_degree_tail(lines: DataFrame) -> DataFrame:
    """(id, degree, neighbors) of every valid line."""
    parsed = parse_adjacency(lines).where("valid")
    head, degree, tail = head_tail("nums")
    return parsed.select(head.alias("id"), degree.alias("degree"), tail.alias("neighbors"))


def graph_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed: file_name, line_no and line unchanged."""
    return parse_adjacency(lines).where(~F.col("valid")).select("file_name", "line_no", "line")
