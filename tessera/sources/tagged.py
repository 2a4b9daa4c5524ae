"""Read several record kinds into one dataset tagged by origin.

This is how a reduce-side join sees its inputs: one stream of records, each
carrying a tag that says which input it came from.  Columns missing from an
input are NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_tagged(inputs: Mapping[int, DataFrame], tag_col: str = "tag",
                tag_type: str = "smallint") -> DataFrame:
    """Union ``inputs`` by column name, adding ``tag_col`` from each key."""
    out = None
    for tag, df in inputs.items():
        tagged = df.select(F.lit(tag).cast(tag_type).alias(tag_col), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("scan_tagged needs at least one input")
    return out
