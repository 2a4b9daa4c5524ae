"""Connected components maintained while adjacency lines keep arriving.

Each micro-batch only touches the components its arcs reach.  The arcs'
ends are replaced by their current labels (a vertex not seen before is its
own label), the components of that small label graph are computed, and the
result is a mapping from old labels to merged labels.  Relabelling the
stored vertices through the mapping gives the components of all arcs seen
so far, because every stored label is the least id of its component.  The
work per batch is the batch's arcs plus one pass over the stored labels
with a (size-checked, broadcast) mapping.

The labels are written as a new version folder per batch attempt, so a
batch replayed after a failure writes the same rows again, nothing is
overwritten, and a restart resumes from the last committed batch without
losing arcs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators import graph as g
from tessera.operators.relational import broadcast_if_small
from tessera.session import new_run_dir, stream_source
from tessera.sources.adjacency import scan_adjacency
from tessera.sources.snapshot import materialize
from tessera.sources.tables import table_path
from tessera.streaming.histogram import completed_versions, latest_version

ADJACENCY_LINES_SCHEMA = StructType([StructField("file_name", StringType()),
                                     StructField("line_no", LongType()),
                                     StructField("line", StringType())])


def latest_labels(spark: SparkSession, state: str) -> DataFrame | None:
    latest = latest_version(spark, state)
    return spark.read.schema("id BIGINT, label BIGINT").parquet(latest) if latest else None


def merge_batch(prev: DataFrame | None, batch_lines: DataFrame) -> DataFrame:
    """Labels (id, label) after adding the arcs of ``batch_lines`` to ``prev``."""
    adj = scan_adjacency(batch_lines)
    arcs = g.adjacency_to_edges(adj).select("src", "dst")
    touched = g.distinct_heads(adj).unionByName(arcs.select(F.col("dst").alias("id"))).distinct()
    if prev is None:
        return g.connected_components(touched, arcs)
    known = prev.join(broadcast_if_small(touched), "id", "inner")
    current = (touched.join(known, "id", "left")
                      .select("id", F.coalesce("label", "id").alias("label")))
    current = materialize(current, "stream-touched-labels")
    cs = current.select(F.col("id").alias("src"), F.col("label").alias("ls"))
    cd = current.select(F.col("id").alias("dst"), F.col("label").alias("ld"))
    label_arcs = (arcs.join(cs, "src").join(cd, "dst")
                  .select(F.col("ls").alias("src"), F.col("ld").alias("dst")).distinct())
    label_vertices = current.select(F.col("label").alias("id")).distinct()
    merged = g.connected_components(label_vertices, label_arcs)
    mapping = merged.where(F.col("label") != F.col("id")).select(
        F.col("id").alias("old"), F.col("label").alias("new"))
    mapping = materialize(mapping, "stream-label-mapping")
    unseen = current.join(known.select("id"), "id", "left_anti").select("id", "label")
    everyone = prev.select("id", "label").unionByName(unseen)
    return (everyone.join(broadcast_if_small(mapping), everyone["label"] == F.col("old"), "left")
            .select("id", F.coalesce("new", "label").alias("label")))


def _update(state: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [path for bid, path in completed_versions(spark, state) if bid < batch_id]
        prev = spark.read.schema("id BIGINT, label BIGINT").parquet(earlier[-1]) if earlier else None
        merge_batch(prev, batch).write.parquet(f"{state}/batch={batch_id}-{uuid.uuid4().hex[:8]}")
    return process


def run_components_stream(spark: SparkSession, source: str, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Process all adjacency files available under ``source``; return (id, label)."""
    reader = spark.readStream.schema(ADJACENCY_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(stream_source(spark, source)).writeStream
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .foreachBatch(_update(f"{out_dir}/labels"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    labels = latest_labels(spark, f"{out_dir}/labels")
    if labels is None:
        return spark.createDataFrame([], "id BIGINT, label BIGINT")
    return labels


def graph_components_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming connected components over the ``adjacency_lines`` table."""
    out = out_dir or new_run_dir(spark, "graph-components-stream")
    return run_components_stream(spark, table_path(data_dir, "adjacency_lines"), out)
