"""Graph queries and jobs over the ``adjacency_lines`` table.

Lines parse into (id, neighbors); malformed lines are set aside and listed
by :func:`graph_quarantine`.  The bounded label-spreading jobs run exactly
five rounds by default and save every round's vertex state to its own
folder (see :func:`tessera.operators.graph.spread_labels`).
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import key_value_text, space_text
from tessera.operators import graph as g
from tessera.operators import structure
from tessera.operators.relational import top_n
from tessera.session import HadoopFS, new_run_dir
from tessera.sources import adjacency as adjs
from tessera.sources.snapshot import read_snapshot
from tessera.sources.tables import adjacency_lines
from tessera.sources.text import read_key_value, read_lines, require_new, write_lines
from tessera.sources.snapshot import materialize

ROUNDS = 5


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, neighbors) of every valid adjacency line."""
    return adjs.scan_adjacency(adjacency_lines(spark, data_dir))


def _arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.adjacency_to_edges(parsed(spark, data_dir))


# ------------------------------------------------------------ line shapes

def scan_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir)


def graph_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjs.graph_quarantine(adjacency_lines(spark, data_dir))


def split_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjs.split_number_rows(adjacency_lines(spark, data_dir))


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjs.head_degree_tail(adjacency_lines(spark, data_dir))


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arcs(spark, data_dir)


def arc_least_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.arc_least_end(_arcs(spark, data_dir))


def initial_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.initial_labels(g.distinct_heads(parsed(spark, data_dir)))


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_from_edges(_arcs(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.vertex_degrees(parsed(spark, data_dir))


def min_neighbour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.min_neighbour_label(parsed(spark, data_dir))


# ---------------------------------------------------- bounded label spreading

def propagate_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after a single adopt-policy round from the initial labels."""
    return g.spread_labels(parsed(spark, data_dir), g.ADOPT, rounds=1)


def graph_labels_adopt(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return g.spread_labels(parsed(spark, data_dir), g.ADOPT, rounds)


def graph_labels_declared(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """One row per valid line: its head and the head's label after the rounds."""
    adj = parsed(spark, data_dir)
    labels = g.spread_labels(adj, g.DECLARED, rounds)
    return adj.join(labels, "id", "inner").select("id", "label")


def graph_labels_endpoints(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return g.spread_labels(parsed(spark, data_dir), g.ENDPOINTS, rounds)


def attach_adjacency(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Every valid line with its head's declared-policy label."""
    adj = parsed(spark, data_dir)
    labels = g.spread_labels(adj, g.DECLARED, rounds)
    return g.labels_per_line(adj, labels)


def edge_triplets(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Every arc with the endpoint-policy labels of both ends."""
    adj = parsed(spark, data_dir)
    labels = g.spread_labels(adj, g.ENDPOINTS, rounds)
    return g.attach_ends(g.adjacency_to_edges(adj), labels)


def emit_when_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the first round of the id-or-label send rule."""
    return g.first_message_round(_arcs(spark, data_dir))


def pregel_min_label(spark: SparkSession, data_dir: str, max_rounds: int = ROUNDS) -> DataFrame:
    arcs = _arcs(spark, data_dir)
    return g.pregel(g.graph_from_edges(arcs).withColumnRenamed("label", "value"), arcs, g.min_id_or_label_rule,
                    max_rounds=max_rounds).withColumnRenamed("value", "label")


def graph_hop_distances(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Fewest arcs from ``source`` (default: the smallest id) to every vertex: (id, hops), NULL where no path leads."""
    adj = parsed(spark, data_dir)
    vertices = materialize(g.all_vertices(adj), "vertices")
    if source is None:
        source = vertices.agg(F.min("id")).first()[0]
    return g.hop_distances(vertices, g.adjacency_to_edges(adj), source)


def graph_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance (PageRank) of every vertex: (id, rank); the ranks sum to 1."""
    adj = parsed(spark, data_dir)
    return g.page_ranks(g.all_vertices(adj), g.adjacency_to_edges(adj))


def snapshot_round_state(spark: SparkSession, data_dir: str, rounds: int = ROUNDS,
                         state_dir: str | None = None) -> DataFrame:
    """(round, id, label) for rounds 1..5, read back from each round's folder."""
    state = state_dir or new_run_dir(spark, "labels-snapshots")
    g.spread_labels(parsed(spark, data_dir), g.ADOPT, rounds, state_dir=state)
    parts = [read_snapshot(spark, state, r).select(F.lit(r).cast("int").alias("round"), "id", "label")
             for r in range(1, rounds + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- jobs

def _set_malformed_aside(parsed_lines: DataFrame, qdir: str) -> None:
    """Write the malformed lines to ``qdir``, or what an earlier, stopped run left out of it."""
    spark = parsed_lines.sparkSession
    if HadoopFS(spark).exists(f"{qdir}/_SUCCESS"):
        return
    malformed = parsed_lines.where(~F.col("valid")).drop("nums", "valid")
    if HadoopFS(spark).exists(qdir):  # a stop while it was written leaves a part, or nothing
        malformed = malformed.exceptAll(spark.read.schema(malformed.schema).parquet(qdir))
    malformed.write.mode("append").parquet(qdir)


def _sizes_to_text(sizes: DataFrame, out: str) -> DataFrame:
    """Write ``label<TAB>size`` lines to the new folder ``out`` and return them read back, in label order."""
    write_lines(sizes.select(key_value_text(F.col("label"), F.col("size")).alias("value")), out)
    back = read_key_value(sizes.sparkSession, out, "bigint", "bigint")
    return back.select(F.col("k1").alias("label"), F.col("value").alias("size")).orderBy("label")


def _sizes_job(spark: SparkSession, data_dir: str, policy: str, rounds: int,
               state_dir: str | None, quarantine_dir: str | None) -> tuple[DataFrame, DataFrame]:
    run = state_dir or new_run_dir(spark, f"graph-{policy}")
    lines = adjacency_lines(spark, data_dir).select("file_name", "line_no", "line")
    return _sizes_of(lines, policy, rounds, run, quarantine_dir or f"{run}-quarantine")


def _sizes_of(lines: DataFrame, policy: str, rounds: int, run: str, qdir: str) -> tuple[DataFrame, DataFrame]:
    """Labels and group sizes of adjacency lines; rounds are saved under ``run``, malformed lines under ``qdir``."""
    # Lines are parsed once: the quarantine and the parsed graph both come
    # from this persisted parse.
    parsed_lines = adjs.parse_adjacency(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _set_malformed_aside(parsed_lines, qdir)
        adj = adjs.adjacency_from_parsed(parsed_lines)
        labels = g.spread_labels(adj, policy, rounds, state_dir=run)
        if policy == g.DECLARED:
            labels = materialize(adj.join(labels, "id", "inner").select("id", "label"), "line-labels")
    finally:
        parsed_lines.unpersist()
    return labels, g.component_sizes(labels)


def graph_sizes_adopt_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          rounds: int = ROUNDS, state_dir: str | None = None) -> DataFrame:
    """Group sizes under the adopt policy, written as ``label<TAB>size`` lines.

    Rounds are saved under ``state_dir`` (a fresh folder by default) and the
    malformed lines under ``<state_dir>-quarantine``.  The sizes go to
    ``out_dir`` when given (it must not exist); otherwise each attempt writes
    a new ``<state_dir>/sizes/attempt=<n>`` folder, so a rerun after a stop
    supersedes a partial result without deleting anything.
    """
    run = state_dir or new_run_dir(spark, "graph-adopt")
    out = out_dir or _next_attempt(spark, f"{run}/sizes")
    _, sizes = _sizes_job(spark, data_dir, g.ADOPT, rounds, run, None)
    return _sizes_to_text(sizes, out)


def sizes_of_text_folder(spark: SparkSession, input_dir: str, state_dir: str, out_dir: str,
                         policy: str = g.ADOPT, rounds: int = ROUNDS) -> DataFrame:
    """Group sizes of the graph in a folder of text files, under any of the three vertex policies.

    Every round's labels are saved under ``state_dir``, so a stopped run goes
    on after its last one; lines that can't be read go to
    ``<state_dir>-quarantine`` with the file they stand in.  ``out_dir`` must
    be new and gets one ``label<TAB>size`` line for each group, in label order.
    """
    require_new(spark, out_dir)
    _, sizes = _sizes_of(read_lines(spark, input_dir), policy, rounds, state_dir, f"{state_dir}-quarantine")
    return _sizes_to_text(sizes, out_dir)


def _next_attempt(spark: SparkSession, base: str) -> str:
    """``base/attempt=<n>`` with n one past the highest existing attempt."""
    seen = [int(d.split("=", 1)[1]) for d in HadoopFS(spark).list_dirs(base)
            if d.startswith("attempt=") and d.split("=", 1)[1].isdigit()]
    return f"{base}/attempt={max(seen, default=0) + 1}"


def latest_sizes(spark: SparkSession, state_dir: str) -> str | None:
    """Folder of the newest sizes attempt written under ``state_dir``."""
    seen = [int(d.split("=", 1)[1]) for d in HadoopFS(spark).list_dirs(f"{state_dir}/sizes")
            if d.startswith("attempt=") and d.split("=", 1)[1].isdigit()]
    return f"{state_dir}/sizes/attempt={max(seen)}" if seen else None


def graph_sizes_declared_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Group sizes under the declared policy, counting a head once per line."""
    _, sizes = _sizes_job(spark, data_dir, g.DECLARED, rounds, None, None)
    return sizes


def graph_sizes_endpoints_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS,
                              stream=None) -> DataFrame:
    """Group sizes under the endpoint policy, printed as ``label size`` lines."""
    _, sizes = _sizes_job(spark, data_dir, g.ENDPOINTS, rounds, None, None)
    sizes = materialize(sizes, "group-sizes")
    out = stream or sys.stdout
    for row in sizes.orderBy("label").select(space_text(["label", "size"])).toLocalIterator():
        print(row[0], file=out)
    return sizes.orderBy("label")


def resume_sizes_job(spark: SparkSession, data_dir: str, state_dir: str,
                     rounds: int = ROUNDS, out_dir: str | None = None) -> DataFrame:
    """Continue an adopt-policy sizes job from the last round saved in ``state_dir``.

    Only the rounds after the last completed one run.  The sizes go to
    ``out_dir``, as in the job that stopped, or else are written as a new
    attempt under ``state_dir/sizes``, superseding any earlier one
    (:func:`latest_sizes` finds the newest).
    """
    return graph_sizes_adopt_job(spark, data_dir, out_dir, rounds, state_dir)


# ----------------------------------------------------- true components

def graph_components_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected graph, run to convergence."""
    adj = parsed(spark, data_dir)
    return g.connected_components(g.all_vertices(adj), g.adjacency_to_edges(adj))


def component_sizes_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, size) of every true component, in label order."""
    return g.component_sizes(graph_components_converged(spark, data_dir))


def graph_components_converged_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sizes of the true components as ``label<TAB>size`` lines in label order.

    The lines go to the new folder ``out_dir``; malformed input lines to
    ``<out_dir>-quarantine``.
    """
    out = out_dir or new_run_dir(spark, "component-sizes")
    require_new(spark, out, out + "-quarantine")
    lines = adjs.parse_adjacency(adjacency_lines(spark, data_dir).select("file_name", "line_no", "line"))
    _set_malformed_aside(lines, out + "-quarantine")
    adj = adjs.adjacency_from_parsed(lines)
    return _sizes_to_text(g.component_sizes(g.connected_components(g.all_vertices(adj), g.adjacency_to_edges(adj))), out)


def graph_five_round_check(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """How far bounded label spreading falls short of the true components.

    For each component of arc ends: its size, the groups that ``rounds``
    rounds leave it in, and the vertices labelled otherwise than by its
    smallest id.  Vertices are counted per label first, so that one very
    large component doesn't gather in a single task.
    """
    adj = parsed(spark, data_dir)
    arcs = g.adjacency_to_edges(adj)
    labels = g.spread_labels(adj, g.ENDPOINTS, rounds)
    true = g.connected_components(labels, arcs).withColumnRenamed("label", "component")
    groups = true.join(labels, "id").groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
    wrong = F.when(F.col("label") != F.col("component"), F.col("n")).otherwise(0)
    return groups.groupBy("component").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups"),
                                           F.sum(wrong).alias("misplaced"))


def graph_largest_components(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest true components; ties to the smaller label."""
    sizes = (graph_components_converged(spark, data_dir).groupBy("label")
             .agg(F.count(F.lit(1)).alias("size")))
    ranked = top_n(sizes, [F.desc("size"), F.asc("label")], n)
    return ranked.select(F.col("rank").cast("int"), "label", "size")


# ---------------------------------------------------------- graph structure

def _vertices_and_arcs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All heads and neighbours, and one arc for each neighbour entry; both are read several times."""
    adj = materialize(parsed(spark, data_dir), "adjacency")
    return g.all_vertices(adj), g.adjacency_to_edges(adj)


def graph_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that reach each other along the arcs, labelled with the least id among them."""
    return structure.strong_components(*_vertices_and_arcs(spark, data_dir))


def graph_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many triangles of linked vertices each vertex is part of: how tightly knit its neighbourhood is."""
    return structure.triangle_counts(*_vertices_and_arcs(spark, data_dir))


def graph_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every vertex: high in the graph's dense centre, low at its fringe."""
    return structure.core_numbers(*_vertices_and_arcs(spark, data_dir))


def graph_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest links that hold every component together; a link costs as much as it is repeated."""
    return structure.spanning_forest(_vertices_and_arcs(spark, data_dir)[1])


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label): communities found by raising the modularity."""
    return structure.communities(*_vertices_and_arcs(spark, data_dir))
