"""Graphs, trees and event paths: weighted edges, transition graphs from sessions, cycle
detection by peeling, full adjacency matrices, node weights, tree expansion and shared
path prefixes.

Redelivered copies are dropped by an aggregate (map-side reduced), and a session's events
are ordered in blocks of event time, so neither a hot group of copies nor a very long
session lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def flow_edges(df: DataFrame, source: str, target: str, metrics: dict[str, Column]) -> DataFrame:
    """Weighted edges between two string columns (Sankey); rows with a null end are skipped."""
    return df.filter(F.col(source).isNotNull() & F.col(target).isNotNull()) \
        .groupBy(F.col(source).alias("source"), F.col(target).alias("target")) \
        .agg(*[c.alias(n) for n, c in metrics.items()])


def unique_session_events(events: DataFrame, session: str = "session_id", event_id: str = "event_id",
                          time: str = "event_ts", label: str = "event_type",
                          received: str = "received_at") -> DataFrame:
    """One row per (session, event id): the earliest received copy. An aggregate, so even a
    huge group of copies is reduced map-side before the shuffle."""
    first = F.min_by(F.struct(F.col(time).alias(time), F.col(label).alias(label)), F.col(received))
    return events.groupBy(session, event_id).agg(first.alias("__e")).select(
        session, event_id, F.col(f"__e.{time}").alias(time), F.col(f"__e.{label}").alias(label))


def session_transitions(events: DataFrame, session: str = "session_id", event_id: str = "event_id",
                        time: str = "event_ts", label: str = "event_type") -> DataFrame:
    """Edges from each event's label to the next one's within a session (ordered by time,
    then id), with the number of such consecutive pairs as weight. Sessions are cut into
    hourly blocks of event time, so one very long session does not land in one task."""
    from farelens.operators.ranking import ordered_neighbours
    unique = unique_session_events(events, session, event_id, time, label)
    nxt = ordered_neighbours(unique, session, [time, event_id], [label, event_id])
    return nxt.filter(F.col(f"next_{event_id}").isNotNull()) \
        .groupBy(F.col(label).alias("source"), F.col(f"next_{label}").alias("target")) \
        .agg(F.count(F.lit(1)).alias("weight"))


def find_cycles(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing nodes without incoming or without outgoing
    edges: empty exactly when the graph has no directed cycle (a self-loop is one).

    Each round is a pair of semi-joins on the shrinking edge list; lineage is cut with a
    reliable ``checkpoint`` so many rounds keep a short plan.
    """
    from farelens.session import checkpoint_root
    checkpoint_root(edges.sparkSession)
    current = edges.select("source", "target", "weight").checkpoint()
    size = current.count()
    while True:      # every round but the last removes an edge
        has_out = current.select(F.col("source").alias("node")).distinct()
        has_in = current.select(F.col("target").alias("node")).distinct()
        both = has_out.join(has_in, "node", "left_semi")
        nxt = current.join(both.withColumnRenamed("node", "source"), "source", "left_semi") \
            .join(both.withColumnRenamed("node", "target"), "target", "left_semi") \
            .select("source", "target", "weight").checkpoint()
        new_size = nxt.count()
        current = nxt
        if new_size == size:
            return current
        size = new_size


def chord_matrix(edges: DataFrame) -> DataFrame:
    """Every ordered pair of nodes (including a node with itself) with the edge weight,
    0 where there is no edge. The node list is gathered into one array (one entry per
    distinct node) and expanded twice, so the output is exactly nodes squared."""
    nodes = edges.select(F.col("source").alias("n")).union(edges.select(F.col("target").alias("n"))).distinct()
    node_list = nodes.agg(F.collect_list("n")).scalar()
    grid = nodes.select(F.col("n").alias("source"), F.explode(node_list).alias("target"))
    return grid.join(edges.select("source", "target", "weight"), ["source", "target"], "left") \
        .select("source", "target", F.coalesce(F.col("weight"), F.lit(0)).cast("long").alias("weight"))


def node_weights(edges: DataFrame) -> DataFrame:
    """Incoming, outgoing and total weight per node; null and zero edges are skipped and a
    self-loop counts on both sides."""
    e = edges.filter(F.col("weight").isNotNull() & (F.col("weight") != 0))
    ends = e.select(F.explode(F.array(
        F.struct(F.col("source").alias("node"), F.lit(0).cast("long").alias("i"), F.col("weight").alias("o")),
        F.struct(F.col("target").alias("node"), F.col("weight").alias("i"), F.lit(0).cast("long").alias("o")),
    )).alias("x")).select("x.*")
    return ends.groupBy("node").agg(F.sum("i").alias("in_weight"), F.sum("o").alias("out_weight")) \
        .withColumn("weight", F.col("in_weight") + F.col("out_weight"))


def expand_tree(spark: SparkSession, nodes: DataFrame, id_col: str, parent_col: str, label_col: str,
                root) -> DataFrame:
    """Descendants of ``root`` with depth and the label path from the root, by a recursive
    CTE, however deep or large the tree is. A node already on its own path is not entered
    again, so a cycle ends where it would repeat."""
    view = f"__tree_nodes_{abs(hash((id_col, parent_col, label_col))) % 10_000_000}"
    nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                 F.col(label_col).alias("label")).createOrReplaceTempView(view)
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return spark.sql(f"""
        WITH RECURSIVE tree(id, parent, depth, path, seen) AS (
            SELECT id, parent, 0, array(label), array(id) FROM {view} WHERE id = :root
            UNION ALL
            SELECT n.id, n.parent, t.depth + 1, concat(t.path, array(n.label)), concat(t.seen, array(n.id))
            FROM {view} n JOIN tree t ON n.parent = t.id
            WHERE NOT array_contains(t.seen, n.id)
        )
        SELECT id AS {id_col}, parent AS {parent_col}, CAST(depth AS INT) AS depth, path FROM tree
    """, args={"root": root})


def event_paths(events: DataFrame, max_depth: int = 4, session: str = "session_id",
                event_id: str = "event_id", time: str = "event_ts", label: str = "event_type",
                min_count: int = 1) -> DataFrame:
    """Number of entities sharing each path prefix of their first ``max_depth`` events, from ``min_count`` on.
    The first events are picked in two rounds (per salted part, then per session), so a
    very long session is cut down in many tasks."""
    from farelens.operators.ranking import first_k
    unique = unique_session_events(events, session, event_id, time, label)
    first = first_k(unique, session, [time, event_id], max_depth, salt_on=F.col(event_id))
    paths = first.groupBy(session).agg(F.array_sort(F.collect_list(F.struct("step", label))).alias("__p")) \
        .select(F.transform("__p", lambda e: e[label]).alias("__labels"))
    prefixes = paths.select(F.explode(F.sequence(F.lit(1), F.size("__labels"))).alias("depth"), "__labels") \
        .select(F.slice("__labels", 1, F.col("depth")).alias("path"))
    return prefixes.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")) \
        .filter(F.col("sessions") >= min_count).select("path", F.size("path").cast("int").alias("depth"), "sessions")
