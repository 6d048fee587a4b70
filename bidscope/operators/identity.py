"""Device identity: ids per event, user keys, id links and linked identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.identity import device_ids, is_identified, user_key
from bidscope.operators.reports import text_keys
from bidscope.session import new_run_folder


def event_device_ids(events: DataFrame) -> DataFrame:
    """Each event's ids in priority order (empty when it has none)."""
    return events.select("sessionid", device_ids().alias("device_ids"))


def identified_events(events: DataFrame) -> DataFrame:
    """Events with at least one non-empty id, with their ``user_key``."""
    return events.where(is_identified()).withColumn("user_key", user_key())


def user_key_counts(events: DataFrame) -> DataFrame:
    """Number of events per user key."""
    return (identified_events(events).groupBy("user_key")
            .agg(F.count(F.lit(1)).alias("events")))


def unique_devices(events: DataFrame, keys: list[str]) -> DataFrame:
    """Exact number of distinct user keys per group of text keys. Spark plans this
    as two aggregations (by group and key, then by group), so a hot group is spread
    over tasks by user key."""
    return (identified_events(events).groupBy(*text_keys(keys))
            .agg(F.count_distinct("user_key").alias("devices")))


def approx_unique_devices(events: DataFrame, keys: list[str], lg_entries: int = 14) -> DataFrame:
    """Estimated distinct user keys per group from a theta sketch per group.

    A sketch keeps at most 2**lg_entries hashed keys, so memory per group is bounded;
    sketches from all tasks are merged. Groups with fewer distinct keys than that are
    counted exactly, and larger ones have a relative standard error of about
    1/sqrt(2**lg_entries) (0.8 % at the default), so a 5 % error is over six standard
    errors away."""
    sketch = F.theta_sketch_agg("user_key", lg_entries)
    return (identified_events(events).groupBy(*text_keys(keys))
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("devices_estimate")))


def device_id_links(events: DataFrame) -> DataFrame:
    """Every unordered pair of distinct ids seen in one event (``id_a < id_b``), with
    the number of events linking them. An event has at most 15 ids, so it yields at
    most 105 pairs."""
    ids = (events.where(is_identified())
           .select(F.array_sort(F.array_distinct(device_ids())).alias("ids"))
           .where(F.size("ids") >= 2))
    pairs = ids.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.size("ids") - 2),
        lambda i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(
            F.element_at("ids", i + 1).alias("id_a"), b.alias("id_b"))))).alias("group"))
    return (pairs.select(F.inline("group"))
            .groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("events")))


def id_edges(events: DataFrame) -> DataFrame:
    """Graph edges for linking ids: each event's ids are joined to the event's smallest
    id (a star per event keeps the connected components of all pairs, with at most 14
    edges per event). A lone id gets a self-edge so that it is still a node."""
    ids = (events.where(is_identified())
           .select(F.array_distinct(device_ids()).alias("ids")).where(F.size("ids") >= 1))
    edges = ids.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst"))
    return edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's connected component, for edges ``src``, ``dst``.

    Label contraction over DataFrames. At each level every node takes as its label the
    node of its closed neighbourhood that comes first in an order drawn afresh for that
    level (a hash of node and level). The graph is then contracted to one node per
    label, keeping only edges between different labels, until no edge is left. As the
    order is random, every part of the graph shrinks by a constant factor per level on
    average, long chains included, so the number of levels grows with the logarithm of
    the longest chain. At the end each component's smallest node names it.

    Each level's edges are written as a Parquet table in a fresh folder below the shared
    ``spark.checkpoint.dir``: that cuts the lineage, computes each level once, and lets
    a lost executor recover from the last finished level. Returns ``node``, ``label``.
    """
    spark = edges.sparkSession
    run = new_run_folder(spark, "id-groups")

    def saved(df: DataFrame, level: int) -> DataFrame:
        df.write.parquet(f"{run}/edges-{level:03d}")
        return spark.read.parquet(f"{run}/edges-{level:03d}")

    def with_self_loops(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select("a", F.col("a").alias("b"))).distinct()

    # Undirected edges plus a self-loop on every node.
    current = saved(with_self_loops(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))), 0)
    levels = []
    while current.limit(1).count():
        # Labels are a plain aggregate of the written edges, so they need no table of
        # their own: recomputing them reads only this level's edges.
        order = F.xxhash64(F.lit(len(levels)), "b")
        labels = (current.groupBy(F.col("a").alias("node"))
                  .agg(F.min(F.struct(order.alias("order"), "b")).alias("first"))
                  .select("node", F.col("first.b").alias("label")))
        levels.append(labels)
        la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        contracted = (current.join(la, "a").join(lb, "b")
                      .where(F.col("la") != F.col("lb"))
                      .select(F.col("la").alias("a"), F.col("lb").alias("b")))
        current = saved(with_self_loops(contracted), len(levels))
    if not levels:
        return current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    final = levels[-1]
    for labels in reversed(levels[:-1]):
        deeper = final.select(F.col("node").alias("label"), F.col("label").alias("deeper"))
        final = (labels.join(deeper, "label", "left")
                 .select("node", F.coalesce("deeper", "label").alias("label")))
    smallest = final.groupBy("label").agg(F.min("node").alias("smallest"))
    return final.join(smallest, "label").select("node", F.col("smallest").alias("label"))


def device_id_groups(events: DataFrame) -> DataFrame:
    """Each device id and its linked identity: the smallest id of the connected group
    of ids that appear together in events."""
    cc = connected_components(id_edges(events))
    return cc.select(F.col("node").alias("device_id"), F.col("label").alias("group_id"))
