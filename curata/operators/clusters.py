"""Linking records of the same property: connected components over shared keys.

Two records are linked when they share a link key: the property reference trimmed and stripped
of leading zeros (a non-empty digit string), or the normalised address together with the
normalised postcode.  Clusters are the connected components of these links.

Records are numbered in their order, and each key is stood for by its first record.  A record then
links at most two such numbers, and mostly its keys have the same first record, so few links between
different numbers are left.  Only these go through the rounds of ``connected_labels``, whose number grows with the logarithm of the
longest chain of links.  Keys
are aggregated before they are joined, so one that many records share never lands whole on one task.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.schema import POSITION_COLUMN, SOURCE_COLUMN, UPRN
from curata.session import cut_lineage, fresh_dir

log = logging.getLogger(__name__)

ID = "_node"


def uprn_link_key(col: str = UPRN) -> Column:
    """'u:' + the reference without spaces and leading zeros, when it is a non-empty digit string."""
    t = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    digits = F.regexp_replace(t, "^0+", "")
    return F.when(t.rlike("^[0-9]+$") & (digits != ""), F.concat(F.lit("u:"), digits))


def address_link_key(address: str = "address", postcode: str = "postcode") -> Column:
    """'a:' + normalised address + '|' + normalised postcode, when both are non-empty."""
    a = F.upper(F.regexp_replace(F.regexp_replace(F.col(address), r"^\s+|\s+$", ""), r"\s+", " "))
    p = F.upper(F.regexp_replace(F.col(postcode), r"\s+", ""))
    return F.when((a != "") & (p != ""), F.concat(F.lit("a:"), a, F.lit("|"), p))


def number_records(records: DataFrame) -> DataFrame:
    """Records with a long id whose order is the order of (object_key, row_no).

    After a range-partitioned sort, ids from ``monotonically_increasing_id`` increase with the
    sort key; the result is stored so the ids never change on recomputation.
    """
    keyed = records.select(
        SOURCE_COLUMN, POSITION_COLUMN, uprn_link_key().alias("ukey"), address_link_key().alias("akey")
    )
    path = fresh_dir(records.sparkSession, "numbered-records")
    keyed.orderBy(SOURCE_COLUMN, POSITION_COLUMN).withColumn(ID, F.monotonically_increasing_id()).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def connected_labels(edges: DataFrame, max_rounds: int | None = None, nodes: DataFrame | None = None) -> DataFrame:
    """(node, label): the smallest node id of each node's component, over (node, key) edges.

    Each round propagates labels through the keys (node to key to node), then lets every node
    take its label's own label (pointer jumping), which shortens long chains of links
    geometrically instead of one link per round.  Labels only ever decrease and always name a
    node of the same component, so the result is exact when no label moves.  That always comes; a
    limit on the rounds is for callers who would rather fail than wait.
    """
    # ``nodes`` (one row per linked node) saves the distinct over the edges when given.
    start = nodes.select(ID) if nodes is not None else edges.select(ID).distinct()
    labels = cut_lineage(start.withColumn("label", F.col(ID)))
    for round_no in itertools.count(1):
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"link clusters did not settle in {max_rounds} rounds")
        key_label = edges.join(labels, ID).groupBy("key").agg(F.min("label").alias("key_label"))
        reached = edges.join(key_label, "key").groupBy(ID).agg(F.min("key_label").alias("reached"))
        spread = labels.join(reached, ID, "left").select(
            ID, F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label")
        )
        # One row per node on the looked-up side, so a label shared by a huge component only
        # skews the other side, which adaptive execution splits.
        spread = cut_lineage(spread)
        target = spread.select(F.col(ID).alias("label"), F.col("label").alias("label_of_label"))
        jumped = spread.join(target, "label", "left").select(
            ID, F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label")
        )
        updated = cut_lineage(
            jumped.join(labels.withColumnRenamed("label", "old"), ID).withColumn("moved", F.col("label") < F.col("old")).drop("old")
        )
        moved = updated.filter(F.col("moved")).count()
        labels = updated.drop("moved")
        log.info("link round %d: %d labels moved", round_no, moved)
        if moved == 0:
            return labels


def first_linked(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, label): the smallest node that each node with a shared key can reach over its keys."""
    edges = nodes.select(ID, F.explode(F.array("ukey", "akey")).alias("key")).where("key is not null")
    shared = edges.groupBy("key").agg(F.min(ID).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A key that no other record has links nothing.
    ends = edges.join(shared, "key").groupBy(ID).agg(F.min("first").alias("a"), F.max("first").alias("b"))
    path = fresh_dir(nodes.sparkSession, "linked-records")
    ends.write.parquet(path)
    ends = nodes.sparkSession.read.parquet(path)
    # The smallest record of a cluster is the first of its keys, so it is among these numbers.
    apart = ends.where("a <> b").select("a", "b").distinct()
    links = apart.toDF(ID, "key").union(apart.select("b", "b")).distinct()
    joined = connected_labels(links, max_rounds).toDF("a", "label")
    return ends.join(joined, "a", "left").select(ID, F.coalesce("label", "a").alias("label"))


def address_clusters(records: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per record: its object_key and row_no and those of the first record of its cluster."""
    nodes = number_records(records).select(ID, SOURCE_COLUMN, POSITION_COLUMN, "ukey", "akey")
    moved = first_linked(nodes, max_rounds).where(F.col("label") < F.col(ID))
    place = F.struct(SOURCE_COLUMN, POSITION_COLUMN)
    firsts = nodes.select(F.col(ID).alias("label"), place.alias("first"))
    found = moved.join(firsts, "label").select(ID, "first")
    first = F.coalesce("first", place)
    return nodes.join(found, ID, "left").select(
        SOURCE_COLUMN, POSITION_COLUMN,
        first[SOURCE_COLUMN].alias("cluster_object_key"), first[POSITION_COLUMN].alias("cluster_row_no"),
    )
