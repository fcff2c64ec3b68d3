"""Assign documents to shards by descending a tree of regions, racks and shards with weighted hash draws.

At every level each child draws an exponential waiting time from a hash of the document's key and the
child's name, at a rate equal to its weight; the shortest wait wins. A child therefore receives its share
of the weight, and changing one weight moves documents only into or out of the subtree that changed: all
other draws stay as they are. The assignment depends on the key and the layout alone, so any executor
can recompute it and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.documents import read_documents
from branchwise.sources.workspace import ensure_checkpoint_dir


class Shard(NamedTuple):
    """A leaf of the tree: its number, where it stands, and its share of the documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Shards of equal weight, numbered from 0, in racks and regions of a fixed size."""
    racks = [number // shards_per_rack for number in range(shards)]
    return [Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}") for number, rack in enumerate(racks)]


def with_new_region(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """Add one shard in a region of its own, so that documents move only into the new shard."""
    number = max((shard.number for shard in layout), default=-1) + 1
    return [*layout, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_of(key: Column, layout: list[Shard]) -> Column:
    """Number of the shard that a key belongs to. A NULL key is a key like any other."""
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for shard in layout:
        if shard.weight > 0:
            children[""][shard.region] += shard.weight
            children[shard.region][f"{shard.region}/{shard.rack}"] += shard.weight
            children[f"{shard.region}/{shard.rack}"][str(shard.number)] += shard.weight
    if not children:
        raise ValueError("a layout needs a shard of positive weight")
    tree = F.create_map(*(part for parent, weights in children.items() for part in (
        F.lit(parent), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                                 for name, weight in weights.items())))))

    def wait(child: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(draw) / child["weight"]).alias("wait"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(F.element_at(tree, node), wait))["name"]
    return node.cast("int")


def number_within(rows: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps; rows without a group form one of their own.

    Rows are numbered within the input partition they come from and moved up by the group's rows in
    earlier partitions, so a group of any size is spread over many tasks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = rows.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.selectExpr("_part as _from", f"{group} as _group", f"sum(_n) over (partition by {group} order by _part) - _n as _before")
    numbered = rows.selectExpr("*", f"row_number() over (partition by _part, {group} order by {', '.join(order)}) - 1 as _row")
    return (numbered.join(earlier, F.expr(f"_part = _from and {group} <=> _group")).withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_part", "_before", "_row", "_from", "_group"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard (of 40), position in the shard, and shard after one more is added, for every document.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record; a NULL text counts as empty.
    """
    layout = even_layout(40)
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), layout).alias("shard"), shard_of(F.col("doc_id"), with_new_region(layout)).alias("grown_shard"))
    return (number_within(rows, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
