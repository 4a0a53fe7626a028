"""Placing documents in shards by descending a tree of regions, racks and shards.

At each level the children of the node draw a number from their own name, their weight and the
document's id, and the best draw wins.  A node weighs what its shards weigh together, so
every shard is loaded by its weight.  Weight that is shifted inside a rack moves documents
inside that rack only, since all draws above stay the same.  A new shard opens a rack in a
region of its own, and so takes documents only into itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewfleet.llm.common import read_documents, stored, whole_text

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
ROWS_PER_SLICE = 50_000  # rows that one task numbers, on average
ROW_OVERHEAD = 16  # stored bytes of a row besides its text


class Shard(NamedTuple):
    """Where a shard stands, and how much it takes."""

    region: int
    rack: int
    weight: float


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """A node's draw for a key: higher wins, in proportion to the weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11)
    return F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The number of the child that wins a key."""
    draws = [F.struct(_draw(key, level, n, w).alias("draw"), F.lit(n).alias("node")) for n, w in weights.items()]
    return F.greatest(*draws)["node"] if len(draws) > 1 else F.lit(next(iter(weights)))


def layout(shards: int) -> list[Shard]:
    """Shards of equal weight, filling racks and regions one after another."""
    return [Shard(n // SHARDS_PER_RACK // RACKS_PER_REGION, n // SHARDS_PER_RACK, 1.0) for n in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a rack and a region of its own."""
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1, weight)]


def _descend(key: Column, level: str, parent: Column, parents: dict[int, dict[int, float]]) -> Column:
    """The child that wins a key below the node it has reached; only that node's children draw."""
    child = F.lit(None).cast("int")
    for n, weights in parents.items():
        child = F.when(parent == n, _winner(key, level, weights)).otherwise(child)
    return child


def place(docs: DataFrame, key: str, tree: list[Shard], name: str) -> DataFrame:
    """Add a struct ``name`` (region, rack, shard): where the key of each row belongs.

    ``tree`` lists the shards by number, some with a weight above 0; a weight of 0 takes a
    shard out.  A null key has a place like any other.
    """
    regions, racks, shards = {}, {}, {}
    for number, shard in enumerate(tree):
        if shard.weight > 0:
            for level, parent, child in ((shards, shard.rack, number), (racks, shard.region, shard.rack),
                                         (regions, None, shard.region)):
                children = level.setdefault(parent, {})
                children[child] = children.get(child, 0.0) + shard.weight
    docs = docs.withColumn(name, F.struct(_winner(F.col(key), "region", regions[None]).alias("region")))
    docs = docs.withColumn(name, F.col(name).withField("rack", _descend(F.col(key), "rack", F.col(name)["region"], racks)))
    return docs.withColumn(name, F.col(name).withField("shard", _descend(F.col(key), "shard", F.col(name)["rack"], shards)))


def number_rows(placed: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 for the rows of each shard.

    Each shard is cut into slices by a hash of the ordering columns; slices are
    numbered apart and moved on by the sizes of those before them, so no task
    sorts a whole shard.  ``placed`` must be a stored table.
    """
    rows = placed.count()
    slices = rows // (ROWS_PER_SLICE * SHARDS) + 1
    cut = placed.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = cut.groupBy(shard, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_slice").orderBy(*order))
    return (cut.withColumn("_in", inside).join(starts, [shard, "_slice"])
            .withColumn("slot", F.col("_start") + F.col("_in") - 1)
            .drop("_slice", "_in", "_start"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, region, rack, shard, slot, grown_shard) of every document.

    ``grown_shard`` is the place with one more shard.  A null text counts as empty; repeated ids
    share a shard and get slots of their own.
    """
    text = whole_text("text")
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    tree = layout(shards)
    placed = place(place(sized, "doc_id", tree, "here"), "doc_id", grown(tree), "grown")
    flat = placed.select("doc_id", "size", "text_crc32", "here.*", F.col("grown.shard").alias("grown_shard"))
    return number_rows(stored(flat, "shard-places"), "shard", ["doc_id", "size", "text_crc32"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, its slot there, and its shard once one more is added."""
    return shard_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")
