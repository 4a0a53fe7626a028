"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Documents with equal shingle sets are one class from the start.  Of every class, the
smallest and largest hash under each permutation are banded; classes that share a
band key are candidates.  Candidates are not paired with each other: each is compared
with its bucket's hub, the member that shares most buckets with others and so is
likely the original of a family of edited copies.

Two candidates that were not both linked to the same hub may still be linked with each
other.  What they share is at most what either shares with the hub, plus what both have
beyond it; only pairs for which that bound allows the similarity are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewfleet.llm.common import numbered, read_documents, stored, whole_text, without_rows
from brewfleet.llm.components import components
from brewfleet.llm.shingles import band_keys, near, shingle_set

PERCENT = 80
BLOCK = 500  # texts that one task compares with the same hub at a time

SIGNED = "doc_id long, row long, n_shingles long, same binary, bands array<long>"
COMPARED = "hub long, row long, n long, n_hub long, shared long, linked boolean, beyond array<long>"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document its row, set size, a digest of its shingle set and its band keys.

    ``docs`` must be a stored table: its rows are numbered by their place in it.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                same.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "row", "n_shingles", "same", "bands"])

    rows = numbered(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.col("_row").alias("row"),
                                 whole_text("text").alias("text"))
    return rows.mapInArrow(sign, SIGNED)


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(key, row, hub): the members of all buckets with more than one, and each bucket's hub."""
    buckets = classes.select("row", F.explode("bands").alias("key"))
    crowds = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(buckets.join(crowds, "key"), "shared-buckets")
    central = members.groupBy("row").agg(F.sum("n").alias("weight"))
    weighed = members.join(central, "row")
    hubs = weighed.groupBy("key").agg(F.max(F.struct("weight", F.negative("row").alias("r"))).alias("best"))
    return members.join(hubs.select("key", F.negative("best.r").alias("hub")), "key").select("key", "row", "hub")


def compare(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare rows with their hubs on full shingle sets.

    ``pairs`` has distinct (hub, row); ``texts`` has row and text.  Each hub's rows are dealt
    to blocks, and each block gets the hub's text once, ahead of the others.  ``beyond`` lists
    the shingles that a row has and its hub has not.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks"))
    members = pairs.join(sizes, "hub").select("hub", block.alias("block"), F.lit(1).alias("place"), "row")
    heads = sizes.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                         F.lit(0).alias("place"), F.col("hub").alias("row"))
    dealt = (members.unionByName(heads).join(texts, "row").select("hub", "block", "place", "row", "text")
             .repartition("hub", "block").sortWithinPartitions("hub", "block", "place"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.empty(0, np.uint64)
        schema = pa.schema([("hub", pa.int64()), ("row", pa.int64()), ("n", pa.int64()), ("n_hub", pa.int64()),
                            ("shared", pa.int64()), ("linked", pa.bool_()), ("beyond", pa.list_(pa.int64()))])
        for batch in batches:
            out = []
            for hub, place, row, text in zip(batch["hub"], batch["place"], batch["row"], batch["text"], strict=True):
                own = shingle_set(text.as_py())
                if place.as_py() == 0:
                    head = own
                    continue
                beyond = np.setdiff1d(own, head, assume_unique=True)
                out.append({"hub": hub.as_py(), "row": row.as_py(), "n": len(own), "n_hub": len(head),
                            "shared": len(own) - len(beyond), "linked": near(own, head, percent),
                            "beyond": beyond.view(np.int64)})
            yield pa.RecordBatch.from_pylist(out, schema)

    return dealt.mapInArrow(check, COMPARED)


def possible_links(compared: DataFrame, percent: int) -> DataFrame:
    """Distinct (hub, row) of rows under the same hub that may be linked though not both are linked to it."""
    def allows(shared: Column) -> Column:
        return shared * (100 + percent) >= percent * (F.col("l.n") + F.col("r.n"))

    shared = F.least("l.shared", "r.shared")
    apart = ~F.col("l.linked")
    order = F.col("r.linked") | (F.col("l.row") < F.col("r.row"))
    narrow = compared.select("hub", "row", "n", "shared", "linked")
    inside = narrow.alias("l").join(narrow.alias("r"), (F.col("l.hub") == F.col("r.hub")) & apart & order & allows(shared))
    parts = compared.select("hub", "row", "n", "shared", "linked", F.explode("beyond").alias("part"))
    # Shingles that the same rows have beyond the hub count as one, with a weight.
    holders = parts.groupBy("hub", "part").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("row")).alias("held_by"))
    edits = parts.join(holders.where("rows > 1"), ["hub", "part"]).groupBy(
        "hub", "row", "n", "shared", "linked", "held_by").agg(F.count(F.lit(1)).alias("weight"))
    edits = edits.withColumn("most", F.sum("weight").over(Window.partitionBy("hub", "row")))
    both = edits.alias("l").join(edits.alias("r"), (F.col("l.hub") == F.col("r.hub")) & apart & order
                                 & (F.col("l.held_by") == F.col("r.held_by"))
                                 & allows(shared + F.least("l.most", "r.most")))
    beyond = both.groupBy("l.hub", "l.row", F.col("r.row").alias("other"), "l.n", F.col("r.n").alias("n_other"),
                          shared.alias("shared")).agg(F.sum("l.weight").alias("more"))
    likely = beyond.where((F.col("shared") + F.col("more")) * (100 + percent) >= percent * (F.col("n") + F.col("n_other")))
    pairs = inside.select(F.col("l.row").alias("row"), F.col("r.row").alias("hub")).unionByName(
        likely.select("row", F.col("other").alias("hub")))
    return pairs.where("hub != row").distinct()


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, kept) for every document of a stored table.

    Documents whose shingle sets have at least ``percent`` of their union in common are
    linked, and components follow the links.  ``component_id`` is the smallest id in reach and
    its row is kept; of rows that repeat that id, one.  Texts without words (null, empty or white
    space) are linked with nothing.  Null ids come after all others.
    """
    signed = stored(signatures(docs), "signatures")
    classes = signed.where("same is not null").groupBy("same").agg(F.min("row").alias("row"), F.min_by("bands", "row").alias("bands"))
    buckets = stored(shared_buckets(classes), "hubs")
    involved = buckets.select("row").distinct()
    every = numbered(docs, "text").select(F.col("_row").alias("row"), whole_text("text").alias("text"))
    # Always a merge join: whether Spark could broadcast the rows would depend on the size of the corpus.
    texts = stored(every.join(involved.hint("merge"), "row"), "candidate-texts")
    first = stored(compare(buckets.where("row != hub").select("hub", "row").distinct(), texts, percent), "compared")
    second = compare(possible_links(first, percent), texts, percent)
    links = first.where("linked").select(F.col("hub").alias("a"), F.col("row").alias("b")).unionByName(
        second.where("linked").select(F.col("hub").alias("a"), F.col("row").alias("b")))
    reached = components(links)
    named = classes.select("same", "row").join(reached, F.col("row") == F.col("node"), "left").select(
        "same", F.coalesce("component", "row").alias("component"))
    placed = signed.select("doc_id", "row", "n_shingles", "same").join(named, "same", "left").withColumn(
        "component", F.coalesce("component", "row"))
    placed = stored(placed.drop("same"), "components")
    first_id = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    least = placed.groupBy("component").agg(first_id).select(
        "component", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    return placed.join(least, "component").select(
        "doc_id", "row", "n_shingles", "component_id", (F.col("row") == F.col("first_row")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The stored table with one document of each group of near copies, unchanged."""
    others = near_copies(docs, percent).where(~F.col("kept")).select(F.col("row").alias("_row"))
    return without_rows(docs, others)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies, at a similarity of 0.85 or more."""
    return near_copies(read_documents(spark, data_dir), 85).drop("row")
