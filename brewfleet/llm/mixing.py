"""Mixing sources to target weights by entropy balancing.

A mix takes every document 0, 1 or 2 times.  Its rates should meet a target number of words for
each source and otherwise stay as close to one copy as they can, measured by entropy.  The
dual of that problem has one multiplier per source, and every document's rate is an
exponential tilt by its size: 2 / (1 + exp(-multiplier * size)).  Newton steps find the
multipliers.  Rates depend on source and size alone, so each step sums a table of sizes, not
of documents.  Last, rates are rounded to copies from large to small sizes, each size making up
for what those before it took too much or too little.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewfleet.llm.common import stored, whole_text
from brewfleet.sources.tables import read_table

MOST = 2.0  # copies of a document
SHARE = 1.5  # size of the mix, by that of all sources
WEIGHTS = (3.0, 1.0, 2.0)
STEEPEST = 64.0  # multiplier at which even texts of one word are taken in full
ROUNDS = 60
EXACT = 0.5  # words that the rates of a source may miss its target by
ROWS_PER_SLICE = 50_000  # documents of one size and source that a task numbers, on average


def word_count(text: str) -> Column:
    """Number of words that ASCII white space separates; null has none."""
    gaps = r"[^\x20\x09-\x0D]+"
    return F.regexp_count(whole_text(text), F.lit(gaps)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, weight) with the weights dealt in turn to the sources by name, null last.

    ``sources`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def targets(totals: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size, weight).

    All targets add up to ``share`` times all sizes and follow the weights, except that none exceeds
    ``most`` times its source.  What such a source can't give is shared by the others.  The
    level at which a source is full tells whether it will be: at that level all sources
    together take no more than the whole.
    """
    every = Window.partitionBy(F.lit(0))  # one row per source
    up_to = every.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    sized = totals.withColumns({"most": most * F.col("source_size"), "whole": share * F.sum("source_size").over(every)})
    levels = sized.withColumn("full_at", F.col("most") / F.col("weight"))
    taken = F.sum("most").over(up_to) + F.col("full_at") * (F.sum("weight").over(every) - F.sum("weight").over(up_to))
    full = levels.withColumn("full", taken <= F.col("whole"))
    left = F.col("whole") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))
    level = F.try_divide(left, F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", level * F.col("weight")))
    return full.withColumn("target", target).select(*totals.columns, "target")


def _rate(multiplier: str = "multiplier") -> Column:
    return MOST / (1 + F.exp(-F.col(multiplier) * F.col("size")))


def balance(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, target, multiplier): the multipliers for which the rates meet the targets.

    ``sizes`` has (source, size, n), ``wanted`` (source, source_size, target).  A step that
    leaves the range in which the solution must lie is replaced by the middle of that range.
    """
    start = F.when(F.col("target") >= MOST * F.col("source_size") - EXACT, STEEPEST).when(
        F.col("target") <= EXACT, -STEEPEST).otherwise(0.0)
    now = stored(wanted.select("source", "target", start.alias("multiplier"), F.lit(-STEEPEST).alias("low"),
                               F.lit(STEEPEST).alias("high")), "multipliers")
    same = F.col("s.source").eqNullSafe(F.col("m.source"))
    for _ in range(ROUNDS):
        rates = sizes.alias("s").join(now.alias("m"), same).withColumn("rate", _rate())
        words = F.col("n") * F.col("size")
        summed = rates.groupBy("m.source", "target", "multiplier", "low", "high").agg(
            (F.sum(words * F.col("rate")) - F.first("target")).alias("over"),
            F.sum(words * F.col("size") * F.col("rate") * (1 - F.col("rate") / MOST)).alias("slope"))
        done = (F.abs("over") <= EXACT) | (F.abs("multiplier") == STEEPEST)
        low = F.when(F.col("over") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("multiplier")).otherwise(F.col("high"))
        ranged = summed.withColumns({"done": done, "low": low, "high": high})
        newton = F.col("multiplier") - F.try_divide("over", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.col("done"), F.col("multiplier")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        now = stored(ranged.select("source", "target", step.alias("multiplier"), "low", "high", "done"), "multipliers")
        if not now.where("not done").take(1):
            break
    return now.select("source", "target", "multiplier")


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size of a source, from large to small."""
    group = group.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, rate in zip(group["size"].tolist(), group["n"].tolist(), group["rate"].tolist(), strict=True):
        owed += n * rate * size
        taken = int(min(max(np.floor(owed / size + 0.5), 0), MOST * n)) if size else n
        owed -= taken * size
        copies.append(taken)
    return group[["source", "size", "n"]].assign(copies=copies)


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, source_size, target, copies).

    ``docs`` has doc_id, source and text; ``weights`` one positive weight for every source,
    3, 1 and 2 in turn by default.  Null texts have no words; a text without words is taken once, which adds nothing.
    Rows without a source are a source of their own, and repeated rows count one by one.  Which
    documents of equal size are taken more often is drawn by their ids, the same in every run.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sizes = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weights = cyclic_weights(totals.select("source")) if weights is None else weights
    same = F.col("t.source").eqNullSafe(F.col("w.source"))
    weighed = totals.alias("t").join(weights.alias("w"), same).select("t.source", "source_size", "weight")
    wanted = stored(targets(weighed, share), "targets")
    solved = balance(sizes, wanted)
    rates = sizes.alias("s").join(solved.alias("m"), F.col("s.source").eqNullSafe(F.col("m.source"))).select(
        "s.source", "size", "n", _rate().alias("rate"))
    rounded = rates.groupBy("source").applyInPandas(_round, "source string, size long, n long, copies long")
    plan = rounded.alias("r").join(wanted.alias("w"), F.col("r.source").eqNullSafe(F.col("w.source"))).select(
        "r.source", "size", "n", "copies", "source_size", "target")
    return _dealt(sized, stored(plan, "copies-by-size"))


def _dealt(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Deal the copies of each source and size to its documents as evenly as whole copies allow.

    Documents are numbered in slices, so that no task holds all of a frequent size.
    """
    here = (F.col("d.size") == F.col("p.size")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    slice_of = F.pmod(F.xxhash64("d.doc_id"), F.floor(F.col("n") / ROWS_PER_SLICE) + 1)
    rows = sized.alias("d").join(plan.alias("p"), here).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target", "n", "copies", slice_of.alias("slice"))
    some = F.col("copies") % F.col("n") > 0
    numbered = rows.where(some).withColumn("place", F.row_number().over(
        Window.partitionBy("source", "size", "slice").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")))
    counts = rows.where(some).groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    match = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size")) & (
        F.col("a.slice") == F.col("b.slice"))
    extra = (F.col("start") + F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    each = F.floor(F.col("copies") / F.col("n"))
    placed = numbered.alias("a").join(starts.alias("b"), match).select(
        *[F.col(f"a.{c}") for c in columns], (each + extra).alias("copies"))
    return placed.unionByName(rows.where(~some).select(*columns, each.alias("copies")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")
