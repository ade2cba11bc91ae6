"""Mix sources to target weights with hash-threshold histograms.

Every document gets a fixed 60-bit hash. A source's share is met by taking the
documents whose hash lies below a threshold. The threshold is found from
histograms: sizes are summed per source and hash bucket, the bucket in which
the running sum crosses the budget is the boundary, and only that bucket is
split further, until one hash value is left. Documents are never sorted, and a
larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import SPACE, stored

HASH_BITS = 60
LEVEL_BITS = 15
#: A source is repeated at most this often.
MOST_REPEATS = 3


def text_size(text: Column) -> Column:
    """Number of white-space separated words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def mixing_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """source, source_size, target: the words each source should give.

    The sources in code-point order, null last, take the weights in turn and
    share the total of all sizes. A target stops at MOST_REPEATS times its
    source's size; what is above is shared again by weight among the others.
    With caps, every free source has the same target per weight; ordering the
    sources by cap per weight, that level is the first one that fits.
    The windows run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(MOST_REPEATS))
    ordered = Window.orderBy((F.col("_cap") / F.col("_weight")), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        by_source.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_capped", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_free", F.sum("_weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_capped")) / F.col("_free"))
        .withColumn("_fits", F.col("_level") * F.col("_weight") <= F.col("_cap"))
        .withColumn("_order", F.row_number().over(ordered))
    )
    level = F.min(F.when(F.col("_fits"), F.struct("_order", "_level"))).over(everything)
    return levels.withColumn("_level", F.coalesce(level["_level"], F.lit(float("inf")))).select(
        "source", "source_size", F.least(F.col("_cap"), F.col("_level") * F.col("_weight")).alias("target")
    )


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source, source_size, target, repeats, threshold: every document is taken `repeats` times,
    and once more if its hash is not above threshold."""
    plan = targets.withColumn(
        "repeats",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"),
    ).withColumn("_need", F.col("target") - F.col("repeats") * F.col("source_size"))
    boundary = plan.where("_need > 0").select("source", "_need", F.lit(0).cast("bigint").alias("_prefix"))
    sized = sizes.where("size > 0")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        edge = boundary.withColumnRenamed("source", "_source")
        inside = F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftrightunsigned("hash", shift + LEVEL_BITS) == F.col("_prefix")
        )
        histogram = (
            sized.join(edge, inside)
            .groupBy("source", "_need", F.shiftrightunsigned("hash", shift).alias("_prefix"))
            .agg(F.sum("size").alias("_size"))
        )
        running = F.sum("_size").over(Window.partitionBy("source").orderBy("_prefix"))
        boundary = (
            histogram.withColumn("_running", running)
            .where((F.col("_running") >= F.col("_need")) & (F.col("_running") - F.col("_size") < F.col("_need")))
            .select("source", (F.col("_need") - F.col("_running") + F.col("_size")).alias("_need"), "_prefix", "_size")
        )
    # One hash value is left: it is taken if that brings the source nearer to its target.
    last = boundary.select(
        F.col("source").alias("_source"),
        F.when(F.col("_need") * 2 > F.col("_size"), F.col("_prefix")).otherwise(F.col("_prefix") - 1).alias("_edge"),
    )
    return plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("_edge", F.lit(-1)).cast("bigint").alias("threshold")
    )


def _plan(docs: DataFrame, weights: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    sizes = stored(
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), mixing_hash().alias("hash")),
        "document-sizes",
    )
    found = stored(thresholds(sizes, stored(source_targets(sizes, weights), "source-targets")), "mixing-thresholds")
    return sizes, found.withColumnRenamed("source", "_source")


def _times() -> Column:
    return F.col("repeats") + (F.col("hash") <= F.col("threshold")).cast("int")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words the mix takes, repeats counted).

    A null text has size 0, documents without a source form a source of their
    own, and rows that repeat both doc_id and text are taken or left together.
    An empty table gives an empty result.
    """
    sizes, found = _plan(docs, weights)
    return sizes.join(found, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"), "source"
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Documents without a word add nothing to any share and stay as they are.
    """
    _, found = _plan(docs, weights)
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
        F.col("source").alias("_from"),
        mixing_hash().alias("hash"),
        text_size(F.col("text")).alias("size"),
    )
    times = F.when(F.col("size") == 0, 1).otherwise(_times())
    taken = row.join(found, F.col("_from").eqNullSafe(F.col("_source"))).withColumn("_times", times)
    return taken.where("_times > 0").select("_row", F.explode(F.expr("sequence(1, _times)"))).select("_row.*")
