"""Exact copies by two-pass Bloom filtering, in Spark's own functions only.

Two texts are copies when they are identical after every ASCII white-space
character is deleted. The first pass counts, for every text, two bits of a
blocked Bloom filter and keeps the bits that were hit at least twice. A text
whose two bits are not both kept cannot have a copy: it passes straight
through. Only the others are shuffled and grouped by their full SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

WHITE_SPACE = " \t\n\x0b\f\r"
#: Bits of one block, as Spark's bitmap functions build them.
BLOCK_BITS = 32768
BITS_PER_ROW = 16
#: The filter is broadcast up to this size, known from the row count; a larger one is joined by shuffle.
BROADCAST_BYTES = 64 << 20


def _digest(text: Column) -> Column:
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _with_bits(df: DataFrame, blocks: int) -> DataFrame:
    """Add the row's filter block and its two bits, all taken from one hash of the digest."""
    code = F.xxhash64("text_sha256")
    return df.withColumns(
        {
            "_block": F.pmod(F.shiftrightunsigned(code, 30), F.lit(blocks)),
            "_bit1": F.pmod(code, F.lit(BLOCK_BITS)).cast("int"),
            "_bit2": F.pmod(F.shiftrightunsigned(code, 15), F.lit(BLOCK_BITS)).cast("int"),
        }
    )


def _bit(bitmap: Column, position: Column) -> Column:
    """Whether the bit is set; a missing bitmap has no bits."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))


def repeat_filter(digests: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """First pass: per block, the bits that at least two rows hit; and the number of blocks."""
    blocks = max(1, -(-rows * BITS_PER_ROW // BLOCK_BITS))
    bits = _with_bits(digests, blocks).select(
        "_block", F.explode(F.array_distinct(F.array("_bit1", "_bit2"))).alias("_bit")
    )
    again = bits.groupBy("_block", "_bit").count().where("count > 1")
    bitmaps = again.groupBy("_block").agg(F.expr("bitmap_construct_agg(_bit)").alias("_bitmap"))
    return (F.broadcast(bitmaps) if blocks * BLOCK_BITS // 8 <= BROADCAST_BYTES else bitmaps), blocks


def _mark_repeats(df: DataFrame, bitmaps: DataFrame, blocks: int) -> DataFrame:
    """Second pass: `_maybe` is true where the digest may occur more than once."""
    hit = _with_bits(df, blocks).join(bitmaps, "_block", "left")
    maybe = _bit(F.col("_bitmap"), F.col("_bit1")) & _bit(F.col("_bitmap"), F.col("_bit2"))
    return hit.withColumn("_maybe", maybe).drop("_block", "_bit1", "_bit2", "_bitmap")


def _preference() -> Column:
    """Of equal texts the longest original stays, then the smallest doc_id; a null doc_id comes last."""
    return F.struct(F.col("_points"), (-F.col("doc_id")).alias("_id"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty, and all empty texts are copies of each other.
    Rows that repeat a doc_id with the same text are counted in group_size and
    share one verdict. An empty table gives an empty result; other columns of
    docs are ignored.
    """
    digests = stored(
        docs.select(
            "doc_id",
            _digest(F.col("text")).alias("text_sha256"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("_points"),
        ),
        "text-digests",
    )
    bitmaps, blocks = repeat_filter(digests, digests.count())
    marked = _mark_repeats(digests, bitmaps, blocks)
    alone = marked.where(~F.col("_maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    again = marked.where("_maybe")
    groups = again.groupBy("text_sha256").agg(
        F.max(_preference()).alias("_best"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = again.join(groups, "text_sha256").select(
        "doc_id", (-F.col("_best._id")).alias("keep_id"), "group_size", "text_sha256"
    )
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies: one row of each group stays, with all its columns.

    Rows that cannot have a copy are not shuffled. Of rows that repeat both
    doc_id and text one stays.
    """
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
        "doc_id",
        _digest(F.col("text")).alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("_points"),
    )
    digests = stored(row.select("text_sha256"), "text-digests")
    bitmaps, blocks = repeat_filter(digests, digests.count())
    marked = _mark_repeats(row, bitmaps, blocks)
    best = marked.where("_maybe").groupBy("text_sha256").agg(F.max_by("_row", _preference()).alias("_row"))
    return marked.where(~F.col("_maybe")).select("_row.*").unionByName(best.select("_row.*"))
