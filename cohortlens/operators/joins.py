"""Join helpers: size-checked broadcast lookups, joins of two growing tables and null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Number of salt buckets used when a large lookup side must be shuffled
# against a table whose join key can be hot (one file holding many lines).
DEFAULT_SALTS = 32

SHARED_MARK = "__shared"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether the table has at most max_rows rows (stops counting after max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_by: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
    bound: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup table on the columns `on`.

    The lookup side is broadcast only after its row count has been checked.
    Beyond the limit, when `salt_by` names columns that identify a row of the
    large side, the join is salted: each large row goes to one of `salts`
    buckets by a hash of those columns and the lookup rows are repeated per
    bucket, so a hot key is spread over many tasks and a retried task hashes
    the same rows to the same bucket. Without `salt_by` the join is left to
    adaptive execution, which splits skewed partitions at run time.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    on = list(on)
    if (bound is not None and bound <= max_rows) or fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    if not salt_by:
        return big.join(small, on, how)
    salt = "__salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*salt_by), F.lit(salts)).cast("int"))
    salted_small = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + [salt], how).drop(salt)


def shuffled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the number of files, without sending either to all tasks.

    Spark guesses a table's size from its compressed files. A file listing
    repeats its headers and folders, so it is many times larger than guessed
    and would pass through the Spark driver whole.
    """
    return left.join(right.hint("merge"), on, how)


def split_shared(small: DataFrame, shared: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """A lookup table in two: its rows with a number in SHARED_MARK for their columns `shared`, and those columns per number.

    Combinations are told apart by a 64-bit hash; they may hold arrays, but no maps.
    """
    # Hashed as text, since a plain hash passes over nulls: [x, null] would equal [x].
    marked = small.withColumn(SHARED_MARK, F.xxhash64(F.to_json(F.struct(*shared), {"ignoreNullFields": "false"})))
    return marked.drop(*shared), marked.select(SHARED_MARK, *shared).dropDuplicates([SHARED_MARK])


def shared_lookup_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], shared: Sequence[str], bound: int | None = None, **options
) -> DataFrame:
    """lookup_join (inner) with a lookup table that repeats the values of its columns `shared` in many rows.

    Each distinct combination of them is sent once, so a million files with the
    same few headers cost a pair of numbers each (see split_shared).
    """
    slim, values = split_shared(small, shared)
    joined = lookup_join(big, slim, on, bound=bound, **options)
    return lookup_join(joined, values, [SHARED_MARK], bound=bound).drop(SHARED_MARK)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys with nulls matching nulls; the key columns appear once, from the left."""
    keys = list(keys)
    right_renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right_renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(right_renamed, cond, how)
    if how in ("left", "inner", "left_outer"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    raise ValueError("null_safe_join supports inner and left joins")
