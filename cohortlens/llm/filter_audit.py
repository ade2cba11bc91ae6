"""Audit of five document filters: what each removes, and what it would remove in any other order.

A filter removes a document only if no filter before it did, so its effect
depends on the order. A document's failures are a set of filters, one of 32, and
counts by that set are all the corpus has to give. In lexicographic order, the
permutations that begin alike are neighbours: a set's documents leave at one
step for whole intervals of permutation ranks. Their count is added where an
interval begins and taken off where it ends, and a running sum over the ranks
gives the removals of every step in every order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

#: A: too few words. B: words repeat. C: many capitals. D: signs of markup or code. E: copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
LEAST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 200, 50, 2
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = re.compile(rb"[#$%&*|]")
COPY = 1 << FILTERS.index("E")


def failures(text: bytes, characters: int) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > CAPITAL_PERCENT * characters) << 2
        | (SIGNS.search(text) is not None) << 3
    )


def order_rank(prefix: tuple[int, ...], size: int) -> int:
    """Lexicographic rank of the first permutation of range(size) that begins with prefix.

    Each place counts the smaller numbers that are still free, times the
    orders of what follows.
    """
    return sum(
        sum(free < own and free not in prefix[:at] for free in range(size)) * factorial(size - 1 - at)
        for at, own in enumerate(prefix)
    )


@cache
def removal_changes(size: int = len(FILTERS)) -> np.ndarray:
    """Difference arrays over ranks, by set of failures and step: +1 where the removal at that step begins, -1 after it ends."""
    changes = np.zeros((1 << size, size, factorial(size) + 1), np.int64)
    for step in range(size):
        for prefix in permutations(range(size), step + 1):
            start = order_rank(prefix, size)
            for failed in range(1 << size):
                if failed >> prefix[-1] & 1 and not any(failed >> f & 1 for f in prefix[:-1]):
                    changes[failed, step, start] += 1
                    changes[failed, step, start + factorial(size - 1 - step)] -= 1
    return changes


def removals(counts: np.ndarray) -> np.ndarray:
    """Documents removed, by order and step, from their counts by set of failures."""
    return np.cumsum(np.tensordot(counts, removal_changes(), 1), axis=1)[:, :-1].T


def _audit_part(rows: pa.Table) -> pa.Table:
    """All orders and steps of one part, from at most one row per set of failures."""
    counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
    for kind, name in enumerate(("n", "good", "toxic")):
        counts[kind, rows["failed"].to_numpy()] = rows[name].to_numpy()
    removed, good, toxic = map(removals, counts)
    which = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    sets = np.arange(counts.shape[1])
    failing = np.array([counts[0, sets >> f & 1 == 1].sum() for f in range(len(FILTERS))])
    alone = counts[0, 1 << np.arange(len(FILTERS))]
    shapley = np.bincount(which.ravel(), removed.ravel()).astype(np.int64)
    table = {
        "part": pa.repeat(rows["part"][0], which.size),
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        "kept": (counts[0].sum() - np.cumsum(removed, 1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (failing[which] - removed).ravel(),
        "unique_fails": alone[which].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": shapley[which].ravel(),
    }
    return pa.table(table)


def _facts(docs: DataFrame) -> DataFrame:
    """doc_id, part, failed (filters A to D) and a digest of the text, per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            characters = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "part": batch.column(1),
                    "failed": pa.array(map(failures, texts, characters), pa.int32()),
                    "digest": pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
                }
            )

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", part, "text").mapInArrow(run, f"doc_id {kind}, part string, failed int, digest binary")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter_order and step: what the step's filter removes if the filters run in that order.

    A part is one source, null being the empty string. kept counts the
    documents left after the step, removed those that it takes, redundant those
    that fail its filter but were gone, unique_fails those that fail no other
    filter, good_lost and toxic_lost the removed ones that labels (doc_id,
    quality, toxic) mark with 1, and shapley what the filter removes in all 120
    orders together. Null texts count as empty. Filter E compares with all
    documents, removed or not; of rows that repeat doc_id and text, one counts
    as the first. An empty table gives an empty result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    facts = stored(_facts(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-facts")
    # Of equal texts, all but the first document fail E. They have the other failures in common,
    # so counting the first ones is enough, and no document is joined with its copies.
    firsts = facts.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("d")).select("d.*")
    columns = ["part", "failed", "good", "toxic"]
    first_counts = firsts.groupBy(*columns).agg(F.count("*").alias("n"))
    counts = facts.groupBy(*columns).agg(F.count("*").alias("n"))
    less = first_counts.withColumn("n", -F.col("n"))
    copies = counts.unionByName(less).withColumn("failed", F.col("failed").bitwiseOR(COPY))
    sets = first_counts.unionByName(copies).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    return sets.groupBy("part").applyInArrow(
        _audit_part,
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,"
        " unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
    )
