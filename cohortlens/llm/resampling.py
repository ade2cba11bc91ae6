"""Importance resampling: draw the documents that look most like a target distribution.

Both corpora are described by how often their words and word pairs fall into
each of a fixed number of hash buckets. A bucket's gain is the log ratio of its
share in the target to its share in the documents, a document's weight the mean
gain of its features. Random Gumbel noise on the weights makes taking the
highest scores a draw without replacement.

Bucket numbers are CRC-32 checksums. The distinct features of some texts are
grouped by length; each group is a matrix of bytes with one feature a column,
and all checksums of the group advance together, byte by byte.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored, text_slices

BUCKETS = 10_000
#: Percentage of the eligible documents that is drawn, and the least number of words that makes one eligible.
SHARE, LEAST_WORDS = 25, 20
SEED = 7
#: Features from this many bytes on are so rare that a matrix of their length would hold one or two.
MATRIX_BYTES = 256

#: ASCII letters in lower case, digits and bytes of other characters make words; the rest separates them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _checksum_steps() -> np.ndarray:
    """What each value of the low byte adds to a CRC-32 checksum."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CHECKSUM_STEPS = _checksum_steps()


def checksums(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice of data, computed for all slices of one length at a time."""
    signs, out = np.frombuffer(data, np.uint8), np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes, np.split(order, firsts[1:]), strict=False):
        if size >= MATRIX_BYTES:
            out[rows] = [zlib.crc32(data[at : at + size]) for at in starts[rows]]
            continue
        sums = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in signs[starts[rows] + np.arange(size)[:, None]]:
            sums = CHECKSUM_STEPS[(sums ^ column) & 0xFF] ^ sums >> 8
        out[rows] = ~sums
    return out


def feature_buckets(texts: Sequence[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the number of the text that it stands in."""
    split = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    words = list(chain.from_iterable(split))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(split)), [len(own) for own in split])
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    # In the joined words, a pair is the slice from its first word's start to its second word's end.
    first = np.flatnonzero(owner[1:] == owner[:-1])
    _, at_word, word = np.unique(codes, return_index=True, return_inverse=True)
    _, at_pair, pair = np.unique(codes[first] * len(numbers) + codes[first + 1], return_index=True, return_inverse=True)
    pairs = first[at_pair]
    found = checksums(
        b" ".join(words),
        np.concatenate((starts[at_word], starts[pairs])),
        np.concatenate((lengths[at_word], lengths[pairs] + 1 + lengths[pairs + 1])),
    ).astype(np.int64) % buckets
    return np.concatenate((found[word], found[len(at_word) + pair])), np.concatenate((owner, owner[first]))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket; tasks count their own texts, so only `buckets` numbers leave each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            total += np.bincount(feature_buckets(part.column(0).to_pylist(), buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares in target and own, rounded down."""
    all_own, all_target, size = float(own.sum()), float(target.sum()), len(own)
    ratios = (target + 1.0) * (all_own + size) / ((own + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features, weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            own = shared.value
            buckets, owner = feature_buckets(part.column(1).to_pylist(), len(own))
            sizes = np.bincount(owner, minlength=part.num_rows)
            ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))
            sums = np.concatenate(([0], np.cumsum(own[buckets[np.argsort(owner, kind="stable")]])))
            totals = sums[ends] - sums[ends - sizes]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column(0), "n_features": sizes, "weight": totals // np.maximum(sizes, 1)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_features bigint, weight bigint")


def resampling_ranks(
    docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Of the documents with at least least_words words, share percent are drawn:
    those with the highest scores, numbered from 1 by rank, ties by the
    smaller doc_id; rank is null for the others. target holds texts in a
    column `text`. Null and texts without words have no features and weight 0;
    repeated rows are drawn each; an empty table gives an empty result, and
    without target texts all gains follow from the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        _weights(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores"
    )
    # A text of n words has 2 n - 1 features.
    enough = F.col("n_features") >= max(0, 2 * least_words - 1)
    # One row per distinct score. Scores are whole numbers that span some ten thousands, whatever the corpus.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        scored.where(enough).groupBy("score").agg(F.count("*").alias("_n"))
        .select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
        .select("score", "_above", F.floor(F.col("_all") * share / 100).alias("_most"))
        .where("_above < _most")
    )
    marked = scored.withColumn("_level", F.when(enough, F.col("score"))).join(
        F.broadcast(levels.withColumnRenamed("score", "_level")), "_level", "left"
    )
    within = F.row_number().over(Window.partitionBy("_level").orderBy("doc_id"))
    place = (F.col("_above") + within).cast("bigint")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = marked.where("_above is not null").select(*columns, F.when(place <= F.col("_most"), place).alias("rank"))
    return ranked.unionByName(marked.where("_above is null").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """The documents drawn towards the target, with their columns; doc_id must tell documents apart."""
    drawn = resampling_ranks(docs, target, share).where("rank is not null").select("doc_id")
    return docs.join(drawn.distinct(), "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
