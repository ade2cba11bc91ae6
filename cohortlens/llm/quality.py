"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

The score of a document is a linear part plus all pairwise interactions of its
features, each pair weighted by the product of two short vectors. The
interactions of n features take linear time: for every factor they are half
the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import WordHashes, map_batches

WORD_SLOTS = 1 << 16
#: Structure statistics of a text, each cut into STEPS ranges.
STATISTICS = (
    "capitals", "digits", "marks", "symbols", "beyond_ascii", "line_breaks", "word_length", "distinct_words",
    "commonest_word", "words", "metadata",
)
STEPS = 16
SLOTS = WORD_SLOTS + len(STATISTICS) * STEPS
FACTORS = 8
#: The model is fitted on at most this many labelled documents, chosen by a hash of doc_id.
TRAINING_ROWS = 8_000
ACCEPT = 0.7
#: Documents whose features are held at a time.
STEP_ROWS = 256

_CLASSES = np.zeros(256, np.int64)
_CLASSES[65:91] = 1
_CLASSES[48:58] = 2
_CLASSES[[ord(c) for c in ".,;:'\"-()?"]] = 3
_CLASSES[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_CLASSES[128:] = 5
_CLASSES[10] = 6


@dataclass
class Features:
    """Features of several documents in a row: slots and values, with each document's first position."""

    slots: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def _structure(text: str, words: int, distinct: int, most: int, metadata: int) -> np.ndarray:
    """The text's range (0 to STEPS - 1) in each of STATISTICS."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=7)[1:7] / max(1, len(data))
    # Shares are told apart most finely near zero.
    fine = np.minimum(STEPS - 1, np.sqrt(shares) * STEPS).astype(np.int64)
    per_word = min(STEPS - 1, len(data) // max(1, words))
    same = int(min(STEPS - 1, distinct * STEPS / max(1, words)))
    common = int(min(STEPS - 1, most * STEPS / max(1, words)))
    return np.concatenate((fine, [per_word, same, common, min(STEPS - 1, words.bit_length()), metadata]))


def features(texts: Sequence[str | None], metadata: Sequence[int | None], hashes: WordHashes) -> Features:
    """Hashed words weighted by the root of their frequency, and one slot per structure statistic.

    metadata holds a number known about each document, here its recorded
    length; its order of magnitude is the feature, null being one of its own.
    """
    slots, values, starts, at = [], [], [], 0
    offsets = WORD_SLOTS + np.arange(len(STATISTICS)) * STEPS
    for text, known in zip(texts, metadata, strict=True):
        words = (text or "").lower().split()
        codes = np.fromiter(hashes.of(words), np.int64, len(words)) & (WORD_SLOTS - 1)
        own, counts = np.unique(codes, return_counts=True)
        size = 0 if known is None else min(STEPS - 1, 1 + max(0, int(known)).bit_length() // 2)
        shape = _structure(text or "", len(words), len(own), int(counts.max(initial=0)), size)
        slots += [own, offsets + shape]
        values += [np.sqrt(counts / max(1, len(words))), np.full(len(shape), len(shape) ** -0.5)]
        starts.append(at)
        at += len(own) + len(shape)
    return Features(np.concatenate(slots), np.concatenate(values).astype(np.float32), np.array(starts))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def _parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weighted = self.factors[x.slots] * x.values[:, None]
        sums = np.add.reduceat(weighted, x.starts)
        squares = np.add.reduceat(np.square(weighted), x.starts)
        line = np.add.reduceat(self.linear[x.slots] * x.values, x.starts)
        return self.bias + line + 0.5 * (np.square(sums) - squares).sum(1), sums, weighted

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self._parts(x)[0].astype(np.float64), -30, 30)))

    def step(self, x: Features, labels: np.ndarray, memory: tuple[np.ndarray, np.ndarray], rate: float) -> None:
        """One gradient step; each weight's rate falls with its own past gradients."""
        raw, sums, weighted = self._parts(x)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        lengths = np.diff(np.append(x.starts, len(x.slots)))
        each = np.repeat(error, lengths) * x.values
        self.bias -= rate * float(error.sum())
        slots, inverse = np.unique(x.slots, return_inverse=True)
        line = np.bincount(inverse, each, len(slots))
        pairs = each[:, None] * (np.repeat(sums, lengths, 0) - weighted)
        order = np.argsort(inverse, kind="stable")
        firsts = np.searchsorted(inverse[order], np.arange(len(slots)))
        pairs = np.add.reduceat(pairs[order], firsts)
        for weights, gradient, past in ((self.linear, line, memory[0]), (self.factors, pairs, memory[1])):
            past[slots] += np.square(gradient)
            weights[slots] -= rate * gradient / (np.sqrt(past[slots]) + 1e-8)


def _batches(rows: Sequence[tuple[np.ndarray, np.ndarray]], order: np.ndarray, size: int) -> Iterator[tuple[Features, np.ndarray]]:
    for at in range(0, len(order), size):
        part = order[at : at + size]
        lengths = [len(rows[i][0]) for i in part]
        yield Features(
            np.concatenate([rows[i][0] for i in part]),
            np.concatenate([rows[i][1] for i in part]),
            np.cumsum([0, *lengths[:-1]]),
        ), part


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 8, rate: float = 0.1) -> FactorisationMachine:
    """Fit on (slots, values) per document. Without both labels, the score is their smoothed share for every text."""
    rng = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32)
    )
    if len(np.unique(labels)) < 2:
        return model
    model.factors += rng.normal(0, 0.05, model.factors.shape).astype(np.float32)
    memory = np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32)
    for _ in range(passes):
        for x, part in _batches(rows, rng.permutation(len(rows)), 64):
            model.step(x, labels[part], memory, rate)
    return model


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by checksum of its id, is kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the classifier on labelled documents outside the held-out part, at most `most` of them.

    labels has doc_id and quality (0 or 1); rows with null in either are left out.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(most)
    )
    hashes = WordHashes()

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        x = features(batch.column(1).to_pylist(), batch.column(2).to_pylist(), hashes)
        ends = np.append(x.starts[1:], len(x.slots))
        spans = list(zip(x.starts, ends, strict=True))
        return {
            "doc_id": batch.column(0), "label": batch.column(3),
            "slots": [x.slots[a:b].astype(np.int32).tobytes() for a, b in spans],
            "weights": [x.values[a:b].tobytes() for a, b in spans],
        }

    # At most `most` short rows, so the labels may go to every executor.
    sample = docs.select("doc_id", "text", _metadata(docs)).join(F.broadcast(chosen), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_batches(
        sample.select("doc_id", "text", "_metadata", F.col("_label").cast("int")),
        work,
        f"doc_id {kind}, label int, slots binary, weights binary",
    ).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    rows = [
        (np.frombuffer(a.as_py(), np.int32), np.frombuffer(b.as_py(), np.float32))
        for a, b in zip(found["slots"], found["weights"], strict=True)
    ]
    return fit(rows, found["label"].to_numpy())


def _metadata(docs: DataFrame) -> Column:
    known = F.col("n_chars").cast("bigint") if "n_chars" in docs.columns else F.lit(None).cast("bigint")
    return known.alias("_metadata")


def scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """docs with a column quality_score, from 0 to 1; higher means that label 1 is likelier.

    Only the texts and their metadata go to Python, a few documents at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts, metadata in batches:
            parts = [np.zeros(0)]
            for at in range(0, len(texts), STEP_ROWS):
                some = texts.slice(at, STEP_ROWS).to_pylist(), metadata.slice(at, STEP_ROWS).to_pylist()
                parts.append(shared.value.score(features(*some, hashes)))
            yield pa.array(np.concatenate(parts))
        pa.default_memory_pool().release_unused()

    scored = F.arrow_udf(score, "double")
    return docs.withColumn("quality_score", scored(F.col("text"), _metadata(docs)))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of ACCEPT).

    Null and empty texts are scored by what an empty text looks like; repeated
    rows are scored each; without labels every score is one half; an empty
    table gives an empty result.
    """
    text = docs.select("doc_id", "text", _metadata(docs).alias("n_chars"))
    return scores(text, train(docs, labels)).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns.

    Null and empty texts are judged by what an empty text looks like, repeated
    rows each on their own.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    judged = docs.select(F.struct(*columns).alias("_row"), "doc_id", "text", _metadata(docs).alias("n_chars"))
    return scores(judged, train(docs, labels)).where(F.col("quality_score") >= ACCEPT).select("_row.*")
