"""Remove passages that occur earlier in the corpus, by matching windows of text under hashed anchors.

A byte goes when it lies in a 100-byte string that also starts earlier: in a
document with a smaller id, or further up in the same one. A suffix array would
find these strings too, but it takes several bytes of disk for every byte of
text. No suffixes are sorted here: in every 100-byte window the 32-byte string
with the smallest hash is its anchor. Equal windows have equal anchors at the
same place, so a window can only repeat where its anchor does. Spark orders the
anchors by their hash and that of their surroundings, on disk where memory is
short, and neighbours in that order are compared:

1. an anchor whose surroundings (all windows it stands for) occur earlier marks
   all of them at once;
2. where the same anchor stands in different surroundings, at the ends of a
   repeated passage, the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

PASSAGE = 100
GRAM = 32
#: Bytes of text that are hashed at a time; longer texts are read in pieces.
PIECE = 2_000_000
#: Anchors or ranges whose table may be broadcast to the texts (about 30 bytes each).
BROADCAST_ROWS = 2_000_000

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(codes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any substrings of a byte array, from running sums."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(RollingHash._up) < n:
            one = np.ones(1, np.uint64)
            RollingHash._up = np.concatenate((one, np.cumprod(np.full(n, _STEP, np.uint64))))
            RollingHash._down = np.concatenate((one, np.cumprod(np.full(n, _STEP_BACK, np.uint64))))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * RollingHash._up[: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * RollingHash._down[starts])

    def all(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length."""
        n = max(0, len(self.sums) - length)
        return _mixed((self.sums[length:] - self.sums[:n]) * RollingHash._down[:n])


def _whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the 100-byte windows that lie within one of the joined texts."""
    change = np.zeros(size + 1, np.int64)
    long = np.diff(bounds) >= PASSAGE
    change[bounds[:-1][long]] += 1
    change[bounds[1:][long] - PASSAGE + 1] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]))


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run of windows with one anchor: first and last window start, hash of the anchor, hash of the surroundings."""
    starts = _whole_windows(bounds, len(data))
    if not len(starts):
        return starts, starts, starts.astype(np.uint64), starts.astype(np.uint64)
    hashes = RollingHash(data)
    grams = hashes.all(GRAM)
    # The place in the low half makes the smallest value the leftmost of equals, and names it.
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    span, width = PASSAGE - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least[starts] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:], [len(starts)])) - 1
    low, high, at = starts[first], starts[last], anchors[first]
    around = hashes.of(low, high + PASSAGE) ^ _mixed((at - low).astype(np.uint64))
    return low, high, grams[at], around


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' bytes in portions: joined data, bounds of the pieces, their rows and their places in the texts."""
    parts: list[bytes] = []
    rows: list[int] = []
    places: list[int] = []
    total = 0

    def portion() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        bounds = np.cumsum([0, *map(len, parts)])
        return np.frombuffer(b"".join(parts), np.uint8), bounds, np.array(rows), np.array(places)

    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8", "replace")
        # Pieces overlap so that every window lies in exactly one.
        for at in range(0, max(1, len(data) - PASSAGE + 1), PIECE):
            parts.append(data[at : at + PIECE + PASSAGE - 1])
            rows.append(row)
            places.append(at)
            total += len(parts[-1])
            if total >= PIECE:
                yield portion()
                parts, rows, places, total = [], [], [], 0
    if parts:
        yield portion()


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """anchor, around, doc_id, start, windows, known: known runs are repeats of an earlier run of the same portion.

    Known runs need no comparison; a random anchor spreads them evenly.
    """
    rng = np.random.default_rng(5)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for data, bounds, rows, places in _pieces(batch.column(1)):
            low, high, anchor, around = anchor_runs(data, bounds)
            if not len(low):
                continue
            piece = np.searchsorted(bounds, low, "right") - 1
            docs, starts = ids[rows[piece]], low - bounds[piece] + places[piece]
            order = np.lexsort((starts, docs, around))
            same = np.concatenate(([False], around[order][1:] == around[order][:-1]))
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            known = np.zeros(len(order), bool)
            known[order] = same & ((docs[order] != docs[order][first]) | (starts[order] != starts[order][first]))
            anchor = np.where(known, rng.integers(0, 1 << 63, len(anchor), np.uint64), anchor)
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor.view(np.int64), "around": np.where(known, 0, around.view(np.int64)), "doc_id": docs,
                "start": starts, "windows": np.where(known, -1, 1) * (high - low + 1),
            })


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by anchor, surroundings, document and place.

    Of equal surroundings all but the first are repeats (anchor null). First
    ones whose anchor also stands in other surroundings are passed on to have
    their windows compared (anchor given). One row waits from batch to batch.
    """
    last: tuple[int, ...] | None = None  # anchor, surroundings, doc_id and start of the last first one
    waiting: tuple[int, ...] | None = None
    for batch in batches:
        anchor, around, docs, starts, windows = (c.to_numpy() for c in batch.columns)
        known = windows < 0
        done = np.stack((docs[known], starts[known], -windows[known]))
        anchor, around, docs, starts, windows = (x[~known] for x in (anchor, around, docs, starts, windows))
        check = np.zeros((4, 0), np.int64)
        if len(anchor):
            before = last or (~anchor[0], 0, 0, 0)
            new_anchor = anchor != np.concatenate(([before[0]], anchor[:-1]))
            new = new_anchor | (around != np.concatenate(([before[1]], around[:-1])))
            firsts = np.flatnonzero(new)
            heads = np.concatenate(([[before[2], before[3]]], np.stack((docs[firsts], starts[firsts]), 1)))[np.cumsum(new)]
            again = ~new & ((docs != heads[:, 0]) | (starts != heads[:, 1]))
            done = np.concatenate((done, np.stack((docs[again], starts[again], windows[again]))), 1)
            if len(firsts):
                opens = new_anchor[firsts]
                several = ~opens
                several[:-1] |= ~opens[1:]
                rows = np.stack((anchor[firsts], docs[firsts], starts[firsts], windows[firsts]))
                check = rows[:, several]
                if waiting and not opens[0]:
                    check = np.concatenate((check, np.array(waiting)[:, None]), 1)
                waiting = None if several[-1] else tuple(rows[:, -1])
                last = anchor[firsts[-1]], around[firsts[-1]], docs[firsts[-1]], starts[firsts[-1]]
        blank = np.concatenate((np.ones(done.shape[1], bool), np.zeros(check.shape[1], bool)))
        yield pa.RecordBatch.from_pydict({
            "anchor": pa.array(np.concatenate((np.zeros(done.shape[1], np.int64), check[0])), mask=blank),
            "doc_id": np.concatenate((done[0], check[1])),
            "start": np.concatenate((done[1], check[2])),
            "windows": np.concatenate((done[2], check[3])),
        })


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that is to be compared window by window."""
    for batch in batches:
        found = []
        for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = text.as_py().encode("utf-8", "replace")
            found += [(r["anchor"], doc_id, r["start"], data[r["start"] : r["start"] + r["windows"] + PASSAGE - 1]) for r in runs]
        columns = zip(*found, strict=True) if found else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], ["anchor", "doc_id", "start", "bytes"]
        )


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by anchor, document and place: a window that occurred before under its anchor is a repeat."""
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        anchor, docs, starts = (batch.column(i).to_numpy() for i in range(3))
        parts = batch.column(3).to_pylist()
        bounds = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        windows = _whole_windows(bounds, len(data))
        codes = RollingHash(data).all(PASSAGE)[windows]
        row = np.searchsorted(bounds, windows, "right") - 1
        _, first = np.unique(codes, return_index=True)
        again = np.ones(len(codes), bool)
        again[first] = False
        if last == anchor[0]:
            again |= np.isin(codes, seen)
        own = codes[anchor[row] == anchor[-1]]
        seen = np.unique(np.concatenate((seen, own))) if last == anchor[-1] else np.unique(own)
        last = anchor[-1]
        at, row = windows[again], row[again]
        if len(at):
            new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])))
            begin = np.flatnonzero(new)
            count = np.diff(np.concatenate((begin, [len(at)])))
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs[row[begin]], "start": starts[row[begin]] + at[begin] - bounds[row[begin]], "windows": count,
            })


def _merge(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Disjoint ranges that cover the same places, as rows of start and end."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return np.stack((starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(starts) - 1]))]), 1)


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = []
        for runs in batch.column(1):
            own = runs.values
            starts = own.field("start").to_numpy()
            merged.append(_merge(starts, starts + own.field("windows").to_numpy() + PASSAGE - 1).astype(np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, pa.binary())], ["doc_id", "ranges"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, ranges: the removed byte ranges of each document that has any, as packed pairs of start and end."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    anchors = texts.mapInArrow(_find_anchors, "anchor bigint, around bigint, doc_id bigint, start bigint, windows bigint")
    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "start")
    found = stored(
        ordered.mapInArrow(_compare_neighbours, "anchor bigint, doc_id bigint, start bigint, windows bigint"), "anchor-runs"
    )
    unclear = found.where("anchor is not null")
    by_doc = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    by_doc = F.broadcast(by_doc) if unclear.count() <= BROADCAST_ROWS else by_doc
    around = texts.join(by_doc, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        _cut_out, "anchor bigint, doc_id bigint, start bigint, bytes binary"
    )
    windows = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        _compare_windows, "doc_id bigint, start bigint, windows bigint"
    )
    ranges = found.where("anchor is null").select("doc_id", "start", "windows").unionByName(windows)
    return (
        ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        .mapInArrow(_merge_ranges, "doc_id bigint, ranges binary")
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            pairs = np.frombuffer(ranges.as_py() or b"", np.int64).reshape(-1, 2).tolist()
            kept, at = [], 0
            for start, end in pairs:
                kept.append(data[at:start])
                at = end
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), len(pairs), rest))
        sizes, removed, spans, rest = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(rest, pa.binary()),
        })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining bytes).

    Cuts may fall inside a character, so kept is binary. Null and empty texts
    stay empty. Rows that repeat a doc_id count as one document, and rows
    without one are left as they are. An empty table gives an empty result.
    """
    ranges = stored(repeated_ranges(docs), "repeated-ranges")
    ranges = F.broadcast(ranges) if ranges.count() <= BROADCAST_ROWS else ranges
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _without, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
