"""Exact Jaccard join of texts on word n-grams, in the metric space of their shingle sets.

One less the Jaccard similarity is a metric, so distances to a pivot bound the
distance between two texts. Pivots drawn at random are useless here, since
almost any two texts are at distance 1. A pivot is therefore chosen for every
shingle that texts share among their rarest ones: two texts near enough to
link must share one of those, so they meet in some pivot's region, and a text
that shares none is done. Copies of a set are one point throughout.

Within a region, all texts near the pivot are linked through it. What is left
to compare follows from the triangle inequality: texts outside the pivot's ball
are joined among themselves with the next pivot, and those in a window around
the ball are also compared with the ball's boundary. Large regions take these
steps as Spark joins until they fit a task; what does not shrink is dealt into
blocks of which every pair is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored, text_slices
from cohortlens.llm.components import components

WORDS = 5
#: Texts link from this similarity, in hundredths.
SIMILAR = 75
#: Shingles, in hundredths of a text, that are compared beyond the least number needed: they tell
#: texts that share a passage from texts that may link.
SURPLUS = 15
#: Slots of the shingle frequency sketch, cut into chunks that are summed apart.
SLOTS, CHUNK = 1 << 20, 1 << 14
#: Shingles in one region that a task joins in memory.
REGION_SHINGLES = 4_000_000
#: Rows of ids that may be broadcast.
BROADCAST_ROWS = 4_000_000
#: Pivot steps on large regions before they are dealt into blocks.
PIVOT_STEPS = 3

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class _WordCodes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 150_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_codes = _WordCodes()


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of the text's distinct word 5-grams; of all words as one, if there are fewer.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    line = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    count = max(0, len(line) - WORDS + 1)
    if not len(line):
        return line
    if count:
        sums = sum(line[k : k + count] * _FACTORS[k] for k in range(WORDS))
    else:
        sums = (line * _FACTORS[: len(line)]).sum(keepdims=True) + np.uint64(len(line))
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    sums ^= sums >> np.uint64(29)
    return np.unique(sums)


def _set_id(own: np.ndarray) -> int | None:
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) if len(own) else None


def _profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id per document, and per task the shingle frequencies as rows with a chunk number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, seen, kind = np.zeros(SLOTS, np.int64), set(), None
        for batch in batches:
            sizes, ids = [], []
            kind = batch.column(0).type
            for text in batch.column(1):
                own = shingles(text.as_py())
                sizes.append(len(own))
                ids.append(name := _set_id(own))
                if name is not None and name not in seen:
                    seen.add(name)
                    np.add.at(sketch, own & np.uint64(SLOTS - 1), 1)
            none = [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(none, pa.int32()), pa.array(none, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "chunk", "counts"],
            )
        if kind is not None:
            parts = [sketch[at : at + CHUNK].tobytes() for at in range(0, SLOTS, CHUNK)]
            none = [None] * len(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(none, kind), pa.array(none, pa.int64()), pa.array(none, pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "chunk", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, set_id bigint, chunk int, counts binary"
    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "shingle-profiles")


def _add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the frequency rows of each chunk that a task sees."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.frombuffer(counts, np.int64)
            sums[chunk] = sums[chunk] + part if chunk in sums else part
    if sums:
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(sums, pa.int32()), "counts": [s.tobytes() for s in sums.values()]})


def _rarity(profiles: DataFrame) -> np.ndarray:
    """The order of magnitude of every sketch slot's frequency: one byte a slot, whatever the corpus."""
    schema = "chunk int, counts binary"
    rows = profiles.where("chunk is not null").select("chunk", "counts").mapInArrow(_add_chunks, schema)
    total = rows.repartition("chunk").mapInArrow(_add_chunks, schema)
    ranks = np.zeros(SLOTS, np.uint8)
    for chunk, counts in total.collect():
        ranks[chunk * CHUNK : (chunk + 1) * CHUNK] = np.log2(np.frombuffer(counts, np.int64) + 1.0)
    return ranks


def _rare_part(own: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The rarest shingles, so many that a text shares at least _needed of them with any text it links with.

    Of two texts that link, each misses at most a quarter of its shingles in
    the other. In a common order, one more than that makes one shared shingle
    certain, and every further one makes one more certain.
    """
    order = np.argsort(ranks[own & np.uint64(SLOTS - 1)], kind="stable")
    return own[order[: len(own) - -(-SIMILAR * len(own) // 100) + 1 + SURPLUS * len(own) // 100]]


def _needed(size: Column) -> Column:
    """Rare shingles that a linked text shares for certain; the smallest partner has three quarters of its size."""
    return 1 + F.floor(F.ceil(size * SIMILAR / 100) * SURPLUS / 100)


def _regions(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """region, set_id, n: for each rare shingle that several sets share, all of them in the region of the smallest.

    n is the number of the set's rare shingles that put it there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            parts, names = [], []
            for text in batch.column(0):
                own = shingles(text.as_py())
                name = _set_id(own)
                if name is not None and name not in seen:
                    seen.add(name)
                    parts.append(_rare_part(own, shared.value))
                    names.append(name)
            if parts:
                yield pa.RecordBatch.from_pydict(
                    {"shingle": np.concatenate(parts).view(np.int64), "set_id": np.repeat(names, [len(p) for p in parts])}
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shingle, then set: the first set of a shingle is its pivot, and counts once others follow."""
        last, pivot, alone = None, 0, False
        for batch in batches:
            keys, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first = np.concatenate(([last is None or keys[0] != last], keys[1:] != keys[:-1]))
            pivots = np.concatenate(([pivot], sets[first]))[np.cumsum(first)]
            apart = sets != pivots
            # The first other set of a shingle brings its pivot in; copies of a set may stand in several rows.
            others, group = np.cumsum(apart), np.cumsum(first)
            before = np.concatenate(([0 if alone else -1], others[first]))
            second = apart & (others - before[group] == 1)
            alone = bool(others[-1] == before[group[-1]])
            last, pivot = keys[-1], pivots[-1]
            pairs = np.concatenate((np.stack((pivots[apart], sets[apart]), 1), np.stack((pivots[second], pivots[second]), 1)))
            pairs, counts = np.unique(pairs, axis=0, return_counts=True)
            yield pa.RecordBatch.from_pydict({"region": pairs[:, 0], "set_id": pairs[:, 1], "n": counts})

    rows = docs.select("text").mapInArrow(rare, "shingle bigint, set_id bigint")
    met = rows.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    return met.mapInArrow(gather, "region bigint, set_id bigint, n bigint").groupBy("region", "set_id").agg(F.sum("n").alias("n"))


def _needed_regions(near: DataFrame, profiles: DataFrame) -> DataFrame:
    """region, set_id without the sets that share too little to link, and the regions that lie wholly within another.

    A pivot that is itself a member of other regions has the smallest of them
    as parent; if all its members are there too, they are compared there.
    """
    sizes = profiles.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("_size"))
    enough = near.groupBy("set_id").agg(F.sum("n").alias("_n")).join(sizes, "set_id").where(F.col("_n") >= _needed(F.col("_size")))
    linked = stored(near.join(enough.select("set_id"), "set_id", "left_semi").select("region", "set_id"), "region-members")
    several = linked.groupBy("region").count().where("count > 1").select("region")
    members = stored(linked.join(several, "region", "left_semi"), "region-members")
    parents = members.where("region <> set_id").groupBy("set_id").agg(F.min("region").alias("parent"))
    there = members.select(F.col("region").alias("parent"), "set_id", F.lit(1).alias("_there"))
    outside = (
        members.join(parents.withColumnRenamed("set_id", "region"), "region", "left")
        .join(there, ["parent", "set_id"], "left")
        .where("_there is null")
        .select("region")
        .distinct()
    )
    return stored(members.join(outside, "region", "left_semi"), "region-members")


def _few(ids: DataFrame) -> DataFrame:
    """ids, marked for broadcast if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _sets(docs: DataFrame, profiles: DataFrame, members: DataFrame) -> DataFrame:
    """set_id, shingles of the sets in any region, each taken from one document."""
    wanted = members.select("set_id").distinct()
    chosen = stored(
        profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set_id").select("doc_id"),
        "region-documents",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own = [shingles(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict(
                {"set_id": pa.array(map(_set_id, own), pa.int64()), "shingles": pa.array([s.tobytes() for s in own], pa.binary())}
            )

    texts = docs.join(_few(chosen), "doc_id", "left_semi").select("text")
    found = texts.mapInArrow(run, "set_id bigint, shingles binary")
    return stored(found.where("set_id is not null"), "region-sets")


class _Region:
    """Sets of one region, renumbered so that one set is compared with many in a single pass."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), np.int32)

    def compare(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and the union of one set with each of the others."""
        own = self.flat[self.starts[one] : self.starts[one] + self.sizes[one]]
        self.mark[own] = 1
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + sizes, sizes)
        common = np.add.reduceat(self.mark[self.flat[places]], ends - sizes)
        self.mark[own] = 0
        return common, sizes + self.sizes[one] - common


def join_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect, found with pivots and windows."""
    region, links = _Region(sets), []
    group = np.arange(len(sets))
    radius = 1 - SIMILAR / 100

    def link(one: int, near: np.ndarray) -> None:
        for other in near:
            if group[one] != group[other]:
                links.append((one, int(other)))
                group[group == group[other]] = group[one]

    rest = np.arange(len(sets))
    while len(rest) > 1:
        pivot, others = int(rest[0]), rest[1:]
        common, union = region.compare(pivot, others)
        away = 1 - common / union
        ball = 100 * common >= SIMILAR * union
        link(pivot, others[ball])
        # The ball is one group now; only its boundary can reach a text just outside it.
        for window in np.flatnonzero(~ball & (away <= 2 * radius + 1e-9)):
            boundary = others[ball & (away >= away[window] - radius - 1e-9)]
            if len(boundary) and group[others[window]] != group[pivot]:
                common, union = region.compare(int(others[window]), boundary)
                link(int(others[window]), boundary[100 * common >= SIMILAR * union])
        rest = others[~ball]
    return links


def _join_region(rows: pa.Table) -> pa.Table:
    ids = rows["set_id"].to_pylist()
    links = join_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()])
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common shingles of each row's set with its region's pivot."""
    for batch in text_slices(batches, 2):
        common, union = [], []
        for own, pivot in zip(batch.column("shingles"), batch.column("pivot"), strict=True):
            a, b = (np.frombuffer(side.as_py(), np.uint64) for side in (own, pivot))
            common.append(len(np.intersect1d(a, b, assume_unique=True)))
            union.append(len(a) + len(b) - common[-1])
        yield pa.RecordBatch.from_pydict(
            {"region": batch.column("region"), "set_id": batch.column("set_id"), "common": pa.array(common, pa.int64()), "together": pa.array(union, pa.int64())}
        )


def _by_size(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regions whose shingles fit a task, and the others with their weight."""
    sized = members.join(sets.select("set_id", (F.length("shingles") / 8).alias("_n")), "set_id")
    weights = sized.groupBy("region").agg(F.sum("_n").alias("weight"))
    weighed = members.join(weights, "region")
    fits = F.col("weight") <= REGION_SHINGLES
    return weighed.where(fits).select("region", "set_id"), weighed.where(~fits)


def _pivot_step(large: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links to the pivots of large regions, and the members that other pivots still have to compare."""
    pivots = large.groupBy("region").agg(F.min("set_id").alias("set_id"))
    with_pivot = pivots.join(sets, "set_id").select("region", F.col("set_id").alias("_pivot"), F.col("shingles").alias("pivot"))
    met = large.join(sets, "set_id").join(with_pivot, "region").where("set_id <> _pivot")
    away = stored(
        met.select("region", "set_id", "shingles", "pivot")
        .mapInArrow(_distances, "region bigint, set_id bigint, common bigint, together bigint")
        .join(pivots.withColumnRenamed("set_id", "_pivot"), "region"),
        "pivot-distances",
    )
    ball = F.col("common") * 100 >= F.col("together") * SIMILAR
    distance: Column = 1 - F.col("common") / F.col("together")
    nearest_outside = away.where(~ball).groupBy("region").agg(F.min(distance).alias("_least"))
    reach = F.col("_least") - (1 - SIMILAR / 100) - 1e-9
    rest = away.join(nearest_outside, "region").where(~ball | (distance >= reach)).select("region", "set_id")
    return away.where(ball).select(F.col("_pivot").alias("a"), F.col("set_id").alias("b")), rest


def _blocks(large: DataFrame) -> DataFrame:
    """Deal large regions into blocks and make a region of every pair of blocks."""
    count = F.ceil(F.col("weight") * 2 / REGION_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("set_id"), count).cast("int")
    others = F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.xxhash64("region", F.least(own, b), F.greatest(own, b)))
    return large.select(F.explode(others).alias("region"), "set_id")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b: links that connect all sets which similar pairs connect."""
    fits, large = _by_size(members, sets)
    parts, ready = [], [fits]
    for _ in range(PIVOT_STEPS):
        large = stored(large, "large-regions")
        if large.isEmpty():
            break
        found, rest = _pivot_step(large.select("region", "set_id"), sets)
        parts.append(found)
        fits, large = _by_size(stored(rest, "region-rest"), sets)
        ready.append(fits)
    else:
        ready.append(_blocks(large))
    for part in ready:
        parts.append(part.join(sets, "set_id").groupBy("region").applyInArrow(_join_region, "a bigint, b bigint"))
    links = parts[0]
    for part in parts[1:]:
        links = links.unionByName(part)
    return links


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of word 5-grams have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that a
    document reaches by links. Texts without words, and null ones, have no
    shingles and are linked with nothing. Rows that repeat a doc_id share its
    component; an empty table gives an empty result.
    """
    profiles = _profiles(docs)
    rows = profiles.where("chunk is null")
    members = _needed_regions(stored(_regions(docs, _rarity(profiles)), "region-pairs"), rows)
    roots = components(_links(members, _sets(docs, rows, members)))
    named = rows.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("_group")
    )
    least = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return named.join(least, "_group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group of linked ones that with the smallest doc_id stays.

    Null texts and texts without words are linked with nothing, so they stay;
    so do rows that repeat the doc_id that stays.
    """
    dropped = stored(similar_groups(docs).where("doc_id <> component_id").select("doc_id"), "similar-dropped")
    return docs.join(_few(dropped), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
