"""Score documents by the cross-entropy difference of two matched language models.

Two bigram models, one of a target corpus and one of the background, share one
vocabulary and one way of smoothing. A document's score is the mean over its
words of how much better the target model predicts them: positive for texts
that read like the target, negative for the rest.

The vocabulary holds every word of both corpora, so no machine can be expected
to hold a model. The texts are dealt to blocks instead:

1. each block counts its own words and word pairs, and asks for their totals;
2. the counts are dealt by key to parts, which add them up and answer each block;
3. each block scores its texts with the totals of just the pairs that it has.

A block names a pair once, however often it occurs, so common pairs do not pile up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight, in words, of the word frequencies when a bigram is rare.
SMOOTHING = 50.0
#: Bytes of text in a block, and the least number of blocks; there are as many parts as blocks.
BLOCK_BYTES, LEAST_BLOCKS = 16_000_000, 64

_TURN = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


class BlockCounts:
    """Counts of a block's texts under 64-bit keys.

    There are three kinds of keys: word pairs, words that another one follows,
    and words as such. Only the last kind is odd.

    A block is large, so only what all three kinds derive from is held.
    """

    def __init__(self, texts: Iterable[pa.StringScalar]) -> None:
        ids: defaultdict[str, int] = defaultdict()
        ids.default_factory = ids.__len__
        start = np.array([ids[""]], np.int32)  # no word is empty, so this one stands for the start of a text
        line, lengths = [start], []
        for text in texts:
            words = _words(text.as_py())
            line += [np.fromiter(map(ids.__getitem__, words), np.int32, len(words)), start]
            lengths.append(len(words))
        self.line = np.concatenate(line)
        self.lengths = np.array(lengths, np.int64)
        self.hashes = np.empty(len(ids), np.uint64)
        for i, word in enumerate(ids):
            self.hashes[i] = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        del ids, line

        codes = self._codes()
        codes.sort()
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        #: The distinct pairs in order, each as one number, and how often each occurs.
        self.pairs, self.times = codes[first], np.diff(first, append=len(codes))

    def _codes(self) -> np.ndarray:
        """The pair that each word of the texts ends."""
        inside = self.line[1:] != 0
        codes = self.line[:-1][inside].astype(np.int64)
        codes *= len(self.hashes)
        codes += self.line[1:][inside]
        return codes

    def pair_at(self) -> np.ndarray:
        """For each word of the texts, the place in `pairs` of the pair that it ends."""
        return np.searchsorted(self.pairs, self._codes()).astype(np.int32)

    def words_of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the first and of the second word of each pair."""
        before = (self.pairs // len(self.hashes)).astype(np.int32)
        return before, (self.pairs % len(self.hashes)).astype(np.int32)

    def keys(self) -> np.ndarray:
        """The keys of the pairs, of the words followed and of the words."""
        before, word = self.words_of_pairs()
        turned = self.hashes * _TURN
        pairs = turned[before]
        pairs += self.hashes[word]
        return np.concatenate((pairs & ~_ONE, turned & ~_ONE, self.hashes[1:] | _ONE))

    def counts(self) -> np.ndarray:
        """What was counted under each of the keys."""
        followed, words = (np.bincount(x, self.times, len(self.hashes)) for x in self.words_of_pairs())
        return np.concatenate((self.times, followed.astype(np.int64), words[1:].astype(np.int64)))


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers by bytes of equal weight: most are small, so all but the first eighth compresses to nothing."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _block(blocks: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("block")


def _part_starts(parts: int) -> np.ndarray:
    """The least key of each part: the upper halves of the keys are dealt evenly."""
    return np.array([-(-(part << 32) // parts) << 32 for part in range(parts)], np.uint64)


def _asked(texts: DataFrame, parts: int, target: bool) -> DataFrame:
    """part, block, target, keys, counts: what each block has counted, one row for every part."""

    def work(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BlockCounts(text for batch in batches for text in batch["text"])
        keys, counts = own.keys(), own.counts()
        del own
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        del order
        bounds = np.searchsorted(keys, _part_starts(parts))
        for part, (start, stop) in enumerate(zip(bounds, [*bounds[1:], len(keys)], strict=True)):
            yield pa.RecordBatch.from_pydict({
                "part": [part],
                "block": [key[0].as_py()],
                "target": [target],
                "keys": pa.array([keys[start:stop].tobytes()], pa.binary()),
                "counts": pa.array([_packed(counts[start:stop])], pa.binary()),
            })

    return texts.groupBy("block").applyInArrow(work, "part bigint, block bigint, target boolean, keys binary, counts binary")


def _answer(table: pa.Table) -> pa.Table:
    """The totals of a part's keys in either corpus, for each block of the background in the order it asked.

    Each answer also has the part's number of distinct words and their totals.
    """
    asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    keys = np.concatenate(asked)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    target = table["target"].to_numpy()
    totals = np.zeros((2, len(keys)), np.int64)
    for of_target, own, counts in zip(target, asked, table["counts"], strict=True):
        np.add.at(totals[0 if of_target else 1], np.searchsorted(keys, own), _unpacked(counts.as_buffer()))
    words = (keys & _ONE).astype(bool)
    rows = np.flatnonzero(~target)
    places = (np.searchsorted(keys, asked[i]) for i in rows)
    near, far = zip(*((_packed(totals[0][at]), _packed(totals[1][at])) for at in places), strict=True) if len(rows) else ((), ())
    sizes = {"vocabulary": words.sum(), "target_words": totals[0][words].sum(), "background_words": totals[1][words].sum()}
    return pa.table({
        "block": table["block"].to_numpy()[rows],
        "part": table["part"].to_numpy()[rows],
        "target": pa.array(near, pa.binary()),
        "background": pa.array(far, pa.binary()),
        **{name: np.full(len(rows), n, np.int64) for name, n in sizes.items()},
    })


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    own = BlockCounts(texts["text"])
    pair_at, (before, word) = own.pair_at(), own.words_of_pairs()
    order, ends, lengths = np.argsort(own.keys()), [len(own.pairs), len(own.pairs) + len(own.hashes)], own.lengths
    del own
    answers = answers.sort_by("part")
    vocabulary = sum(answers["vocabulary"].to_pylist())
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    losses = []
    for side in ("target", "background"):
        totals = np.empty(len(order))
        totals[order] = np.concatenate([_unpacked(x.as_buffer()) for x in answers[side]])
        pairs, followed, words = np.split(totals, ends)
        shares = (words + 1) / (sum(answers[f"{side}_words"].to_pylist()) + vocabulary)
        loss = np.log(followed + SMOOTHING)[before] - np.log(pairs + SMOOTHING * shares[word - 1])
        losses.append(np.bincount(rows, loss[pair_at], len(lengths)) / np.maximum(1, lengths))
    none = lengths == 0
    return pa.table({
        "doc_id": texts["doc_id"],
        "n_words": lengths,
        "target_loss": pa.array(losses[0], mask=none),
        "background_loss": pa.array(losses[1], mask=none),
        "score": pa.array(losses[1] - losses[0], mask=none),
    })


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, target_loss, background_loss, score (background less target).

    docs is the background corpus as well. Losses are in nats per word. Texts
    without words have null losses and score; repeated rows are scored each; an
    empty table gives an empty result. Words and pairs are told apart by 63-bit
    hashes.
    """
    size = docs.select("text").unionByName(target.select("text")).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    texts = docs.select("doc_id", "text", _block(blocks, "doc_id", "text"))
    asked = _asked(texts, blocks, False).unionByName(_asked(target.select("text", _block(blocks, "text")), blocks, True))
    answers = asked.groupBy("part").applyInArrow(
        _answer,
        "block bigint, part bigint, target binary, background binary, "
        "vocabulary bigint, target_words bigint, background_words bigint",
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double, score double"
    )
