"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only where they must be: a document longer than a sequence
fills whole ones and leaves a rest. The pieces are dealt into random groups, and
each group is packed on its own by first-fit decreasing: longest pieces first,
each into the first sequence with room for it. A tournament tree over the
sequences finds that one in logarithmic time, since each node knows the most
room below it. Sequences that still have more room than a few tokens are taken
apart again: their pieces are laid end to end and cut into full sequences and
then into ones of a power of two, which need no padding.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from cohortlens.llm.bpe import Codec, letter_bytes, read_tokenizer
from cohortlens.llm.common import text_slices

LENGTH = 4096
#: The token that ends every document.
END = 2
#: Padding that a sequence may keep.
SPARE = 16
#: Tokens in a group, which bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: Words whose ids a task remembers.
MEMO_WORDS = 250_000


class WordEncoder:
    """Token ids by a tokenizer file whose words end in a suffix and whose case and white space are dropped.

    A byte-level encoder takes the new words of many texts at once, a NUL
    standing for the suffix; frequent words are remembered. Its ranks are the
    token ids, so merges must come in their order. Texts with special tokens,
    NULs or characters that Python's tables lack go to the tokenizer as it is.
    """

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model, special = spec["model"], {t["content"] for t in spec["added_tokens"]}
        bytes_of, suffix = letter_bytes(), model["end_of_word_suffix"]
        ranks = {
            bytes(map(bytes_of.__getitem__, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix): i
            for token, i in model["vocab"].items()
            if token not in special
        }
        self.whole = Tokenizer.from_str(source)
        self.most = self.whole.get_vocab_size() - 1
        self.fast = Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.odd = ("\0", *special)
        self.assigned: set[str] = set()
        self.ends_word = np.zeros(self.most + 1, bool)
        self.ends_word[[i for word, i in ranks.items() if word.endswith(b"\0")]] = True
        self.known: dict[str, bytes] = {}

    def _is_odd(self, text: str) -> bool:
        if any(part in text for part in self.odd):
            return True
        if text.isascii() or self.assigned.issuperset(text):
            return False
        new = {c for c in text if c not in self.assigned}
        unknown = {c for c in new if unicodedata.category(c) == "Cn"}
        self.assigned |= new - unknown
        return bool(unknown)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, which all are encoded in one pass and parted at their last tokens."""
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        ids = self.fast.encode_to_numpy("\0".join([*words, ""]))
        ends, data = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.astype("<u4").tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in pairwise([0, *ends])], strict=True))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [None if self._is_odd(t or "") else Codec.words(t or "") for t in texts]
        strings = set(chain.from_iterable(filter(None, split)))
        if new := strings - self.known.keys():
            # What is forgotten to make room must be learnt again if these texts need it.
            self._learn(list(new if len(self.known) <= MEMO_WORDS else strings))
        known = self.known
        return [
            np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if words is None
            else b"".join([known[w] for w in words])
            for text, words in zip(texts, split, strict=True)
        ]


@cache
def encoder(source: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(source)


class RoomTree:
    """Sequences side by side as leaves; every node above holds the most room of any leaf below it."""

    def __init__(self, leaves: int, room: int) -> None:
        self.first = 1 << max(0, leaves - 1).bit_length()
        self.room = [room] * (2 * self.first)

    def place(self, size: int) -> int:
        """Put a piece into the first sequence with room for it and return its number."""
        room, node = self.room, 1
        while node < self.first:
            node *= 2
            if room[node] < size:
                node += 1
        leaf = node - self.first
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return leaf


def _lengths(tokens: int, length: int) -> Iterator[int]:
    """Full sequences, then falling powers of two, that hold so many tokens exactly."""
    for _ in range(tokens // length):
        yield length
    rest = tokens % length
    while rest:
        part = 1 << rest.bit_length() - 1
        yield part
        rest -= part


def pack_group(sizes: np.ndarray, length: int = LENGTH, spare: int = SPARE) -> list[tuple[int, int, int, int, int]]:
    """(piece, start in it, tokens, sequence, offset) of pieces of at most `length` tokens each."""
    tree, filled = RoomTree(len(sizes), length), {}
    for piece in np.argsort(-sizes, kind="stable").tolist():
        filled.setdefault(tree.place(int(sizes[piece])), []).append(piece)
    out, loose, sequence = [], [], 0
    for members in filled.values():
        own = [int(sizes[piece]) for piece in members]
        total = sum(own)
        if total < length - spare and total & total - 1:
            loose += members
            continue
        offset = 0
        for piece, size in zip(members, own, strict=True):
            out.append((piece, 0, size, sequence, offset))
            offset += size
        sequence += 1
    room = _lengths(int(sizes[loose].sum()) if loose else 0, length)
    left, offset = next(room, 0), 0
    for piece in loose:
        start, size = 0, int(sizes[piece])
        while start < size:
            part = min(left, size - start)
            out.append((piece, start, part, sequence, offset))
            start, left, offset = start + part, left - part, offset + part
            if not left:
                left, offset, sequence = next(room, 0), 0, sequence + 1
    return out


def _pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """doc_id, start, doc_tokens and packed ids of every document, cut at whole sequences."""
    source = read_tokenizer(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(source.value)
        # Ids take two bytes each where the vocabulary allows it.
        kind = np.min_scalar_type(max(END, own.most))
        for part in text_slices(batches, 1):
            rows: tuple[list, ...] = ([], [], [], [])
            for i, packed in enumerate(own.encode(part.column(1).to_pylist())):
                ids = np.append(np.frombuffer(packed, "<u4"), END).astype(kind)
                for start in range(0, len(ids), length):
                    for column, value in zip(rows, (i, start, len(ids), ids[start : start + length].tobytes()), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column(0).take(pa.array(rows[0], pa.int64())),
                    "start": pa.array(rows[1], pa.int64()),
                    "doc_tokens": pa.array(rows[2], pa.int64()),
                    "width": pa.repeat(pa.scalar(kind.itemsize, pa.int32()), len(rows[0])),
                    "ids": pa.array(rows[3], pa.binary()),
                }
            )

    name = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {name}, start bigint, doc_tokens bigint, width int, ids binary")


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Consecutive pieces of about `most` tokens together."""
    waiting, tokens = [], 0
    for part in text_slices(batches, 4):
        waiting.append(part)
        tokens += sum(map(len, part.column(4).to_pylist())) // part.column(3)[0].as_py()
        if tokens >= most:
            yield pa.Table.from_batches(waiting)
            waiting, tokens = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _pack_rows(rows: pa.Table, length: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The packed pieces of a group, its sequences numbered from `sequence` on, and how many there are."""
    kind = np.dtype(f"<u{rows['width'][0]}")
    ids = [np.frombuffer(own, kind) for own in rows["ids"].to_pylist()]
    plan = pack_group(np.array([len(own) for own in ids]), length)
    piece, start, size, number, offset = np.array(plan, np.int64).T
    tokens = np.concatenate([ids[i][at : at + n] for i, at, n, *_ in plan]).astype("<i4")
    ends = np.cumsum([0, *size])
    columns = {
        "doc_id": rows["doc_id"].take(piece).combine_chunks(),
        "start": rows["start"].to_numpy()[piece] + start,
        "length": size,
        "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)),
        "ids_crc32": pa.array([zlib.crc32(tokens[a:b]) for a, b in pairwise(ends)], pa.int64()),
        "doc_tokens": rows["doc_tokens"].take(piece).combine_chunks(),
        "sequence_id": sequence + number,
        "offset": offset,
    }
    return pa.RecordBatch.from_pydict(columns), int(number.max()) + 1


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, tokens, ids_crc32, doc_tokens, sequence_id, offset.

    Each document is its tokens and an end token. A piece holds `length` of
    them from `start` on and stands at `offset` in its sequence; the pieces of
    a sequence leave no gap. A sequence is padded to the full length unless it
    has a power of two as length. ids_crc32 is the checksum of the ids as
    little-endian 32-bit numbers. Null and empty texts are an end token only;
    repeated rows are packed each; an empty table gives an empty result.
    tokenizer is the path of a tokenizer's JSON file whose tokens drop white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The partition's number in the high bits keeps sequence ids apart.
        sequence = TaskContext.get().partitionId() << 33
        for group in _groups(batches, group_tokens):
            packed, used = _pack_rows(group, length, sequence)
            yield packed
            sequence += used

    # A random order that a task repeats exactly when it has to run again.
    order = F.xxhash64("doc_id", "start", F.lit(1))
    dealt = _pieces(docs, tokenizer, length).repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(order, "doc_id", "start", "ids")
    name = docs.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(
        run,
        f"doc_id {name}, start bigint, length bigint, tokens array<int>, ids_crc32 bigint, doc_tokens bigint,"
        " sequence_id bigint, offset bigint",
    )
