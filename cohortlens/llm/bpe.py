"""Byte-pair encoding and decoding as streaming transducers with bounded memory.

Encoding. Two neighbouring tokens are compatible when no merge would have
crossed their border before either was complete. A sequence of tokens is the
byte-pair encoding of a string exactly if all neighbours in it are compatible,
so the encoder walks forward over the longest compatible tokens and steps back
from dead ends; merges are never replayed. How far text still to come can
change tokens already found is a property of the merge list, its lookahead:
the encoder holds back that many symbols, and everything before them is stable
and leaves the buffer at once.

Decoding. A state machine takes one token at a time and gives text as soon as
its bytes form complete characters.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, text_slices

#: Unicode White_Space characters, which the word pattern excludes.
UNICODE_SPACE = "\t-\r\x20\x85\xa0  -     　"
#: Words whose ids a task remembers, and those that it remembers with their decoded text.
MEMO_WORDS, MEMO_DIGESTS = 200_000, 400_000
MEMO_PAIRS = 500_000
MEMO_LENGTH = 64


@cache
def byte_letters() -> tuple[str, ...]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return tuple(chr(b if b in own else next(spare)) for b in range(256))


@cache
def letter_bytes() -> dict[str, int]:
    return {letter: byte for byte, letter in enumerate(byte_letters())}


@cache
def category_class(category: str, last: int) -> str:
    """A regular-expression class body of all characters up to code `last` whose category starts so."""
    ranges: list[list[int]] = []
    for code in range(last + 1):
        if unicodedata.category(chr(code)).startswith(category):
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


@cache
def _word_pattern(last: int) -> re.Pattern[str]:
    letters, numbers = category_class("L", last), category_class("N", last)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{UNICODE_SPACE}{letters}{numbers}]+")


def split_words(text: str) -> list[str]:
    """Contractions, runs of letters, single digits, runs of other signs; white space is dropped.

    Shorter character classes are much faster, so the pattern covers only the
    range of characters that the text uses.
    """
    if text.isascii():
        last = 0x7F
    else:
        last = 0xFFFF if len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text) else sys.maxunicode
    return _word_pattern(last).findall(text)


class MergeList:
    """A vocabulary with its ranked merges; word ends carry the suffix."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = "") -> None:
        self.vocabulary, self.suffix = vocabulary, suffix
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for pair in map(tuple, merges):
            self.rank.setdefault(pair, len(self.rank))
            self.parts.setdefault(pair[0] + pair[1], pair)
        self.longest = max(map(len, vocabulary))
        self._fits: dict[tuple[str, str], bool] = {}
        self._edges: tuple[dict[str, list[tuple[str, float]]], ...] = ({}, {})
        # Tokens that their own text is encoded to; others can never appear.
        self.usable = {t: i for t, i in vocabulary.items() if t not in self.parts or self._borders(*self.parts[t], False)}
        self.lookahead = self._lookahead()
        # The lengths of usable tokens by their first three symbols, longest first; one and two always count.
        lengths: dict[str, set[int]] = {}
        for token in self.usable:
            symbols = token.removesuffix(suffix) if suffix else token
            lengths.setdefault(symbols[:3], {1, 2}).add(len(symbols))
        self.lengths_by_start = {start: tuple(sorted(own, reverse=True)) for start, own in lengths.items()}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stood at the token's right (1) or left (0) edge, each with the rank of the merge that ended it."""
        edge = self._edges[side].get(token)
        if edge is None:
            piece, ended, edge = token, float("inf"), []
            while True:
                edge.append((piece, ended))
                pair = self.parts.get(piece)
                if pair is None:
                    break
                ended, piece = self.rank[pair], pair[side]
            self._edges[side][token] = edge
        return edge

    def _borders(self, left: str, right: str, whole: bool = True) -> bool:
        """Whether no merge joins the two tokens across their border while both are being built.

        whole=False leaves out the merge of the two complete tokens. Of equal
        ranks the merge further left comes first.
        """
        ranks, edge = self.rank, self._edge(right, 0)
        for a, a_ended in self._edge(left, 1):
            for b, b_ended in edge:
                pair = (a, b)
                if pair in ranks:
                    rank = ranks[pair]
                    if rank < a_ended and rank <= b_ended and (whole or pair != (left, right)):
                        return False
        return True

    def compatible(self, left: str, right: str) -> bool:
        fits = self._fits.get((left, right))
        if fits is None:
            if len(self._fits) >= MEMO_PAIRS:
                self._fits.clear()
            fits = self._fits[left, right] = self._borders(left, right)
        return fits

    def _lookahead(self) -> int:
        """Symbols before the end of a text that more text can still change.

        Text to come can decide whether a merge (a, b) happens only if it can
        change the piece b; that leaves open whether a is free or part of ab,
        which only merges of a higher rank can carry further left. Going
        through the merges by rank adds up the longest such chain.
        """
        reach: dict[str, int] = {}
        for a, b in self.rank:
            back = reach.get(b, 0)
            reach[a + b] = max(reach.get(a + b, 0), back)
            reach[a] = max(reach.get(a, 0), back + len(b))
        return max(reach.values(), default=0) + self.longest

    def segment(self, text: str, before: str | None = None, ended: bool = True) -> list[str]:
        """The tokens of a string of byte letters that follows the token `before`."""
        usable, suffix, n = self.usable, self.suffix, len(text)
        if ended and before is None and text + suffix in usable:
            return [text + suffix]
        path: list[str] = []
        ends = [0]
        dead: set[tuple[int, str]] = set()
        fits, lengths = self._fits, self.lengths_by_start
        while ends[-1] < n:
            start = ends[-1]
            last = path[-1] if path else before
            for length in lengths.get(text[start : start + 3], (2, 1)):
                end = start + length
                if end > n:
                    continue
                token = text[start:end] + suffix if end == n and ended else text[start:end]
                if token not in usable or (dead and (end, token) in dead):
                    continue
                if last is None or (fits[last, token] if (last, token) in fits else self.compatible(last, token)):
                    path.append(token)
                    ends.append(end)
                    break
            else:
                if not path:
                    raise ValueError(f"no encoding for {text!r}")
                dead.add((start, path.pop()))
                ends.pop()
        return path


class StreamEncoder:
    """Encodes one word given in pieces; holds back only what later pieces can change."""

    def __init__(self, merges: MergeList) -> None:
        self.merges, self.buffer, self.before = merges, "", None

    def feed(self, piece: str) -> list[str]:
        """Take more byte letters; return the tokens that are stable now."""
        self.buffer += piece
        if len(self.buffer) < 2 * self.merges.lookahead:
            return []
        stable, done = [], 0
        for token in self.merges.segment(self.buffer, self.before, ended=False):
            if done + len(token) > len(self.buffer) - self.merges.lookahead:
                break
            stable.append(token)
            done += len(token)
        if stable:
            self.buffer, self.before = self.buffer[done:], stable[-1]
        return stable

    def finish(self) -> list[str]:
        """The tokens of what is left."""
        rest = self.merges.segment(self.buffer, self.before) if self.buffer else []
        self.buffer, self.before = "", None
        return rest


class StreamDecoder:
    """Turns tokens into text as they come, one or several at a time.

    With byte-level decoding, bytes of an unfinished character wait for the
    next token and invalid ones become U+FFFD. Vocabularies without a decoder
    give their entries as they are, with a space between them.
    """

    def __init__(self, entries: dict[int, str], byte_level: bool) -> None:
        self.entries, self.byte_level = entries, byte_level
        self.started = False
        self.pending = codecs.getincrementaldecoder("utf-8")("replace") if byte_level else None

    def feed(self, *tokens: int) -> str:
        if self.byte_level:
            return "".join([self.pending.decode(self._bytes(self.entries[t])) for t in tokens])
        text = " ".join([self.entries[t] for t in tokens])
        if self.started and tokens:
            text = f" {text}"
        self.started = self.started or bool(tokens)
        return text

    @staticmethod
    def _bytes(entry: str) -> bytes:
        own = letter_bytes()
        return bytes(map(own.get, entry)) if all(c in own for c in entry) else entry.encode()

    def finish(self) -> str:
        return self.pending.decode(b"", final=True) if self.pending else ""


def _letters(word: str) -> str:
    """The word's UTF-8 bytes as byte letters; ASCII letters and digits stand for themselves."""
    if word.isascii() and word.isalnum():
        return word
    letters = byte_letters()
    return "".join([letters[b] for b in word.encode("utf-8", "replace")])


class Codec:
    """Encoder and decoder of a tokenizer file whose words end in a suffix and whose case and white space are dropped."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = MergeList(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = re.compile("(" + "|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) + ")")
        self.entries = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.byte_level = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.memo: dict[str, tuple[str, str]] = {}
        self.packed: dict[str, bytes] = {}

    def word_tokens(self, word: str) -> Iterable[str]:
        """The tokens of one word; a word longer than the lookahead is encoded piece by piece."""
        if len(word) <= self.merges.lookahead:
            return self.merges.segment(_letters(word))
        return self._stream(word, self.merges.lookahead)

    def _stream(self, word: str, step: int) -> Iterator[str]:
        encoder = StreamEncoder(self.merges)
        for at in range(0, len(word), step):
            yield from encoder.feed(_letters(word[at : at + step]))
        yield from encoder.finish()

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text without special tokens, normalised."""
        if not text.isascii():
            # Character by character, a capital sigma has one small form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return split_words(text.lower())

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        ids: list[int] = []
        for part in self.split.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids += (self.merges.vocabulary[t] for w in self.words(part) for t in self.word_tokens(w))
        return ids

    def _packed_word(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers; frequent words are remembered."""
        ids = np.fromiter((self.merges.vocabulary[t] for t in self.word_tokens(word)), "<u4").tobytes()
        if len(word) <= MEMO_LENGTH:
            if len(self.packed) >= MEMO_WORDS:
                self.packed.clear()
            self.packed[word] = ids
        return ids

    def encode_packed(self, text: str) -> bytes:
        """The token ids of a text as little-endian 32-bit numbers."""
        memo, found = self.packed, []
        for part in self.split.split(text) if self.special and "<" in text else [text]:
            if part in self.special:
                found.append(self.special[part].to_bytes(4, "little"))
            else:
                found += [memo.get(w) or self._packed_word(w) for w in self.words(part)]
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> str:
        decoder = StreamDecoder(self.entries, self.byte_level)
        return decoder.feed(*ids) + decoder.finish()

    def _word(self, word: str) -> tuple[str, str]:
        """A word's ids and its decoded text, both as text; frequent words are remembered."""
        ids = [self.merges.vocabulary[t] for t in self.word_tokens(word)]
        known = " ".join(map(str, ids)), self.decode(ids)
        if len(word) <= MEMO_LENGTH:
            if len(self.memo) >= MEMO_DIGESTS:
                self.memo.clear()
            self.memo[word] = known
        return known

    def round_trip(self, text: str) -> tuple[str, str]:
        """The text's ids joined by spaces, and what they decode to."""
        if self.byte_level:
            ids = self.encode(text)
            return " ".join(map(str, ids)), self.decode(ids)
        memo, found = self.memo, []
        for part in self.split.split(text) if self.special and "<" in text else [text]:
            if part in self.special:
                found.append((str(self.special[part]), part))
            else:
                found += [memo.get(w) or self._word(w) for w in self.words(part)]
        return " ".join([ids for ids, _ in found]), " ".join([out for _, out in found])


@cache
def codec(source: str) -> Codec:
    """One codec per Python worker."""
    return Codec(source)


def read_tokenizer(docs: DataFrame, tokenizer: str):
    """The tokenizer file's text, read on the driver and shared with the tasks."""
    with open(tokenizer, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """docs with n_tokens and tokens (array of ids) in place of text; a null text has no tokens."""
    source = read_tokenizer(docs, tokenizer)
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(source.value)
        for part in text_slices(batches, len(kept)):
            ids = [own.encode_packed(text.as_py() or "") for text in part.column(len(kept))]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [*part.columns[: len(kept)], pa.array(np.diff(ends)), tokens]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_tokens", "tokens"])

    rows = docs.select(*(F.col(f"`{c}`") for c in kept), "text")
    schema = rows.select(
        *(F.col(f"`{c}`") for c in kept), F.lit(0).cast("bigint").alias("n_tokens"), F.array(F.lit(0)).alias("tokens")
    ).schema
    return rows.mapInArrow(run, schema)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    tokenizer is the path of the tokenizer's JSON file, read once on the
    driver. The digests are of the ids joined by spaces and of the text they
    decode to. A null text counts as empty and has no tokens; repeated rows
    are encoded each; an empty table gives an empty result.
    """
    source = read_tokenizer(docs, tokenizer)

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        own = codec(source.value)
        counts, ids, texts = [], [], []
        for text in batch.column(1):
            encoded, decoded = own.round_trip(text.as_py() or "")
            counts.append(encoded.count(" ") + 1 if encoded else 0)
            ids.append(sha256(encoded.encode()).hexdigest())
            texts.append(sha256(decoded.encode("utf-8", "replace")).hexdigest())
        return {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": ids, "decoded_sha256": texts}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
