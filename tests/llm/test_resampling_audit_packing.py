"""Resampling, filter audit and packing on small made-up documents, against plain Python versions; odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import filter_audit, packing, resampling

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, score double, good int, `_n` int"


def made_up_rows() -> list[tuple]:
    """Invented prose in two sources with copies, blanks, capitals, signs, long words and one long text."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinrstß", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 400))) for _ in range(60)]
    texts[3] = texts[3].title()
    texts[4] += " 100 % & more"
    texts[5] = "again and " * 150
    texts += [None, "", " \n", "-- //", texts[0], texts[0], texts[7], "", "x" * 700, "x" * 700 + " Y", " ".join(rng.choices(words, k=9000))]
    return [(i, t, None if i % 5 == 0 else "" if i % 7 == 0 else f"s{i % 2}", 1, None, 3, 4) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


def test_checksums_equal_those_of_the_library():
    rng = random.Random(1)
    data = rng.randbytes(5000)
    lengths = np.array([rng.choice([0, 1, 2, 3, 50, 300]) for _ in range(200)])
    starts = np.array([rng.randrange(4600) for _ in lengths])
    assert resampling.checksums(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(starts, lengths)]


def plain_features(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 10000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_resampling_matches_a_plain_version(spark, docs):
    targets = [made_up_rows()[2][1], "an invented question", None]
    own = {r[0]: plain_features(r[1]) for r in made_up_rows()}
    s = collections.Counter(b for f in own.values() for b in f)
    t = collections.Counter(b for text in targets for b in plain_features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = {}
    for i, f in own.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((-score, i) for i, (n, _, score, _) in want.items() if n >= 39)
    for rank, (_, i) in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        want[i][3] = rank
    target = spark.createDataFrame([(x,) for x in targets], "text string")
    got = {r["doc_id"]: list(r)[1:] for r in resampling.resampling_ranks(docs, target).collect()}
    assert got == want
    drawn = resampling.resample(docs, target)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, row in want.items() if row[3]}


def test_resampling_ranks_ties_and_repeated_rows(spark):
    """Rows with the same id have the same score; each takes a rank of its own."""
    text = " ".join(map(str, range(30)))
    same = spark.createDataFrame([(1, text)] * 8, "doc_id int, text string")
    ranks = [r["rank"] for r in resampling.resampling_ranks(same, same).collect()]
    assert sorted(r for r in ranks if r) == [1, 2]


def plain_audit(rows, labels) -> dict[tuple[str, str, int], list[int]]:
    """Run every order of the filters document by document."""
    first, parts = {}, collections.defaultdict(list)
    for i, text, *_ in sorted(rows):
        first.setdefault(text or "", i)
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i,
        }
        parts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out = {}
    for part, members in parts.items():
        total = collections.Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                failing = sum(f in m[0] for m in members)
                total[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(m[0] == {f} for m in members),
                    sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_matches_running_every_order(spark, docs):
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 70, 2)} | {1: (None, 1)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == plain_audit(made_up_rows(), marks)
    assert len(rows) == 120 * 5 * 3


@pytest.mark.parametrize("group_tokens", [packing.GROUP_TOKENS, 2000])
def test_packing_holds_every_token_once(docs, group_tokens):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(docs, path, 256, group_tokens).collect():
        assert len(r["tokens"]) == r["length"] > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["tokens"], "<u4"))
        found[r["doc_id"]].append((r["start"], r["tokens"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in made_up_rows():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for _, tokens, _ in sorted(found[i]) for t in tokens] == ids
        assert {n for *_, n in found[i]} == {len(ids)}
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 256 and (256 - end <= packing.SPARE or end & end - 1 == 0)


def test_words_are_encoded_as_the_tokenizer_does(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = packing.WordEncoder(file.read())
    rng = random.Random(6)
    signs = [*"aAbeEt  \n's.,!5ßéÇ中あ\u0301\u3000\xa0\0Σς\U00010940\U0001E6C0İ", "<|endoftext|>", "the ", "'re", "\x1c", "\x85"]
    monkeypatch.setattr(packing, "MEMO_WORDS", 200)
    for _ in range(150):
        texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(20)]
        for text, ids in zip(texts, own.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(2)
    tree, plain = packing.RoomTree(300, 100), [100] * 300
    for _ in range(300):
        size = rng.randint(1, 100)
        want = next(i for i, room in enumerate(plain) if room >= size)
        plain[want] -= size
        assert tree.place(size) == want


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (resampling.resampling_ranks(none, none), filter_audit.audit_filters(none, labels), packing.pack(none, path)):
        assert result.count() == 0
    assert resampling.resampling_ranks(docs, none).count() == len(made_up_rows())
