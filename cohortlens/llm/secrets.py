"""Secrets in texts: fixed patterns, and candidate strings whose characters look random.

Besides passwords after an assignment, access keys and long hexadecimal runs,
every long string of key-like characters is checked: a window slides over it,
its character counts are updated by one step each, and the Shannon entropy of
the window is compared with the limit of the string's character class. Parts
between signs are compared with their own class's limit as well, so a name
before a key (name=key) does not raise the limit for the key. Strings on the
allow list (identifiers, checksums named as such, file paths, plain
words) are suppressed. Fixed patterns are never suppressed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from hashlib import sha256
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.common import map_batches

ASSIGNMENT = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS_KEY = 8, 16
KINDS = ("assign", "access", "hex", "entropy")

#: Strings long enough to be keys.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Parts of them without signs that are long enough themselves.
PART = re.compile(r"[A-Za-z0-9]{20,}")
WINDOW = 20
#: Character class, its pattern and the least entropy of a window in bits per character.
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]+\Z"), 3.0),
    ("base36", re.compile(r"(?:[0-9a-z]+|[0-9A-Z]+)\Z"), 3.6),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+\Z"), 3.9),
)
#: Strings that are no secrets: UUIDs, and strings without digits (words, paths, ruled lines) or without letters.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z|[A-Za-z/_=+-]*\Z|[0-9/_=+-]+\Z")
#: Text just before a string that names it as a checksum.
CHECKSUM = re.compile(r"(?:md5|sha-?[0-9]+|checksum|digest|integrity|commit)[\W_]{0,3}\Z", re.IGNORECASE)


def window_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy (bits per character) of any window of the text.

    Sliding by one character changes two counts, so each step costs the same
    for any window length.
    """
    window = min(window, len(text))
    if not window:
        return 0.0
    part = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # the sum of n log n over the window's counts
    least = math.inf
    for i, c in enumerate(text):
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            total += part[n - 1] - part[n]
            counts[gone] = n - 1
        n = counts.get(c, 0)
        total += part[n + 1] - part[n]
        counts[c] = n + 1
        if i >= window - 1:
            least = min(least, total)
    return math.log2(window) - least / window


def _is_random(text: str, start: int, end: int) -> bool:
    word = text[start:end]
    if ALLOWED.match(word) or CHECKSUM.search(text, max(0, start - 16), start):
        return False
    return window_entropy(word) >= next(least for _, signs, least in CLASSES if signs.match(word))


def _random_strings(text: str, fixed: Sequence[Sequence[tuple[int, int, int]]]) -> Iterator[tuple[int, int]]:
    """Whole candidates that look random, or have a part that does; what lies in a fixed finding is left out.

    fixed has the findings of each kind in order. They do not overlap, so only
    the last one that starts before a string can hold it.
    """

    def new(start: int, end: int) -> bool:
        before = ((spans, bisect_right(spans, start, key=itemgetter(0))) for spans in fixed)
        return not any(at and end <= spans[at - 1][1] for spans, at in before)

    for m in CANDIDATE.finditer(text):
        if not new(*m.span()) or CHECKSUM.search(text, max(0, m.start() - 16), m.start()):
            continue
        if _is_random(text, *m.span()) or any(
            p.span() != m.span() and new(*p.span()) and _is_random(text, *p.span()) for p in PART.finditer(text, *m.span())
        ):
            yield m.span()


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all findings in code points, by start, then kind as in KINDS."""
    assigned = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE] if "=" in text or ":" in text else []
    access = [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY] if "AKIA" in text else []
    runs = [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text)]
    found = [*assigned, *access, *runs]
    found += [(start, end, 3) for start, end in _random_strings(text, (assigned, access, runs))]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def _scan(batch: pa.RecordBatch) -> dict[str, object]:
    rows = [secret_spans(text or "") for text in batch.column(1).to_pylist()]
    base = [[s for s in spans if s[2] < 3] for spans in rows]
    counts = {f"n_{KINDS[k]}": pa.array([sum(s[2] == k for s in spans) for spans in base], pa.int64()) for k in range(3)}
    return {
        "doc_id": batch.column(0),
        **counts,
        "base_sha256": [sha256(_listed(spans).encode()).hexdigest() for spans in base],
        "spans": [_listed(spans) for spans in rows],
    }


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans lists all findings as kind:start:end, joined by commas; base_sha256
    is the digest of the fixed patterns' part of that list. Null and empty
    texts have none; repeated rows are reported each; an empty table gives an
    empty result.
    """
    return map_batches(
        docs.select("doc_id", "text"),
        _scan,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    )
