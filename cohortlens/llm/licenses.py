"""Licence detection with ordered signature rules, in Spark's own functions only.

A document is scanned by the rules only if it holds one of a few keywords, and
by a rule only if it holds that rule's keyword. Each rule finds intervals of
the text. An interval that lies inside one of a stronger rule is suppressed,
so "GNU Lesser General Public License" is not also reported as the GPL.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a lower-cased text: digits, a to z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same class with capitals, for counting words without lower-casing the text.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that are always counted, with their labels.
BASE_PHRASES = (
    (("mit", "license"), "mit"),
    (("apache", "license"), "apache"),
    (("general", "public", "license"), "gpl"),
)

#: label, keyword, pattern of the licence's name, SPDX identifiers. Specific licences stand before general ones.
#: The keyword is part of whatever the pattern matches; other names have their own row, without identifiers.
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", r"agpl-[13]\.0(?:-only|-or-later)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", r"lgpl-(?:2\.0|2\.1|3\.0)(?:-only|-or-later)?"),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[cs]e", None),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", r"gfdl-1\.[123](?:-only|-or-later)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", r"gpl-[123]\.0(?:-only|-or-later)?"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", r"apache-(?:1\.0|1\.1|2\.0)"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: licen[cs]e)?", r"mit-0"),
    ("mit", "mit", r"\bmit licen[cs]e", r"mit"),
    ("mit", "expat", r"\bexpat licen[cs]e", None),
    ("bsd-4-clause", "bsd", r"(?:4-clause|four-clause|original) bsd licen[cs]e", r"bsd-4-clause"),
    ("bsd-3-clause", "bsd", r"(?:3-clause|three-clause|new|modified|revised) bsd licen[cs]e", r"bsd-3-clause"),
    ("bsd-2-clause", "bsd", r"(?:2-clause|two-clause|simplified|freebsd) bsd licen[cs]e", r"bsd-2-clause"),
    ("0bsd", "bsd", r"(?:zero-clause|0-clause) bsd licen[cs]e", r"0bsd"),
    ("bsd", "bsd", r"\bbsd(?:-style)? licen[cs]e", r"bsd"),
    ("isc", "isc", r"\bisc licen[cs]e", r"isc"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", r"mpl-(?:1\.0|1\.1|2\.0)"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", r"epl-[12]\.0"),
    ("edl", "eclipse distribution", r"eclipse distribution licen[cs]e", r"edl-1\.0"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", r"cddl-1\.[01]"),
    ("cpl", "common public", r"common public licen[cs]e", r"cpl-1\.0"),
    ("cpal", "common public attribution", r"common public attribution licen[cs]e", r"cpal-1\.0"),
    ("eupl", "european union", r"european union public licen[cs]e", r"eupl-1\.[012]"),
    ("artistic", "artistic", r"artistic licen[cs]e", r"artistic-[12]\.0"),
    ("zlib", "zlib", r"\bzlib(?:/libpng)? licen[cs]e", r"zlib"),
    ("libpng", "libpng", r"\blibpng licen[cs]e", r"libpng(?:-2\.0)?"),
    ("boost", "boost", r"boost software licen[cs]e", r"bsl-1\.0"),
    ("busl", "business source", r"business source licen[cs]e", r"busl-1\.1"),
    ("sspl", "server side", r"server side public licen[cs]e", r"sspl-1\.0"),
    ("elastic", "elastic", r"elastic licen[cs]e", r"elastic-2\.0"),
    ("unlicense", "unlicense", r"\bthe unlicense\b", r"unlicense"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[cs]e", r"wtfpl"),
    ("cc0", "cc0", r"\bcc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0"),
    ("cc-by-nc-sa", "noncommercial", r"attribution-noncommercial-sharealike", r"cc-by-nc-sa-[1234]\.[05]"),
    ("cc-by-nc-nd", "noncommercial", r"attribution-noncommercial-noderiv(?:ative)?s", r"cc-by-nc-nd-[1234]\.[05]"),
    ("cc-by-nc", "noncommercial", r"attribution-noncommercial", r"cc-by-nc-[1234]\.[05]"),
    ("cc-by-sa", "sharealike", r"attribution-sharealike", r"cc-by-sa-[1234]\.[05]"),
    ("cc-by-nd", "noderiv", r"attribution-noderiv(?:ative)?s", r"cc-by-nd-[1234]\.[05]"),
    ("cc-by", "creative commons", r"creative commons attribution", r"cc-by-[1234]\.[05]"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", r"ofl-1\.[01]"),
    ("odbl", "open database", r"open (?:data commons open )?database licen[cs]e", r"odbl-1\.0"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e", r"odc-by-1\.0"),
    ("pddl", "public domain dedication", r"public domain dedication and licen[cs]e", r"pddl-1\.0"),
    ("python", "python", r"python software foundation licen[cs]e", r"(?:psf|python)-2\.0"),
    ("php", "php", r"\bphp licen[cs]e", r"php-3\.01?"),
    ("ruby", "ruby", r"\bruby licen[cs]e", r"ruby"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"openssl"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa (?:open source )?licen[cs]e", r"ncsa"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", r"ms-pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", r"ms-rl"),
    ("osl", "open software", r"open software licen[cs]e", r"osl-[123]\.[01]"),
    ("afl", "academic free", r"academic free licen[cs]e", r"afl-(?:1\.1|1\.2|2\.0|2\.1|3\.0)"),
    ("ecl", "educational community", r"educational community licen[cs]e", r"ecl-[12]\.0"),
    ("qpl", "q public", r"\bq public licen[cs]e", r"qpl-1\.0"),
    ("lppl", "latex project", r"latex project public licen[cs]e", r"lppl-1\.(?:0|1|2|3a|3c)"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e", r"upl-1\.0"),
    ("mulan", "mulan", r"mulan (?:permissive|public) (?:software )?licen[cs]e", r"mulanp(?:sl|ubl)-[12]\.0"),
    ("cecill", "cecill", r"cecill(?:-[bc])? (?:free software )?licen[cs]e", r"cecill-(?:1\.0|2\.0|2\.1|b|c)"),
    ("vim", "vim", r"\bvim licen[cs]e", r"vim"),
    ("openrail", "openrail", r"(?:bigscience |creativeml )?openrail(?:-m)? licen[cs]e", r"openrail(?:-m)?"),
)

#: label, keyword, pattern of a sentence that only this licence's text, or its usual notice, has.
SENTENCES = (
    ("apache", "except in compliance", r"you may not use this file except in compliance with the license"),
    ("apache", "agreed to in writing", r"unless required by applicable law or agreed to in writing, software distributed under the license"),
    ("apache", "no-charge", r"perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"),
    ("apache", "apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("mit", "substantial portions", r"this permission notice shall be included in all copies or substantial portions"),
    ("x11", "dealings in this software", r"to promote the sale, use or other dealings in this software without prior written (?:permission|authorization)"),
    ("json", "good, not evil", r"the software shall be used for good, not evil"),
    ("beerware", "buy me a beer", r"if we meet some day, and you think this stuff is worth it, you can buy me a beer"),
    ("bsd", "redistributions of source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("hpnd", "sell this software", r"permission to use, copy, modify, distribute,? and sell this software and its documentation for any purpose"),
    ("postgresql", "written agreement", r"without fee, and without a written agreement is hereby granted"),
    ("isc", "disclaims all warranties", r"and the author disclaims all warranties with regard to this software"),
    ("ncsa", "to deal with the software", r"to deal with the software without restriction"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("agpl", "affero general public", r"you should have received a copy of the gnu affero general public license"),
    ("lgpl", "lesser general public", r"you should have received a copy of the gnu lesser general public license"),
    ("gpl", "gnu general public", r"you should have received a copy of the gnu general public license"),
    ("agpl", "network server software", r"to ensure cooperation with the community in the case of network server software"),
    ("gpl", "take away your freedom", r"the licenses for most software (?:and other practical works )?are designed to take away your freedom"),
    ("lgpl", "library is free software", r"this library is free software[;:,] you can redistribute it"),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("epl", "eclipse public license", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cddl", "contents of this file", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("boost", "person or organization", r"to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("unlicense", "anyone is free to copy", r"anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("cc0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("ofl", "font software", r"the font software may be sold as part of a larger software package"),
    ("artistic", "package may be copied", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("python", "python software foundation", r"this license agreement is between the python software foundation"),
    ("php", "may not be called", r"products derived from this software may not be called .php."),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
    ("ms-pl", "accompanying software", r"this license governs use of the accompanying software"),
    ("busl", "non-production use", r"make non-production use of the licensed work"),
    ("sspl", "available to third parties as a service", r"making the functionality of the program .{0,40}?available to third parties as a service"),
    ("elastic", "hosted or managed service", r"provide the software to third parties as a hosted or managed service"),
    ("eupl", "under the eupl", r"licensed under the eupl"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("mit", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("zlib", "as-is", r"provided 'as-is', without any express or implied warranty"),
    ("gpl", "free software", r"free software[;:,] you can redistribute it and/or modify"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("boost", "machine-executable", r"machine-executable object code generated by a source language processor"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in)?to the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("copyright", "copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)[0-9]{2}"),
)

#: Text that any rule needs; documents without it are not scanned. It reads texts whose lines may break at any space.
GATE = (
    r"(?i)licen[cs]e|copyright|spdx|public\s+domain|permission|redistribut|free\s+software|proprietary|rights\s+reserved"
    r"|creative\s*commons|\bcc0|attribution-|no\s+attribution|without\s+any\s+express|endorse\s+or\s+promote"
    r"|advertising\s+materials|machine-executable|\bsoftware\s+(?:developed|and\s+(?:other|accomp)|may|must|shall|to\s+third|without)"
    r"|source\s+versions|buy\s+me\s+a\s+beer|disclaims\s+all|network\s+server|copy\s+of\s+the\s+mpl|anyone\s+is\s+free"
    r"|package\s+may|written\s+agreement|to\s+promote\s+the\s+sale|third\s+parties\s+as\s+a\s+service|just\s+do\s+what"
)


@dataclass(frozen=True)
class Rule:
    """One signature: a smaller order is stronger, weight is the certainty it gives."""

    order: int
    label: str
    keyword: str
    pattern: str
    weight: float


def signature_rules() -> list[Rule]:
    """All rules in order: SPDX tags, grants, licence texts, names with a version, plain names."""
    found = [(name, "spdx", rf"spdx-license-identifier: ?{tag}(?![a-z0-9.-])", 1.0) for name, _, _, tag in LICENSES if tag]
    found += [
        (name, word, rf"(?:licensed|distributed|released|available|covered) under (?:the )?(?:terms of )?(?:the )?{title}", 0.95)
        for name, word, title, _ in LICENSES
    ]
    found += [(name, word, text, 0.9) for name, word, text in SENTENCES if name not in ("copyright", "proprietary")]
    found += [(name, word, rf"{title},? (?:version |v)[0-9](?:\.[0-9])?", 0.85) for name, word, title, _ in LICENSES]
    found += [(name, word, title, 0.7) for name, word, title, _ in LICENSES]
    found += [(name, word, text, 0.3) for name, word, text in SENTENCES if name in ("copyright", "proprietary")]
    return [Rule(i, *x) for i, x in enumerate(found)]


def _lower(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.translate(text, CAPITALS, SMALL)


def _rules_column(rules: Sequence[Rule]) -> Column:
    """The rules as one constant array column."""
    fields = "order int, label string, keyword string, pattern string, weight double"
    return F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), f"array<struct<{fields}>>")


#: Characters of a text that are compared with each other, and how far a match may reach beyond them.
PIECE, MARGIN = 4096, 256


def _intervals(text: Column, rule: Column) -> Column:
    """All matches of a rule in the text, as structs with start, end (exclusive), order, label and weight.

    Each match is taken with the gap before it, so the running sum of the
    lengths gives its place; \\G keeps the search from starting inside a gap.
    """
    pattern = F.concat(F.lit(r"(?s)\G(.*?)("), rule["pattern"], F.lit(")"))
    gaps, hits = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))
    lengths = F.zip_with(gaps, hits, lambda g, h: F.struct(F.length(g).alias("gap"), F.length(h).alias("hit")))
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    placed = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["hit"]).alias("at"),
            F.array_append(
                acc["found"],
                F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["hit"]).alias("end")),
            ).alias("found"),
        ),
    )["found"]
    return F.transform(
        placed,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), rule["order"].alias("order"),
            rule["label"].alias("label"), rule["weight"].alias("weight"),
        ),
    )


def matches(text: Column, rules: Sequence[Rule]) -> Column:
    """The intervals of all rules whose keyword the lower-cased text holds."""
    due = F.filter(_rules_column(rules), lambda r: F.contains(text, r["keyword"]))
    return F.flatten(F.transform(due, lambda r: _intervals(text, r)))


def strongest(found: Column) -> Column:
    """Of the intervals, those that no stronger rule's interval contains."""
    return F.filter(
        found,
        lambda d: ~F.exists(
            found, lambda e: (e["order"] < d["order"]) & (e["start"] <= d["start"]) & (e["end"] >= d["end"])
        ),
    )


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _detections(parts: Column, rules: Sequence[Rule]) -> Column:
    """The surviving intervals of a text that was cut into parts of PIECE characters.

    Each part is scanned with a margin from its neighbours and gives the
    intervals that start in it, so the work grows with the text's length
    however many notices it holds.
    """

    def with_margins(part: Column, i: Column) -> Column:
        before = F.coalesce(F.right(F.get(parts, i - 1), F.lit(MARGIN)), F.lit(""))
        after = F.coalesce(F.left(F.get(parts, i + 1), F.lit(MARGIN)), F.lit(""))
        return F.struct(F.concat(before, part, after).alias("text"), F.length(before).alias("lead"), (i * PIECE).alias("at"))

    def scan(piece: Column) -> Column:
        kept = F.filter(
            _named(matches(piece["text"], rules), strongest),
            lambda d: (d["start"] >= piece["lead"]) & (d["start"] < piece["lead"] + PIECE),
        )
        move = piece["at"] - piece["lead"]
        return F.transform(
            kept, lambda d: d.withField("start", d["start"] + move).withField("end", d["end"] + move)
        )

    return F.flatten(F.transform(F.transform(parts, with_margins), scan))


def _places(words: Column, phrase: Sequence[str]) -> Column:
    """The word positions, from 0, where the phrase's words stand consecutively."""

    def here(i: Column) -> Column:
        match = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            match = match & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return match

    return F.filter(F.expr("sequence(0, greatest(size(_words), 1) - 1)"), lambda i: F.coalesce(here(i), F.lit(False)))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def license_report(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, detections.

    n_base counts the places of the base phrases, first_word and last_word are
    their smallest and largest start (null without one). labels joins the base
    labels with those of the surviving detections; score is the certainty of
    the strongest. Null and empty texts have no words, no labels and score 0;
    repeated rows are reported each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A text without a keyword is null from here on, which the later steps skip.
    read = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(ANY_CASE_WORD)).cast("bigint").alias("n_words"),
        F.when(text.rlike(GATE), _lower(text)).alias("_text"),
    )
    words = read.select(
        "doc_id",
        "n_words",
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.regexp_extract_all(F.regexp_replace("_text", r"\s+", " "), F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("_parts"),
    )
    places = F.concat(*(_labelled(_places(F.col("_words"), phrase), label) for phrase, label in BASE_PHRASES))
    scanned = words.select(
        "doc_id",
        "n_words",
        F.when(F.col("_words").isNotNull(), places).alias("_base"),
        F.when(F.col("_parts").isNotNull(), _detections(F.col("_parts"), rules or signature_rules())).alias("detections"),
    )
    starts, base = F.col("_base.at"), F.col("_base.label")
    labels = F.array_union(base, F.col("detections.label"))
    weight = F.greatest(
        F.coalesce(F.array_max("detections.weight"), F.lit(0.0)), F.when(F.size("_base") > 0, 0.7).otherwise(0.0)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.coalesce(F.array_size("_base"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.coalesce(F.array_join(F.array_sort(F.array_distinct(base)), ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias("labels"),
        weight.alias("score"),
        "detections",
    )
