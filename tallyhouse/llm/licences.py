"""Finds licence notices in texts by patience alignment with known wordings.

Words that occur once in a stretch of text and once in the wording are anchors.
The longest run of anchors in the same order fixes the alignment, and the gaps
between them are aligned the same way, where more words have become unique. The
share of the licence's words that find a partner is its coverage.

Wordings are whole licence texts, their openings, and the usual notices. Some
words tell a licence from its relatives: its name, variant and version. They must
all be found, with no word between them that the wording doesn't have there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tallyhouse.llm.common import read_corpus

_WORD = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class Wording:
    """Words of a licence or notice, the places of those that identify it, the length coverage refers to, and what rules texts out."""

    licence: str
    words: list[str]
    marked: list[int]
    length: int
    counts: Counter
    known: frozenset[str]
    telling: frozenset[str]


def wording(licence: str, text: str, whole: str | None = None) -> Wording:
    """Reads ``text``, where braces mark the identifying words. An excerpt's coverage is that of the ``whole``."""
    words: list[str] = []
    marked: list[int] = []
    for i, part in enumerate(re.split("[{}]", text)):
        found = [word.lower() for word in _WORD.findall(part)]
        marked += range(len(words), len(words) + len(found)) if i % 2 else []
        words += found
    length = len(_WORD.findall(whole)) if whole else len(words)
    return Wording(licence, words, marked, length, Counter(words), frozenset(words), frozenset(words[i] for i in marked))


def _may_hold(words: list[str], present: set[str], wording: Wording, coverage: float) -> bool:
    """Whether ``words`` have the identifying words and enough of the others, in any order."""
    need = coverage * len(wording.words)
    if len(words) < need or not wording.telling <= present:
        return False
    if len(present & wording.known) < need - (len(wording.words) - len(wording.known)):
        return False
    here = Counter(word for word in words if word in wording.known)
    return sum(min(count, wording.counts[word]) for word, count in here.items()) >= need


# Passages that a close relative's text lacks.
_TELLING = {
    "BSD-3-Clause": r"endorse or promote products derived from this software",
    "BSD-4-Clause": r"All advertising materials mentioning features or use of this software",
    "GPL-3.0": r"Use with the GNU Affero General Public License",
}
_OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted",
}
_GNU = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def known_wordings() -> list[Wording]:
    """Whole texts, openings and notices of common licences, one licence and version each."""
    folder = files("tallyhouse.llm") / "licence_texts"
    texts = {entry.name.removesuffix(".txt"): re.sub("[{}]", " ", entry.read_text("utf-8")) for entry in folder.iterdir()}
    found = [
        wording(name, text.replace(_TELLING[name], f"{{{_TELLING[name]}}}") if name in _TELLING else text)
        for name, text in sorted(texts.items())
    ]
    # The opening alone leaves open which BSD licence follows.
    found += [wording(name, text, texts.get(name, texts["BSD-2-Clause"])) for name, text in _OPENINGS.items()]
    found += [
        wording("MIT notice", "Released under the {MIT} License"),
        wording("ISC", "Released under the {ISC} License"),
        wording("BSD", "Released under the {BSD} License"),
        wording("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    ]
    for clauses in "234":
        found.append(wording(f"BSD-{clauses}-Clause", f"Released under the {{BSD {clauses}-Clause}} License"))
        found.append(wording(f"BSD-{clauses}-Clause", f"Released under the {{{clauses}-Clause BSD}} License"))
    for version in ("1.1", "2.0"):
        found.append(wording(f"MPL-{version}", f"Licensed under the {{Mozilla}} Public License, Version {{{version}}}"))
    found.append(
        wording("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}")
    )
    for name, kind, version in _GNU:
        found.append(wording(name, f"This work is licensed under the {{GNU {kind} Public License}}, version {{{version}}}"))
        found.append(
            wording(
                name,
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{{GNU {kind} Public License}} as published by the Free Software Foundation, either version "
                f"{{{version}}} of the License, or (at your option) any later version",
            )
        )
        # The short name and version, as lists of dependencies give them.
        found.append(wording(name, f"{{GNU {kind} Public License v{version}}}"))
        found.append(wording(name, f"{{GNU {kind} Public License ({name.split('-')[0]}), version {version}}}"))
    for short, long in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{version}"
            found.append(wording(name, f"Licensed under {{CC {short} {version}}}"))
            found.append(
                wording(name, f"This work is licensed under a {{Creative Commons {long} {version}}} International License")
            )
    names = sorted({*texts, *(known.licence for known in found if re.search(r"-\d", known.licence))})
    return found + [wording(name, f"{{SPDX-License-Identifier: {name}}}") for name in names]


_FOUND = StructType(
    [
        StructField("licence", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("coverage", DoubleType()),
    ]
)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [i]
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[str], wording: list[str]) -> list[tuple[int, int]]:
    """Partners of equal words in ``text`` and ``wording``, both in order."""
    partners: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            partners.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            partners.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(wording[b:b_end])
        places = {word: i for i, word in enumerate(text[a:a_end], a) if here[word] == 1}
        anchors = _longest_rising(
            [(i, places[word]) for i, word in enumerate(wording[b:b_end], b) if there[word] == 1 and word in places]
        )
        if anchors:
            for at_wording, at_text in anchors:
                partners.append((at_text, at_wording))
                gaps.append((a, at_text, b, at_wording))
                a, b = at_text + 1, at_wording + 1
            gaps.append((a, a_end, b, b_end))
    return sorted(partners)


def _identified(partners: list[tuple[int, int]], wording: Wording) -> list[int]:
    """Places of the identifying words in the text; none if one is missing or a foreign word lies between them."""
    if not wording.marked:
        return [here for here, _ in partners]
    place = {there: here for here, there in partners}
    if not all(there in place for there in wording.marked):
        return []
    own, marked = set(place.values()), [place[there] for there in wording.marked]
    return marked if all(i in own for i in range(marked[0], marked[-1] + 1)) else []


def find_wording(words: list[str], wording: Wording, coverage: float) -> list[tuple[list[int], list[int]]]:
    """Every place where ``words`` hold the wording.

    Gives the places of all partners and of the identifying words. Only stretches with enough of the wording's words are
    aligned. A stretch is half as long again as the wording, so words may have
    been put in.
    """
    known, need = wording.known, coverage * len(wording.words)
    hits = [i for i, word in enumerate(words) if word in known]
    span = len(wording.words) * 3 // 2
    found, i = [], 0
    while i < len(hits):
        last, step = bisect_left(hits, hits[i] + span), 1
        if last - i >= need:
            partners = align(words[hits[i] : hits[i] + span], wording.words)
            marked = _identified(partners, wording) if len(partners) >= need else []
            if marked:
                used = [hits[i] + here for here, _ in partners]
                found.append((used, [hits[i] + here for here in marked]))
                i = bisect_left(hits, used[-1] + 1)
                continue
            # Each further word adds one partner at most; a quarter allows for alignments that aren't the longest.
            step = max(1, int(need - len(partners)) // 4)
        i += step
    return found


def find_notices(words: list[str], wordings: list[Wording], coverage: float) -> list[tuple[str, int, int, float]]:
    """Licence, first and last word, and coverage of all notices in ``words``.

    A notice whose identifying words mostly belong to a longer one is a part or a relative of it, and left out.
    """
    present = set(words)
    found = [
        (wording, *place)
        for wording in wordings
        if _may_hold(words, present, wording, coverage)
        for place in find_wording(words, wording, coverage)
    ]
    kept: list[tuple[Wording, set[int]]] = []
    for wording, used, marked in sorted(found, key=lambda notice: (-len(notice[1]), len(notice[0].words))):
        if all(2 * len(others.intersection(marked)) <= len(marked) for _, others in kept):
            kept.append((wording, set(used)))
    notices = [(wording.licence, min(used), max(used), len(used) / wording.length) for wording, used in kept]
    return sorted(notices, key=lambda notice: notice[1])


def _finder(wordings: list[Wording], coverage: float):
    @F.arrow_udf(ArrayType(_FOUND))
    def notices(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = find_notices([word.lower() for word in _WORD.findall(text or "")], wordings, coverage)
            places = [match.span() for match in _WORD.finditer(text)] if found else []
            rows.append(
                [
                    {"licence": name, "start": places[first][0], "end": places[last][1], "coverage": share}
                    for name, first, last, share in found
                ]
            )
        kind = pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    return notices


def scan_licences(
    docs: DataFrame, wordings: list[Wording] | None = None, coverage: float = 0.8, text_col: str = "text"
) -> DataFrame:
    """Returns ``document`` (the row as it came) and its ``notices``.

    A notice has the licence's name, its place in characters (end exclusive) and
    the share of the licence text or notice that was found. Without ``wordings``,
    all known ones are looked for. Case and punctuation don't count. NULL and
    empty texts have none; repeated rows are scanned one by one; an empty table
    gives no rows.
    """
    finder = _finder(known_wordings() if wordings is None else wordings, coverage)
    return docs.select(F.struct("*").alias("document"), finder(F.col(text_col)).alias("notices"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and coverage."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("document.doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")
