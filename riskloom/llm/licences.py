"""Licence detection by sentence rules.

Known licence sentences have identifiers. They are found in a text whatever its case, line
breaks, punctuation and comment marks, and the sequence of identifiers is matched against the
rules, longest first: a notice is one sentence, a licence text several in their order. SPDX
lines name their licences themselves.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_batches

# Names that notices give to licences. The notation is that of SENTENCES.
NAMES = {
    "Apache-2.0": ["Apache [Software] License [Version|v] 2 [0]", "Apache 2 [0] [License]", "Apache v2 [0] [License]",
                   "Apache License v2 [0]"],
    "MIT": ["MIT [Expat] License|Licence", "MIT X11 License|Licence", "Expat License|Licence"],
    "BSD-2-Clause": ["BSD 2 Clause [License]", "2 Clause BSD [License]", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3 Clause [License]", "3 Clause BSD [License]", "New BSD License", "Modified BSD License",
                     "Revised BSD License"],
    "ISC": ["ISC License|Licence"],
    "MPL-1.1": ["Mozilla Public License [Version|v] 1.1", "MPL [Version|v] 1.1"],
    "MPL-2.0": ["Mozilla Public License [Version|v] 2.0", "Mozilla Public License v2 [0]", "MPL [Version|v] 2 [0]", "MPL v2 [0]"],
    "EPL-1.0": ["Eclipse Public License [Version|v] 1.0", "Eclipse Public License v1 [0]"],
    "EPL-2.0": ["Eclipse Public License [Version|v] 2.0", "Eclipse Public License v2 [0]"],
    "BSL-1.0": ["Boost Software License [Version|v] 1.0"],
    "Zlib": ["zlib [libpng] License"],
    "Unlicense": ["Unlicense [License]"],
    "CC0-1.0": ["CC0 [1.0] [Universal]", "Creative Commons Zero [v1|1] [0] [Universal]", "Creative Commons CC0 [1.0] [Universal]"],
}
# GNU licences: name, short name, version and date of the text.
GNU = [
    ("General Public License", "GPL", "2", "June 1991"),
    ("General Public License", "GPL", "3", "29 June 2007"),
    ("Library|Lesser General Public License", "LGPL", "2", "June 1991"),
    ("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    ("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    ("Affero General Public License", "AGPL", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution Share|ShareAlike [Alike]", "BY-ND": "Attribution No|NoDerivatives|NoDerivs [Derivatives|Derivs]",
    "BY-NC": "Attribution Non|NonCommercial [Commercial]",
    "BY-NC-SA": "Attribution Non|NonCommercial [Commercial] Share|ShareAlike [Alike]",
    "BY-NC-ND": "Attribution Non|NonCommercial [Commercial] No|NoDerivatives|NoDerivs [Derivatives|Derivs]",
}
# Sentences of well-known licence notices and texts, by identifier, some with several wordings.
# "[...]" may be missing, "a|b" is either word, and other words may stand in place of "<...>".
SENTENCES: dict[str, str | list[str]] = {
    "apache-2-you-may": "you may not use this file except in compliance with the License",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-title": "Apache License Version 2.0 January 2004",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice [(including the next paragraph)] shall be "
                     "included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement: This product includes software developed by <the organization>",
    "bsd-names": "Neither the name of <the copyright holder> nor the names of <its> contributors may be "
                 "used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name|names of <the author> may not be used to endorse or promote products derived from this "
                  "software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee "
                  "is hereby granted",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license",
    "unlicense-release": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "To the extent possible under law, <the author> waived|dedicated all copyright and related or|and neighboring rights to",
    "cc0-title": "CC0 1.0 Universal",
    "mpl-2-title": "Mozilla Public License Version 2.0 1. Definitions",
}
# Licence and the sentences that show it, in order.
RULES = [
    ("Apache-2.0", ["Apache-2.0-notice", "apache-2-you-may", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-release"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
]


def _gnu_notices() -> None:
    """Add names, program headers and text titles of the GNU licences."""
    for name, short, version, date in GNU:
        licence = f"{short}-{version if '.' in version else version + '.0'}"
        number = version if "." in version else f"{version} [0]"
        NAMES[licence] = [
            f"[GNU] {name} [{short}] [Version|v] {number}", f"[GNU] {name} [{short}] v{number}",
            f"[GNU] {short} [Version|v] {number}", f"[GNU] {short} v{number}", f"[GNU] {short}v{number}",
            f"Version {number} of the GNU {name}"]
        terms = "free software you can redistribute it and/or modify it under the terms of"
        later = "[or at your option any later version]"
        SENTENCES[f"{licence}-program"] = [
            f"{terms} the GNU {name} as published by the Free Software Foundation [either] version {number} [only] [of the License] {later}",
            f"{terms} the GNU {name} version {number} [only] {later} as published by the Free Software Foundation {later}",
            f"{terms} version {number} of the GNU {name} as published by the Free Software Foundation"]
        SENTENCES[f"{licence}-title"] = f"GNU {name} Version {version} {date}"
        RULES.extend([(licence, [f"{licence}-program"]), (licence, [f"{licence}-title"])])


def _notices() -> None:
    """Add a notice for every licence that has a name."""
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            NAMES[f"CC-{kind}-{version}"] = [
                f"CC {kind} {version}", f"Creative Commons {kind} {version}",
                f"Creative Commons [CC] {name} [CC {kind}] [License] {version} [International|Unported|Generic] [Public]"]
    for licence, names in NAMES.items():
        SENTENCES[f"{licence}-notice"] = [
            "licensed|licenced|released|distributed|available|published|provided|covered|subject under|by|to [either] [of] [the] [terms] "
            f"[and] [conditions] [of] [the|a|an] {name} [License|Licence] [the License]" for name in names]
        RULES.append((licence, [f"{licence}-notice"]))
    SENTENCES["MIT-notice"].append("licensed|licenced|released under [either] [of] [the] MIT")


_gnu_notices()
_notices()

WORD = re.compile(r"\w+")
TOKEN = re.compile(r"[\[\]<>]|\w+(?:\|\w+)*")
# What may stand between two sentences of a rule: punctuation, enumeration such as "1." or "(b)", comment marks.
BETWEEN = re.compile(r"\W*(?:\w{1,3}\W+)*")
# What may stand between the licence that a notice names and "or" with a further one: also a remark in brackets.
ASIDE = re.compile(r"[^\w(]{0,12}(?:\([^()]{0,200}\)\W{0,12})?")
# Short names that only stand beside another licence; without a version, the first one is meant.
SHORT_NAMES = {"MIT": ["MIT"], "GPL-1.0": ["[GNU] GPL"], "LGPL-2.0": ["[GNU] LGPL"]}
# A notice that says the opposite, with up to three words before the known sentence begins.
NEGATED = re.compile(r"(?:\b(?:not|never|neither|nor|cannot|no longer)|n['’]t)(?:[^\w.;:!?]+\w+){0,3}[^\w.;:!?]+\Z")
# The subject of a notice, which belongs to its sentence.
SUBJECT = re.compile(r"\b(?:this|the)(?:[^\w.;:!?]+\w+){1,4}[^\w.;:!?]+(?:is|are)\s+\Z")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t(]*(\w(?:[\w.+:-]*[\w+])?(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+\w(?:[\w.+:-]*[\w+])?)*)", re.I)


def lowered(text: str) -> str:
    """The text in lower case, every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def sentence_pattern(wording: str) -> tuple[re.Pattern, frozenset[str]]:
    """A pattern for lower-case texts, and the words that every match holds."""
    pattern, needed, optional, example = "", set(), False, False
    for token in TOKEN.findall(wording.lower()):
        if token in "[]":
            optional = token == "["
            pattern += "(?:" if optional else ")?"
        elif token in "<>":
            example = token == "<"
            pattern += r"(?:\W+\w+){1,20}?" if example else ""
        elif not example:
            pattern += (r"\W+" if pattern else "") + f"(?:{token})"
            needed |= set() if optional or "|" in token else {token}
    # A number at the end doesn't go on: "2" isn't "2.1".
    return re.compile(rf"(?<!\w)(?<!\bnot ){pattern}(?!\w|\.\d)"), frozenset(needed)


def spdx_licences(expression: str) -> list[str]:
    """The licences of an SPDX expression, named as in RULES: without exceptions and "or later"."""
    known = {licence.lower(): licence for licence, _ in RULES}
    parts = re.sub(r"(?i)\bWITH\b[ \t(]+\S+", "", expression)
    names = [re.sub(r"(?i)(-only|-or-later|\+)$", "", part) for part in re.split(r"[ \t()]+", parts)]
    return [known.get(name.lower(), name) for name in names if name and name.upper() not in ("AND", "OR")]


class LicenceScanner:
    """Finds licences by ``sentences`` (identifier to wordings) and ``rules`` (licence, identifiers in order)."""

    def __init__(self, sentences: dict[str, str | list[str]], rules: list[tuple[str, list[str]]]):
        self.known = [
            (name, *sentence_pattern(wording)) for name, wordings in sentences.items()
            for wording in ([wordings] if isinstance(wordings, str) else wordings)]
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))
        self.names = [(licence, sentence_pattern(f"and|or [or] [at] [your] [option] [under] [the] {name}")[0])
                      for names in (NAMES, SHORT_NAMES) for licence, wordings in names.items() for name in wordings]

    def sentences(self, low: str) -> list[tuple[str, int, int]]:
        """Identifier and place of each known sentence; of overlapping ones the first, then the longest."""
        words, found = set(WORD.findall(low)), []
        for name, pattern, needed in self.known:
            if needed <= words:
                found += [(m.start(), -m.end(), name) for m in pattern.finditer(low)]
        kept, end = [], 0
        for start, stop, name in sorted(found):
            if start >= end and name.endswith("-notice") and NEGATED.search(low, max(end, start - 80), start):
                end = -stop
            elif start >= end:
                subject = SUBJECT.search(low, max(end, start - 80), start)
                end = -stop
                kept.append((name, subject.start() if subject else start, end))
        return kept

    def further(self, low: str, end: int) -> list[dict]:
        """Licences that a notice goes on to name after ``end``, as in "the MIT license or the GPL"."""
        found, near = [], max(0, end - 40)
        if low.rfind("(", near, end) > low.rfind(")", near, end):  # the notice ended within brackets
            end = max(end, low.find(")", end, end + 200) + 1)
        while True:
            start = ASIDE.match(low, end).end()
            named = [(m.end(), licence) for licence, pattern in self.names if (m := pattern.match(low, start))]
            if not named:
                return found
            end, licence = max(named, key=lambda name: name[0])
            found.append({"licence": licence, "start": start, "end": end})

    def scan(self, text: str | None) -> list[dict]:
        """``licence, start, end`` of every match; each sentence counts for the longest rule that fits."""
        if not text:
            return []
        low = lowered(text)
        sentences, matches, i = self.sentences(low), [], 0
        names = [name for name, _, _ in sentences]
        joined = [bool(BETWEEN.fullmatch(low, a[2], b[1])) for a, b in zip(sentences, sentences[1:])]
        while i < len(sentences):
            rule = next((r for r in self.rules if names[i:i + len(r[1])] == r[1] and all(joined[i:i + len(r[1]) - 1])), None)
            if rule:
                last = i + len(rule[1]) - 1
                matches.append({"licence": rule[0], "start": sentences[i][1], "end": sentences[last][2]})
                if names[last].endswith("-notice"):
                    matches += self.further(low, sentences[last][2])
                i = last
            i += 1
        if "spdx-license-identifier" in low:
            matches += [{"licence": licence, "start": m.start(), "end": m.end()}
                        for m in SPDX.finditer(text) for licence in spdx_licences(m[1])]
            matches.sort(key=lambda match: match["start"])
        return matches


def scan_licences(df: DataFrame, id_col: str, text_col: str, sentences: dict[str, str | list[str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``id, licences, matches`` for every row: distinct licences in order of name, and where they were found.

    Null texts and texts without a match have empty lists."""

    def start():
        scanner = LicenceScanner(sentences, rules)

        def convert(batch: pa.RecordBatch) -> dict:
            matches = [scanner.scan(t.as_py()) for t in batch.column("text")]
            return {"id": batch.column("id"), "licences": [sorted({m["licence"] for m in found}) for found in matches],
                    "matches": matches}
        return convert

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, start, "id long, licences array<string>, matches array<struct<licence:string,start:int,end:int>>")
