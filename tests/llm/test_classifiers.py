import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_id, licences, quality, toxicity

rng = random.Random(11)
WORDS = [a + b for a in ("ba", "ri", "tol", "mun") for b in ("ka", "len", "os", "ti", "dur")]


def prose(n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth holds invented insults, every fifth is a row of symbols."""
    rows = []
    for i in range(400):
        text = prose()
        if i % 4 == 0:
            text += " " + " ".join(rng.choice(["grobnik", "zlurp"]) for _ in range(1 + i % 5))
        if i % 5 == 0:
            text = " ".join(w + "%%%" for w in text.split())
        rows.append((i, text, f"s{i % 3}", "en", int(i % 4 == 0), int(i % 5 != 0)))
    rows += [(1000, None, None, None, None, None), (1001, "", "s1", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int, good int")


def test_severity_marks_unseen_toxic_texts_and_leaves_the_others(labelled):
    known = labelled.where("doc_id % 3 <> 1").select("doc_id", "toxic")
    model = toxicity.fit_severity(labelled, known, "doc_id", "text", "toxic")
    assert set(model.weights) == {"grobnik", "zlurp"} and model.thresholds == sorted(model.thresholds)
    graded = toxicity.grade_documents(labelled.withColumn("severity", F.lit("clash")), "doc_id", "text", model)
    rows = {r.id: r for r in graded.collect()}
    assert len(rows) == 402
    assert all(rows[i].toxic == (i % 4 == 0) for i in range(400))
    assert not rows[1000].toxic and rows[1000].severity == rows[1001].severity
    assert model.exceed("grobnik " * 9)[-1] > model.exceed("grobnik")[-1]


def test_without_labels_nothing_is_rejected(labelled):
    none = labelled.limit(0)
    assert toxicity.fit_severity(labelled, none, "doc_id", "text", "toxic") is None
    assert toxicity.grade_documents(labelled, "doc_id", "text", None).where("toxic").count() == 0
    model = quality.fit_quality(labelled, none, "doc_id", "text", "source", "lang", "good")
    assert model is None
    assert quality.score_documents(labelled, "doc_id", "text", "source", "lang", None).where("accepted").count() == 402


def test_quality_is_right_on_held_out_documents(labelled):
    known = labelled.where("doc_id % 3 <> 1").select("doc_id", "good")
    model = quality.fit_quality(labelled, known, "doc_id", "text", "source", "lang", "good")
    rows = quality.score_documents(labelled, "doc_id", "text", "source", "lang", model).collect()
    unseen = [r for r in rows if r.id % 3 == 1 and r.id < 400]
    assert len(rows) == 402
    assert sum(r.accepted == (r.id % 5 != 0) for r in unseen) >= 0.97 * len(unseen)


def test_every_source_of_a_large_table_counts_for_quality(spark):
    """Made-up documents: 100 small sources without labels hold only rows of symbols."""
    def varied():
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(20)) + "."

    rows = [(i, varied(), "mostly bad" if i % 10 == 0 or i % 50 == 1 else f"s{i % 3}") for i in range(12000)]
    rows = [(i, " ".join(w + "%%%" for w in text.split()) if i % 5 == 0 else text, source) for i, text, source in rows]
    rows += [(20000 + i, " ".join(w + "%%%" for w in varied().split()), f"small{i % 100}") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    known = documents.where("doc_id < 1000").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("good"))
    model = quality.fit_quality(documents, known, "doc_id", "text", "source", "lang", "good")
    same = [(i, rows[2][1], f"small{i}") for i in range(100)] + [(100, rows[2][1], "never seen")]
    probes = spark.createDataFrame(same, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    found = {r.id: r.quality for r in quality.score_documents(probes, "doc_id", "text", "source", "lang", model).collect()}
    assert all(found[i] < found[100] - 1e-9 for i in range(100))


def test_languages_of_mixed_and_odd_texts(spark):
    other = ["schnell", "wachsen", "dreizehn", "zwischen"]
    rows = [(i, prose() if i % 2 else " ".join(rng.choice(other) for _ in range(40)), "aa" if i % 2 else "bb") for i in range(60)]
    rows += [(60, "мир " * 30, "cc"), (61, None, "aa"), (62, "12 !?", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(texts, "doc_id", "text", "lang")
    found = {r.id: r for r in language_id.label_languages(texts, "doc_id", "text", model).collect()}
    assert all(found[i].lang == lang for i, text, lang in rows if text and lang)
    assert found[61].lang == found[62].lang == "und" and found[61].score == 0 and found[62].spans == []
    first, second = prose(40), " ".join(other * 5)
    lang, score, spans = model.label(f"{first} {second}")
    assert lang == "aa" and 0.5 < score < 1
    assert [(s["lang"], s["start"]) for s in spans] == [("aa", 0), ("bb", len(first) + 1)]
    unknown = language_id.fit_languages(texts.limit(0), "doc_id", "text", "lang")
    assert unknown.label("ba ri")[0] == "und"


def test_licences_are_found_by_their_sentences_in_order(documents):
    sentences = licences.SENTENCES
    texts = [
        None, "", "The permission to redistribute is under review.",
        "Prose.\nLicensed under the Apache License, Version 2.0.",
        f"{sentences['mit-grant']}:\n\n{sentences['mit-condition']}.".replace("software and", "software\nand"),
        ". ".join(sentences[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")),
        f"{sentences['bsd-grant']}:\n1. {sentences['bsd-source']}.\n2. {sentences['bsd-binary']}.\n3. {sentences['bsd-names']}.",
        f"{sentences['mit-condition']}. {sentences['mit-grant']}.",
        "released under the MIT license! Licensed under CC BY-NC 4.0.",
    ]
    found = {r.id: r for r in licences.scan_licences(documents(texts), "doc_id", "text").collect()}
    assert [found[i].licences for i in range(len(texts))] == [
        [], [], [], ["Apache-2.0"], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], ["CC-BY-NC-4.0", "MIT"]]
    match = found[3].matches[0]
    assert texts[3][match.start:match.end] == "Licensed under the Apache License, Version 2.0"


@pytest.mark.parametrize("text, expected", [
    ("""# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0""", ["Apache-2.0"]),
    (""" * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""", ["GPL-2.0"]),
    (""" * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""", ["LGPL-2.1"]),
    ("""This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""", ["AGPL-3.0"]),
    ("""/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""", ["MPL-2.0"]),
    ("""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""", ["ISC"]),
    ("""To the extent possible under law, the author(s) have waived all copyright and
related or neighboring rights to this work.""", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("""Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
    * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
    * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.""", ["BSD-3-Clause"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT", ["GPL-2.0", "MIT"]),
    ("This code is not licensed under the MIT License.", []),
    ("It was never released under the MIT License.", []),
    ("The tool isn't yet being distributed under the Apache License 2.0.", []),
    ("It is not finished. Released under the MIT License.", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("""Licensed under either of
 * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)
 * or the MIT license""", ["Apache-2.0", "MIT"]),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT", "GPL-1.0"]),
    ("Released under the MIT License and documented in the wiki.", ["MIT"]),
])
def test_official_headers_are_found_as_they_stand(text, expected):
    matches = licences.LicenceScanner(licences.SENTENCES, licences.RULES).scan(f"Some prose.\n{text}\nMore prose.")
    assert [m["licence"] for m in matches] == expected
    if expected == ["Apache-2.0"]:
        assert matches[0]["end"] - matches[0]["start"] > 150
