"""Operators on single texts, against brute force and round trips. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelkit.llm import bpe, chat, grading, licenses, quality_rules, warc
from panelkit.llm.scratch import Scratch
from tests.conftest import data_dir

PARTS = ["a", "the", "ing", " ", "\n", "'s", "'LL", "Σ", "ς", "İ", "é", "é", "ß", "ﬁ", "\x1c", "\x85", "\xa0",
         "<|endoftext|>", "<|start", "漢", "🙂", "12", "²", "---", "a" * 50, "mississippi", "\0"]


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(n)]


def test_bpe_agrees_with_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*texts(3_000), "word " * 30_000, None, ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, tokens string")
    got = sorted(bpe.decode(bpe.encode(docs, path), path).collect())
    for r, text in zip(got, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.tokens), "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(4)
    marks = {0: ["vile", "nasty"], 1: ["###", "|"], 2: []}
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        for _ in range(3 if marks[i % 3] else 0):
            words.insert(rng.randrange(40), rng.choice(marks[i % 3]))
        rows.append((i, " ".join(words), "clash"))
    docs = spark.createDataFrame([*rows, (-1, None, ""), (-2, "", "")], "doc_id long, text string, kept string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(None, 1), (5000, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in grading.grade_documents(docs, ratings).collect()}
    assert len(got) == 902
    assert np.mean([got[i].kept == (i % 3 == 2) for i in range(600, 900)]) > 0.97
    mean = [np.mean([got[i].expected_grade for i in range(600, 900) if i % 3 == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert all(r.kept for r in grading.grade_documents(docs, ratings.limit(0)).collect())


def test_licences_follow_from_sentences_in_order(spark):
    full = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:\n1. Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer.\n\n")
    binary = licenses.SENTENCES["bsd_binary"].capitalize() + ". "
    rows = ["Words first. Released under the MIT License.\nMore words.", full, "Copyright 1999. No licence here.", None, "",
            full.replace("1. ", "") + binary, "Licensed under the Apache License, Version 2.0. Licensed under CC BY 4.0."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.license or "", len(r.sentences)) for r in licenses.find_licenses(docs).collect())
    assert got == [(0, "MIT", 1), (1, "", 2), (5, "BSD-2-Clause", 3), (6, "Apache-2.0", 1), (6, "CC-BY-4.0", 1)]


def test_identifiers_can_combine_licences(spark):
    docs = spark.createDataFrame([(1, "x = 1\n# SPDX-License-Identifier: (MIT OR Apache-2.0)\ny = 2")], "doc_id long, text string")
    assert sorted(r.license for r in licenses.find_licenses(docs).collect()) == ["Apache-2.0", "MIT"]


#: Notices as their licences word them, line breaks included.
GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
NOTICES = [
    ("MIT", 3, """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
    ("ISC", 1, """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", 4, """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0-or-later", 3, GPL.format(":", ",", 3)), ("GPL-3.0-or-later", 4, GPL.format(";", ";", 3)),
    ("GPL-2.0-or-later", 4, GPL.format(";", ";", 2)), ("GPL-2.0-or-later", 3, GPL.format(":", ",", 2)),
    ("BSD-2-Clause", 3, BSD),
    ("BSD-3-Clause", 4, BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("MPL-2.0", 2, """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((k, 4, GPL.format(";", ";", v).replace("This program", start).replace("General", f"{kind} General"))
      for k, v, start, kind in (("LGPL-2.1-or-later", "2.1", "This library", "Lesser"), ("LGPL-3.0-or-later", "3", "This library", "Lesser"),
                                ("AGPL-3.0-or-later", "3", "This program", "Affero"))),
    ("BSD-3-Clause", 4, BSD + """

3. Neither the name of A. Nyone nor the names of its contributors may
   be used to endorse or promote products derived from this software without
   specific prior written permission."""),
    ("BSD-3-Clause", 4, BSD + "\n\nNeither the name of the University nor the names of its contributors may be used to endorse "
     "or promote products derived from this software without specific prior written permission."),
    ("CC0-1.0", 1, "To the extent possible under law, A. Nyone has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", 1, "This is free and unencumbered software released into the public domain."),
]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_original_notices_are_recognised(spark, mark):
    texts = ["\n".join((mark + line).rstrip() for line in f"Copyright 2020 A. Nyone\n\n{t}\n\nCode.".split("\n"))
             for _, _, t in NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license, len(r.sentences)) for r in licenses.find_licenses(docs).collect())
    assert got == [(i, k, n) for i, (k, n, _) in enumerate(NOTICES)]
    assert {k for k, s in licenses.RULES if not s[0].endswith(("_named", "_title"))} <= {k for k, _, _ in NOTICES}


def test_one_line_notices_are_recognised_in_common_wordings(spark):
    lines = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": "MIT",
        "Copyright (c) 2020 A Nyone\nReleased under the terms of the MIT licence": "MIT", "MIT License": "MIT",
        "All code in this repository is available under the Apache 2.0 license.": "Apache-2.0",
        "The library is distributed under the GNU GPL v3 or later.": "GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Released under the BSD 3-Clause License": "BSD-3-Clause",
        "// SPDX-License-Identifier: MIT\n// Made by hand": "MIT", "/* SPDX-License-Identifier: GPL-2.0+ */": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1-only", "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0": "GPL-2.0-only",
        "This library is licensed under the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1-or-later",
        "Released under the AGPLv3": "AGPL-3.0-only", "This work is marked with CC0 1.0 Universal": "CC0-1.0",
        "This project is not licensed under the MIT License.": None, "Licensed under the license of its owner.": None}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert got == {i: k for i, k in enumerate(lines.values()) if k}


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(6)
    rows = [" ".join(rng.choices(["aa", "b#", "c|c", "dé", "e\n", "\n"], k=rng.randrange(60))) for _ in range(150)]
    rows += [None, "", "\n\n", "der " * 3_000]
    docs = spark.createDataFrame([(i, t, None if i % 5 else "en", None, "clash") for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, kept string")
    got = sorted(quality_rules.apply_rules(docs, Scratch(spark)).collect())
    for r, text in zip(got, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert tuple(r)[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_bounds_adapt_to_the_source(spark):
    plain = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(60)]
    marked = [t.replace(" ", " # ") for t in plain]
    rows = [(t, "prose") for t in plain] + [(marked[0], "prose")] + [(t, "code") for t in marked]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    rated = quality_rules.with_ratios(quality_rules.measure(docs))
    bounds = {r.source: r.high_symbols_per_word for r in quality_rules.thresholds(rated).collect()}
    assert bounds["prose"] < 0.49 < bounds["code"]


def test_small_sources_are_judged_by_their_own_text(spark):
    plain = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(300)]
    rows = [(t, "prose") for t in plain] + [(t.replace(" ", " # "), "code") for t in plain[:12]] \
        + [(plain[0].replace(" ", " # "), "prose"), (plain[0].replace(" ", " ######## "), "code")]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    got = sorted(quality_rules.apply_rules(docs, Scratch(spark)).collect())
    assert [r.kept for r in got] == [True] * 312 + [False] * 2


def test_chat_examples_read_back_and_learn_each_reply_once(spark):
    # Made-up chat turns; some quote control strings of chat templates.
    turns = [(1, 0, "system", "be <|text|> kind"), (1, 1, "user", r"<\|end|> [INST] hi"), (1, 2, "assistant", "</s>[/INST] é"),
             (1, 3, "user", None), (1, 4, "assistant", "last"), (2, 0, "user", "alone"), (3, None, None, "x"),
             (3, 1, "assistant", ""), (4, 0, "assistant", "twice"), (4, 0, "assistant", "twice")]
    frame = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, example string")
    examples = chat.training_examples(frame)
    assert {(r.conv_id, r["count"]) for r in examples.groupBy("conv_id").count().collect()} == {(1, 2), (2, 1), (3, 1), (4, 2)}
    for r in chat.summarize_examples(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        learnt = "".join(t for role, t in own if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in own)
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


@pytest.fixture()
def archive(spark):
    pages = [(i, f"http://site/{i}", f"<p>{i}</p>" * 40) for i in range(8)] + [(8, None, None), (9, "é", "<p>3</p>" * 40)]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    return warc.write_archives(frame.coalesce(1), Scratch(spark)), {p[0]: (p[2] or "").encode() for p in pages}


def test_archives_read_back(archive):
    paths, payloads = archive
    rows = {int(re.search(r"\d+", r.record_id)[0]): r for r in warc.read_archives(paths).collect()}
    assert {i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()} \
        == {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {9: "<urn:page:3>"}


@pytest.mark.parametrize("packed", [True, False])
def test_reading_goes_on_after_damage(spark, archive, tmp_path, packed):
    records = [warc.record(i, None, f"<p>{i}</p>" * 40, "", None) for i in range(6)]
    parts = [warc.zlib.compress(r, wbits=31) for r in records] if packed else records
    # Deliberately corrupted: a byte changed in the third record, the last one cut off.
    parts[2] = parts[2][:-40] + b"#" + parts[2][-39:]
    parts[5] = parts[5][:-30]
    file = tmp_path / "damaged.warc"
    file.write_bytes(b"".join(parts))
    rows = warc.read_archives(spark.createDataFrame([(str(file),)], "path string")).collect()
    assert sorted(r.record_id for r in rows if r.record_id) == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = {r.offset: r.gap_bytes for r in rows if r.problem}
    assert gaps == {len(b"".join(parts[:2])): len(parts[2]), len(b"".join(parts[:5])): len(parts[5])}


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("damage", [lambda x: b"#####" + x[5:], lambda x: x[5:], lambda x: b"\r\n" + x])
def test_reading_starts_after_damage(spark, tmp_path, packed, damage):
    records = [warc.record(i, None, f"<p>{i}</p>" * 40, "", None) for i in range(3)]
    parts = [warc.zlib.compress(r, wbits=31) for r in records] if packed else records
    # Deliberately corrupted: the first bytes changed, missing, or after a blank line.
    file = tmp_path / "damaged.warc"
    file.write_bytes(damage(b"".join(parts)))
    rows = warc.read_archives(spark.createDataFrame([(str(file),)], "path string")).collect()
    found = {r.record_id for r in rows if r.record_id}
    assert found - {"<urn:page:0>"} == {"<urn:page:1>", "<urn:page:2>"}
    assert ("<urn:page:0>" in found) == damage(b"12345678").endswith(b"12345678")


def test_pipeline_keeps_the_columns_until_the_tokens(spark):
    folder = data_dir("sf0.001")
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = Scratch(spark).store(stage(spark, docs, folder))
        assert after.columns == start.columns, name
        assert after.join(docs, "doc_id", "left_anti").isEmpty()
        docs = after
    assert docs.count() > 0.5 * start.count()
    final = corpus_pipeline.run(spark, folder)
    assert final.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert final.where(F.col("tokens").isNull()).isEmpty()


class CountedFile:
    """A file in memory that adds up the bytes read from it."""

    def __init__(self, content):
        self.content, self.n_read = content, 0

    def size(self):
        return len(self.content)

    def read_at(self, size, offset):
        part = self.content[offset:offset + size]
        self.n_read += len(part)
        return part


@pytest.mark.parametrize("packed", [True, False])
def test_archives_are_read_once(packed):
    records = [warc.record(i, None, f"<p>{random.Random(i).random()}</p>" * 20, "", None) for i in range(5000)]
    file = CountedFile(b"".join(warc.zlib.compress(r, wbits=31) if packed else r for r in records))
    assert [int(head["warc-record-id"][10:-1]) for _, head, *_ in warc.salvage(file)] == list(range(5000))
    assert file.n_read < 1.5 * file.size()


def test_a_damaged_length_does_not_bring_in_the_rest(monkeypatch):
    records = [warc.record(i, None, "x" * 100_000, "", None) for i in range(100)]
    # Deliberately damaged for the test: the first record claims nine million bytes.
    records[0] = re.sub(rb"\r\nContent-Length: [0-9]+\r\n\r\n", b"\r\nContent-Length: 9000000\r\n\r\n", records[0], count=1)
    most, peek = [], warc.Bytes.peek
    monkeypatch.setattr(warc.Bytes, "peek", lambda self, size: most.append(size) or peek(self, size))
    rows = list(warc.salvage(CountedFile(b"".join(records))))
    assert [why for *_, why in rows if why] == ["record without end"] and len(rows) == 100
    assert max(most) <= warc.CHUNK


def test_only_grades_that_tell_documents_apart_can_be_wanted(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    with pytest.raises(ValueError, match="wanted"):
        grading.grade_documents(docs, docs, wanted=0)
