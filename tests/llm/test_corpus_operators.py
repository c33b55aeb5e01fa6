"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included.
All texts, pages and vectors here are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from attriflow.llm import vector_search, web_archive
from attriflow.llm.decontamination import benchmark_overlap
from attriflow.llm.language_id import fit_languages, identify_languages
from attriflow.llm.licences import RULES, SENTENCES, find_licences
from attriflow.llm.near_duplicates import near_duplicates, shingle_set, shingle_sets
from attriflow.llm.quality import fit_quality, score_quality
from attriflow.llm.repeated_passages import repeated_passages, without_ranges
from attriflow.llm.samples import is_held_out
from attriflow.llm.subwords import PieceTransducer, encode_texts, read_model
from attriflow.llm.url_filter import canonical_url, judge_urls

DOCS = "doc_id long, text string, lang string, id string, node int, start int"


def documents(spark, texts, langs=None):
    """A table with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs and langs[i], "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def sentences(random_source, words, length=60):
    return " ".join(random_source.choice(words) for _ in range(length))


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n ", "one two", "One  TWO", "one two three", "A b c d e", "a b c d e"]
    for _ in range(4):
        base = sentences(r, words, r.choice([60, 200])).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(r.randint(0, len(copy) // 18)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()) for w in split]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {row["doc_id"]: row for row in near_duplicates(documents(spark, texts), shingle=4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert all(got[i]["n_shingles"] == len(s) and got[i]["kept"] == (group[i] == i) for i, s in enumerate(sets))


def test_repeated_passages_are_found_inside_paragraphs(spark):
    r = random.Random(2)
    words = [f"v{i}" for i in range(3000)]
    passage = sentences(r, words, 55)
    texts = [sentences(r, words), f"{sentences(r, words)} {passage}", None, "", f"{sentences(r, words)}\n{passage} {sentences(r, words)}", "short line\nshort line"]
    texts += ["short line\n" + sentences(r, words) for _ in range(3)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert [(row["doc_id"], row["first_id"]) for row in rows] == [(4, 1)]
    cut = without_ranges(texts[4], rows)
    assert passage not in cut and texts[4].split("\n")[0] in cut and texts[4].split()[-1] in cut
    assert without_ranges(None, None) is None and without_ranges("é b", [{"start": 0, "end": 2}]) == "b"


def test_passages_inside_paragraphs_are_whole_and_long_enough(spark):
    r = random.Random(8)
    words = [f"u{i}" for i in range(5000)]
    passage = sentences(r, words, 90).split()
    # The first text holds 40 words of the passage, too few; later ones hold 50, 60 and all.
    parts = [passage[20:60], passage, passage[15:65], passage[10:70], passage[41:90], passage[:50]]
    texts = [" ".join([sentences(r, words, 150), *part, sentences(r, words, 150)]) for part in parts]
    rows = repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    found = [(row["doc_id"], row["first_id"], texts[row["doc_id"]][row["start"] : row["end"]].split()) for row in rows]
    assert found == [(2, 1, parts[2]), (3, 1, parts[3]), (5, 1, parts[5])]


def test_benchmark_overlap_equals_brute_force(spark):
    r = random.Random(3)
    words = ["sun", "moon", "star", "sky"]
    texts = [None, "", "...", "Red-GREEN blue!"] + [sentences(r, words, r.randint(1, 120)) for _ in range(60)]
    items = [(1, sentences(r, words, 14)), (2, sentences(r, words, 11)), (3, "red green, blue"), (4, None), (5, "?!"), (1, sentences(r, words, 12))]
    tokens = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = tokens(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    got = {row["doc_id"]: row for row in benchmark_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, found = tokens(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(w[at : at + size])]
        spans = {n for s in got[i]["spans"] for n in range(s["start"], s["end"])}
        assert (got[i]["n_words"], spans, got[i]["items"]) == (len(w), hit, sorted(found))


def test_vector_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    vectors = np.random.default_rng(1).integers(-3, 4, (200, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    found = vector_search.largest_inner_products(spark.createDataFrame(rows, "key long, v array<double>"), F.col("key") % 10 == 0, "key", "v", 5).collect()
    scores = vectors @ vectors.T
    expected = {(i, k + 1, j, scores[i, j]) for i in range(0, 200, 10) for k, j in enumerate([j for j in np.lexsort((np.arange(200), -scores[i])) if j != i][:5])}
    assert {tuple(row) for row in found} == expected


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs)).join(docs, "doc_id").where(is_held_out("doc_id")).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels)).join(labels, "doc_id").where(is_held_out("doc_id")).toPandas()
    good, bad = scored[scored["quality"] == 1]["score"], scored[scored["quality"] == 0]["score"]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    odd = documents(spark, [None, "", "123 ...", "x"])
    assert [row["lang_pred"] for row in identify_languages(odd, fit_languages(docs)).orderBy("doc_id").collect()][:3] == ["und"] * 3


def test_texts_hashed_together_have_their_own_shingles():
    r = random.Random(5)
    texts = [None, "", " \n ", "a", "a b\nc d\n", "x " * 200_000, *(" ".join(r.choices("ABcdé", k=r.randrange(12))) for _ in range(300)), ""]
    for size in (1, 4):
        assert all(a.tolist() == shingle_set(t, size).tolist() for a, t in zip(shingle_sets(texts, size), texts, strict=True))


def test_subwords_equal_the_library_and_restore_texts(spark):
    r = random.Random(1)
    texts = ["", " ", "  a  b ", "tab\tand\r\nline", "\x00 😀é́ ﬁ", "</s><0x0A>", "a" * 40] + ["".join(r.choice("abcdet hin. \nöé") for _ in range(80)) for _ in range(200)]
    model = read_model()
    coder = PieceTransducer(model)
    assert all(coder.encode(t).tolist() == coder.library.encode(t) for t in texts)
    rows = encode_texts(documents(spark, [*texts, None]), model).orderBy("doc_id").collect()
    assert all(row["restored"] for row in rows[:-1]) and rows[-1]["ids"] is None and rows[-1]["n_pieces"] == 0


def test_licence_notices(spark):
    notice = " ".join(SENTENCES[s] for s in ("apache-use", "apache-copy"))[:-1] + "0\n\n" + SENTENCES["apache-basis"].replace(", software", ",\nsoftware") + "\n" + SENTENCES["apache-see"]
    texts = [None, "", "no licence here", "end\nReleased under the MIT License. More.", notice, SENTENCES["apache-see"]]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["licence"], row["n_sentences"]) for row in rows] == [(3, "MIT", 1), (4, "Apache-2.0", 4)]


def test_every_licence_rule_finds_its_notice(spark):
    rules = sorted(RULES)
    texts = ["Some text.\n\n" + "\n\n".join(SENTENCES[s] for s in RULES[rule][1]) + "\n\nMore text." for rule in rules]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["licence"], row["n_sentences"]) for row in rows] == [(i, RULES[rule][0], len(RULES[rule][1])) for i, rule in enumerate(rules)]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "MPL-2.0", "ISC", "Unlicense"} <= {row["licence"] for row in rows}


def test_licence_notices_in_source_files(spark):
    mit = "\n".join(SENTENCES[s] for s in RULES["mit-text"][1]).replace("restriction, ", "restriction,\n")
    bsd = "\n".join(SENTENCES[s] for s in ["bsd-conditions", "item-1", "bsd-source", "item-2", "bsd-binary", "item-3", "bsd-names", "bsd-warranty", "bsd-liability"])
    bsd = bsd.replace("1.\n", "1. ").replace("2.\n", "2. ").replace("3.\n", "3. ")
    texts = [
        "/*\n * Copyright (c) 2020 A. Person\n *\n * " + mit.replace("\n", "\n * ") + "\n */\nint main() {}",
        "# " + mit.replace("\n", "\n# ") + "\nimport os",
        bsd.replace("the copyright holder nor", "Example Inc. nor"),
        "// " + bsd.replace("the copyright holder nor", "the\n// Example University nor").replace("the copyright holders and", "the regents and").replace("the copyright holder or", "the regents or"),
        "#!/bin/sh\n# SPDX-License-Identifier: Apache-2.0\nset -e",
        "/* SPDX-License-Identifier: GPL-2.0+ */\n#include <stdio.h>",
        "// SPDX-License-Identifier: MIT OR Apache-2.0\r\nfn main() {}",
        "Put an SPDX-License-Identifier: line first. Neither the name of the file nor the names of its owners matter.",
    ]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id").collect()
    licences = ["MIT", "MIT", "BSD-3-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-or-later", "MIT OR Apache-2.0"]
    assert [(row["doc_id"], row["licence"]) for row in rows] == list(enumerate(licences))


def test_licence_notices_as_they_are_printed(spark):
    conditions, source, binary = (SENTENCES[s] for s in ("bsd-conditions", "bsd-source", "bsd-binary"))
    end = f"{SENTENCES['bsd-warranty']} {SENTENCES['bsd-liability']}".upper()
    texts = [
        f"Copyright (c) 2020, Someone\nAll rights reserved.\n\n{conditions}\n\n1. {source}\n\n2. {binary}\n\n{end}",
        f"{conditions}\n1. {source}\n2. {binary}\n3. {SENTENCES['bsd-names']}\n\n{end}",
        f"{conditions}\n\n* {source}\n\n* {binary}\n\n{end}",
        "Copyright 2020 Someone. All rights reserved.",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ]
    rows = find_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["licence"]) for row in rows] == list(enumerate(["BSD-2-Clause", "BSD-3-Clause", "BSD-2-Clause", "LicenseRef-all-rights-reserved", "MPL-2.0"]))


def test_url_verdicts(spark):
    urls = ["http://A.b.org/x/1", "https://www.c.net/p/?utm_source=f#top", "http://c.net/q", None, "c.net/p", "http://org", "http://b.org/x/2?y=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("http://c.net/p",), (None,), ("http://c.net/p",)], "url string")
    rules = [("org", "/", "allow"), ("b.org", "/x/", "block"), ("b.org", "/x/1", "allow")]
    rows = judge_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [(row["rule"], row["verdict"]) for row in rows] == [
        ("b.org/x/1", "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("b.org/x/", "block"),
    ]
    assert pages.select(canonical_url("url")).first()[0] == "a.b.org/x/1"


def test_archives_restore_pages(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a/\n1", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (9, "u", long + "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for name in ("a", "b"):
        web_archive.write_archive(table, f"{scratch}/{name}", shard_bytes=1500, file_bytes=700)
    rows = {row["page_id"]: row for row in web_archive.read_archive(spark, f"{scratch}/a").collect()}
    assert {i: rows[i]["payload"] for i in rows} == {i: None if i == 1 else html or "" for i, _, html in pages}
    assert [rows[1][c] for c in ("record_type", "refers_to", "payload_bytes")] == ["revisit", 2, 1200]
    files = [{f: open(f"{scratch}/{d}/{f}", "rb").read() for f in os.listdir(f"{scratch}/{d}") if f.endswith(".gz")} for d in ("a", "b")]
    assert files[0] == files[1] and len(files[0]) > 1


@pytest.mark.parametrize("operator", [near_duplicates, repeated_passages, find_licences, lambda d: identify_languages(d, fit_languages(d)), lambda d: encode_texts(d, read_model())])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, []).where("doc_id < 0")).count() == 0


def test_passages_never_lose_their_last_copy(spark):
    r = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    paragraph, passage = sentences(r, words, 400), sentences(r, words, 60)
    half = paragraph.split()
    changed = " ".join(half[:200] + passage.split() + half[200:])
    # The second document's paragraph goes, and with it its copy of the passage.
    texts = [paragraph, changed, f"Before. {passage} After."]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert [(x["doc_id"], x["start"], x["end"], x["first_id"]) for x in rows] == [(1, 0, len(changed), 0)]


def test_crowded_buckets_make_rows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(module := __import__("attriflow.llm.near_duplicates", fromlist=["x"]), "BLOCK_ROWS", 50)
    rows = []
    for copies in (500, 2000):
        members = [("b", f"n{i}", "big", 100) for i in range(copies)] + [("b", f"o{i}", f"c{i}", 100) for i in range(3)]
        rows.append(module._in_groups(spark.createDataFrame(members, "band string, node string, component string, n_shingles long")).count())
    assert rows[1] < 4.2 * rows[0] and rows[1] < 2200


def test_only_results_are_left_behind(spark):
    root = spark.conf.get("spark.checkpoint.dir") + "/attriflow"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    r = random.Random(9)
    shared = sentences(r, [f"w{i}" for i in range(500)], 90)
    assert repeated_passages(documents(spark, [shared, shared + " x", "other"])).count() == 1
    assert len(set(os.listdir(root)) - before) == 1
    with pytest.raises(Exception):
        near_duplicates(documents(spark, ["a"]).withColumn("text", F.raise_error(F.lit("no text"))))
    assert len(set(os.listdir(root)) - before) == 1
