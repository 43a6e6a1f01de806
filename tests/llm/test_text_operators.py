"""Each text operator against a plain version of the same rules, over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from dockwise.llm import decontaminate, encode, licenses, linededup, lineindex, quality, repeats, simhash
from tests.llm.rows import documents, prose, saved, texts

SPACED, PLAIN = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    own = texts()
    items = [("a", own[12]), ("b", " ".join(own[10].split()[500:530])), ("c", "One two"), ("d", None), ("e", "!"), ("a", "one two")]
    return saved(
        str(tmp_path_factory.mktemp("data")),
        documents=documents(spark),
        benchmark=spark.createDataFrame(items, "item_id string, text string"),
    )


def by_id(df, columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(spark, folder):
    first, want = {}, {}
    for doc, text in texts().items():
        words, gone = re.findall(SPACED, text or ""), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), doc) < doc:
                gone.update(range(at, at + 50))
        want[doc] = len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))
    assert want[6][1] == 200 and want[9][1] == 70 and want[14][1] == 60
    assert by_id(repeats.run_without_repeats(spark, folder), ["n_words", "n_removed", "kept_sha256"]) == want


def test_decontamination(spark, folder):
    passages, want = {}, {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = re.findall(PLAIN, lower(row["text"]))
        for at in range(max(1, len(words) - 12) if words else 0):
            passages.setdefault(tuple(words[at : at + 13]), set()).add(row["item_id"])
    for doc, text in texts().items():
        words, hit, items = re.findall(PLAIN, lower(text)), set(), set()
        for at in range(len(words)):
            for size in {len(p) for p in passages}:
                found = passages.get(tuple(words[at : at + size]))
                if found and at + size <= len(words):
                    hit.update(range(at, at + size))
                    items |= found
        want[doc] = len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)
    got = by_id(decontaminate.run_contamination(spark, folder), ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    assert got == want
    assert want[4][2] == 2 and want[10][1:3] == (30, 1)
    clean = decontaminate.drop_contaminated(spark, documents(spark), folder)
    assert clean.columns == documents(spark).columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, w in want.items() if not w[-1]}


def simhash_of(text):
    words = re.findall(SPACED, lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def linked(codes):
    """Smallest index reachable over codes at most two bits apart."""
    root = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_near_duplicates(spark, folder):
    codes = [simhash_of(t) for t in texts().values()]
    want = {d: (f"{c:016x}", r) for d, (c, r) in enumerate(zip(codes, linked(codes)))}
    assert by_id(simhash.run_near_duplicates(spark, folder), ["fingerprint", "component_id"]) == want
    kept = simhash.drop_near_duplicates(spark, documents(spark), folder)
    assert {r["doc_id"] for r in kept.collect()} == {r for _, r in want.values()}


def test_links_over_chains_and_crowded_anchors(spark):
    pick = np.random.default_rng(3)
    codes = [int(c) for c in pick.integers(0, 2**63, 20)]
    codes += [codes[0] ^ (1 << b) for b in range(64)]  # all within two bits of one another
    for _ in range(60):  # a path of two-bit steps
        a, b = pick.choice(64, 2, replace=False)
        codes.append(codes[-1] ^ (1 << int(a)) ^ (1 << int(b)))
    codes = list(dict.fromkeys(codes))
    rows = [(c - 2**64 if c >= 2**63 else c,) for c in codes]
    found = simhash.components(simhash.links(spark.createDataFrame(rows, "code bigint"))).collect()
    group = {c: c for (c,) in rows} | {r["node"]: r["root"] for r in found}
    want = linked(codes)
    for i, (a,) in enumerate(rows):
        for j, (b,) in enumerate(rows[:i]):
            assert (group[a] == group[b]) == (want[i] == want[j])


def test_quality_counts(spark, folder):
    want = {}
    for doc, text in texts().items():
        text = text or ""
        words = re.findall(SPACED, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[doc] = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert by_id(quality.run_quality_rules(spark, folder), names) == want


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    menu = " ".join(prose(7, 30))
    own = {i: f"{menu}\n{' '.join(prose(1000 + i, 2))}" for i in range(60)}  # little besides the menu
    own |= {i: f"{menu}\n{' '.join(prose(2000 + i, 60))}" for i in range(100, 160)}  # a text of its own
    copied = "\n".join(" ".join(prose(3000 + k, 12)) for k in range(6))
    own |= {i: copied for i in range(200, 260)}
    kept = {d for d, (k,) in by_id(quality.judged(documents(spark, own).drop("source").selectExpr("*", "'s' AS source")), ["kept"]).items() if k}
    assert kept == {*range(100, 160), *range(200, 260)}


@pytest.mark.parametrize("menu_lines", [4, 8])
def test_long_menus_deplete_documents_but_near_copies_do_not(spark, menu_lines):
    menu = "\n".join(" ".join(prose(40 + k, 7)) for k in range(menu_lines))
    own = {i: f"{menu}\n{' '.join(prose(1000 + i, 3))}" for i in range(60)}  # little besides the menu
    own |= {i: f"{menu}\n{' '.join(prose(2000 + i, 90))}" for i in range(100, 160)}  # a text of its own
    copied = [prose(3000 + k, 12) for k in range(8)]
    for i in range(200, 300):  # one text with another word changed each time
        lines = [list(line) for line in copied]
        lines[i % 8][i // 8 % 12] = f"changed{i}"
        own[i] = "\n".join(map(" ".join, lines))
    rows = documents(spark, own).drop("source").selectExpr("*", "'s' AS source")
    kept = {d for d, (k,) in by_id(quality.judged(rows), ["kept"]).items() if k}
    assert kept == {*range(100, 160), *range(200, 300)}


def test_pages_of_menu_lines_alone_are_depleted(spark):
    menu = [" ".join(prose(40 + k, 7)) for k in range(12)]
    # Each page has another choice of menu lines, and there are far more of them than articles.
    own = {i: "\n".join(line for k, line in enumerate(menu) if (i + 1) >> k % 9 & 1 or k > 8) for i in range(300)}
    own |= {i: "\n".join([*menu, " ".join(prose(2000 + i, 90))]) for i in range(400, 500)}
    rows = documents(spark, own).drop("source").selectExpr("*", "'s' AS source")
    assert {d for d, (k,) in by_id(quality.judged(rows), ["kept"]).items() if k} == {*range(400, 500)}


def line_rules(own):
    def key(line):
        return lower(line.strip(" \t\n\r\x0b\x0c"))

    often = Counter(k for t in own.values() for k in {key(x) for x in (t or "").split("\n")})
    for doc, text in own.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or often[key(x)] < 10]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_line_dedup(spark, folder):
    want = {d: (n, gone, sha(t)) for d, n, gone, t in line_rules(texts())}
    assert want[12][:2] == (5, 3)
    assert by_id(linededup.run_line_dedup(spark, folder), ["n_lines", "n_dropped", "kept_sha256"]) == want
    cleaned = linededup.drop_common_lines(spark, documents(spark), folder)
    assert cleaned.schema == documents(spark).schema
    assert {d: t or "" for d, (t,) in by_id(cleaned, ["text"]).items()} == {d: t for d, _, _, t in line_rules(texts())}


def test_line_index_holds_every_code_and_no_other(spark, monkeypatch):
    monkeypatch.setattr(lineindex, "SHARD_LINES", 700)
    codes = np.unique(np.random.default_rng(5).integers(-(2**63), 2**63, 5000))
    rows = [(int(c), i + 1) for i, c in enumerate(codes)]
    index = lineindex.LineIndex.write(spark.createDataFrame(rows, "code bigint, n bigint"))
    assert index.shards == 8
    assert index.count(codes.view(np.uint64)).tolist() == [n for _, n in rows]
    assert not index.count(codes.view(np.uint64) + np.uint64(1)).any()


def test_a_large_line_index_gets_the_codes(spark, tmp_path, monkeypatch):
    """Beyond the shards a task can hold, the result stays the same, and reads do not grow with the text."""
    monkeypatch.setattr(lineindex, "SHARD_LINES", 6)
    common = [" ".join(prose(300 + k, 4)) for k in range(120)]
    own = {i: "\n".join([*common[i % 7 :: 3], f"own {i}", "", *common[i % 5 :: 4]]) for i in range(200)}
    own |= {i: own[3] for i in range(200, 300)} | {300: None, 301: "", 302: common[1].upper() + "\r\n" + "x\n" * 50_000}
    docs = documents(spark, own)
    index = linededup.common_lines(docs)
    assert index.shards > lineindex.HELD_SHARDS and not index.fits
    want = {d: (n, gone, sha(t)) for d, n, gone, t in line_rules(own)}
    folder = saved(str(tmp_path), documents=docs)
    assert by_id(linededup.run_line_dedup(spark, folder), ["n_lines", "n_dropped", "kept_sha256"]) == want
    cleaned = linededup.drop_common_lines(spark, docs, folder)
    assert cleaned.schema == docs.schema
    assert {d: t or "" for d, (t,) in by_id(cleaned, ["text"]).items()} == {d: t for d, _, _, t in line_rules(own)}

    opened, shard = [], lineindex.Shard
    monkeypatch.setattr(lineindex, "Shard", lambda *arrays: opened.append(1) or shard(*arrays))
    codes = np.random.default_rng(3).integers(0, 2**63, 40_000).astype(np.uint64)
    codes = codes[np.argsort(lineindex.shard_of(codes, index.shards), kind="stable")].view(np.int64)
    batches = (pa.record_batch({"name": pa.nulls(500), "code": part}) for part in np.split(codes, 80))
    assert sum(b.num_rows for b in linededup.indexed_codes(batches, index)) == 0
    assert len(opened) == index.shards


def test_encoding_restores_every_text(spark, folder):
    found = {r["doc_id"]: r for r in encode.run_encoded(spark, folder).collect()}
    assert all(r["restored"] and len(r["ids"]) == r["n_tokens"] for r in found.values())
    assert found[0]["ids"] == found[1]["ids"] == [] and len(found) == len(texts())


def test_streamed_ids_are_the_best_path():
    pieces = encode.Pieces.load()
    pieces.ranked = False  # its scores added up, as if they were log probabilities
    score = {t: (s, i) for i, (t, s, usable) in enumerate(pieces.all) if usable and not t.startswith("<0x")}
    for seed in range(20):
        text = "▁" + "▁".join(prose(seed, 15)) + "ion" * 30
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            options = []
            for start in range(max(0, end - pieces.longest), end):
                part = text[start:end]
                if part in score:
                    options.append((best[start][0] + score[part][0], best[start][1] + [score[part][1]]))
                elif end == start + 1:
                    options.append((best[start][0] + pieces.unknown, best[start][1] + [pieces.bytes[b] for b in part.encode()]))
            best.append(max(options, key=lambda o: o[0]))
        parts = list(pieces.stream(text))
        assert len(parts) > 1 and sum(parts, []) == best[-1][1]


def test_ids_are_those_of_sentencepiece():
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/{encode.MODEL}")
    pieces = encode.Pieces.load()
    samples = ["representation", "The internationalization of representations, unbelievably.", "ion" * 300, "日本語のテキスト 中文"]
    samples += ["".join(prose(1, 20_000)), "ab" * 4000, "日本" * 300]  # long texts without spaces
    for text in [*samples, *(" ".join(prose(seed, 200)) for seed in range(20))]:
        assert pieces.encode(text).tolist() == model.encode(text)
    assert len(pieces.encode("representation")) == 1
    # Ids leave the window while the text is read.
    assert max(map(len, pieces.stream("".join(prose(2, 20_000))))) < 4 * pieces.longest


def test_license_places_and_overlaps():
    n, phrases, found = licenses.scan("Dual: the MIT License, or licensed under the Apache License, Version 2.0. CC BY-SA 4.0".encode())
    assert n == 18
    assert [(d.begin, d.label) for d in phrases] == [(2, "mit"), (8, "apache"), (13, "cc-by")]
    assert [(d.begin, d.end, d.label) for d in found] == [(2, 4, "mit"), (5, 13, "apache-2.0"), (13, 18, "cc-by-sa-4.0")]


@pytest.mark.parametrize(
    "text, labels",
    [
        ("SPDX-License-Identifier: MIT", ["mit"]),
        ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("SPDX-License-Identifier: BSL-1.0", ["boost-1.0"]),
        ("Licensed under MIT.", ["mit"]),
        ("Apache 2.0", ["apache-2.0"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", ["bsd"]),
        ("redistribute it and/or modify it under the terms", []),
        ("A study by MIT, written in Python and Ruby", []),
    ],
)
def test_licenses_by_short_name_and_by_wording(text, labels):
    assert [d.label for d in licenses.scan(text.encode())[2]] == labels


def test_license_scan(spark):
    own = {0: None, 1: "", 2: "apache licensed", 3: "GNU General\nPublic-License v3; mit license", 4: "mit license " * 3}
    got = by_id(licenses.license_detections(documents(spark, own)), ["n_words", "phrases"])
    assert {d: (n, [(p["begin"], p["label"]) for p in places]) for d, (n, places) in got.items()} == {
        0: (0, []),
        1: (0, []),
        2: (2, []),
        3: (7, [(0, "gpl"), (5, "mit")]),
        4: (6, [(0, "mit"), (2, "mit"), (4, "mit")]),
    }


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
        ("http://creativecommons.org/licenses/by/3.0/deed.de", "cc-by-3.0"),
        ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"),
        ("https://opensource.org/licenses/MIT", "mit"),
        ("https://opensource.org/licenses/BSD-3-Clause", "bsd-3-clause"),
        ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
        ("https://www.gnu.org/licenses/gpl-3.0.html", "gpl-3.0"),
        ("License: MIT", "mit"),
        ("MIT Licensed", "mit"),
        ("Apache licenses nobody; the by-laws of creativecommons members", None),
    ],
)
def test_links_and_short_notes_name_licenses(text, label):
    assert {d.label for d in licenses.scan(f"See {text} for terms".encode())[2]} == ({label} if label else set())


def test_plain_phrases_match_a_search_word_by_word(spark):
    words = ["gnu", "General", "public", "LICENSE", "apache", "license", "mit", "cc", "by", "x", "é", "cc-by", "(mit)"]
    pick = random.Random(11)
    own = {i: pick.choice(" \n").join(pick.choices(words, k=n)) for i, n in enumerate([0, 1, 2, 3, *[60] * 40, 30_000])}
    want = {}
    for doc, text in own.items():
        found = re.findall(PLAIN, lower(text))
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(found))
            if found[at : at + len(phrase.split())] == phrase.split()
        ]
        want[doc] = len(found), sorted(places)
    got = by_id(licenses.license_detections(documents(spark, own)), ["n_words", "phrases"])
    assert {d: (n, sorted((p["begin"], p["label"]) for p in places)) for d, (n, places) in got.items()} == want


def test_empty_tables(spark, tmp_path):
    none = documents(spark).where("false")
    folder = saved(str(tmp_path), documents=none, benchmark=spark.createDataFrame([], "item_id string, text string"))
    runs = [
        repeats.run_without_repeats,
        decontaminate.run_contamination,
        simhash.run_near_duplicates,
        quality.run_quality_rules,
        linededup.run_line_dedup,
        encode.run_encoded,
        licenses.run_license_scan,
    ]
    for run in runs:
        assert run(spark, folder).collect() == []


def test_repeated_rows_stay(spark, tmp_path):
    twice = documents(spark, {5: texts()[5], 12: texts()[12]})
    twice = twice.union(twice)
    folder = saved(str(tmp_path), documents=twice, benchmark=spark.createDataFrame([(1, "a b")], "item_id int, text string"))
    assert [r["n_removed"] for r in repeats.run_without_repeats(spark, folder).collect()] == [0] * 4
    for stage in (quality.drop_rejected, simhash.drop_near_duplicates, decontaminate.drop_contaminated):
        assert stage(spark, twice, folder).count() == 4


def test_different_texts_under_one_id_are_judged_by_themselves(spark, tmp_path):
    shared = prose(7, 60)
    rows = [(1, " ".join(shared)), (2, " ".join([*prose(8, 300), *shared])), (2, " ".join([*shared, "end"])), (2, "short")]
    folder = saved(str(tmp_path), documents=spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in repeats.run_without_repeats(spark, folder).collect())
    assert found == [(1, 60, 0), (2, 1, 0), (2, 61, 60), (2, 360, 60)]


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    docs = documents(spark).withColumnsRenamed({"code": "rejected_id", "kept": "extra_id", "row": "contaminated_id"})
    folder = saved(str(tmp_path), benchmark=spark.createDataFrame([("a", " ".join(prose(2, 60)))], "item_id string, text string"))
    for stage in (quality.drop_rejected, simhash.drop_near_duplicates, decontaminate.drop_contaminated):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count() < docs.count()
