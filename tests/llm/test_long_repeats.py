"""Suffix arrays against plain sorting, and repeated stretches against a table of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from dockwise.llm import longrepeats, suffixarray
from tests.llm.rows import documents, saved, texts

W = longrepeats.WINDOW


def test_suffixes_and_common_prefixes_match_plain_sorting():
    pick = random.Random(1)
    for _ in range(400):
        symbols = pick.choice([1, 2, 3, 200])
        text = [*(pick.randint(1, symbols) for _ in range(pick.randint(0, 50))), 0]
        order = suffixarray.suffix_array(np.array(text, np.uint16))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = suffixarray.permuted_common_prefixes(np.array(text, np.uint16), order)
        for before, i in zip(order, order[1:]):
            same = [a == b for a, b in zip(text[before:], text[i:])]
            assert common[i] == (same.index(False) if False in same else len(same))


def test_very_long_common_prefixes():
    half = np.random.default_rng(2).integers(2, 5, 30_000)
    text = np.r_[half, 1, half, 0].astype(np.uint16)
    common = suffixarray.permuted_common_prefixes(text, suffixarray.suffix_array(text))
    assert common.max() == len(half)


def by_hand(rows: dict) -> set[tuple]:
    """(doc_id, bytes, removed, spans, digest of the rest), from the codes of all windows."""
    data = {i: (t or "").encode() for i, t in rows.items()}
    count = Counter(hash(t[x : x + W]) for t in data.values() for x in range(len(t) - W + 1))
    out = set()
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for x in range(len(t) - W + 1):
            if count[hash(t[x : x + W])] > 1:
                gone[x : x + W] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.add((i, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()))
    return out


def odd_texts() -> dict[int, str | None]:
    """Made-up texts: overlaps, runs of one letter, edges of exactly one window, one passage in many surroundings."""
    pick = random.Random(3)

    def noise(n: int) -> str:
        return "".join(pick.choices("klmnop é", k=n))

    base = noise(2500)
    out = {50: "a" * 1500, 51: base, 52: base[:900] + "X" + base[901:], 53: "ab" * 400, 54: "b" + "ab" * 300}
    out |= {55: "x" * 399, 56: "x" * 401, 57: "q" * 400, 58: noise(300) + base[-400:], 59: base[:399] + noise(50)}
    out |= {100 + i: noise(pick.randint(1, 300)) + base[700:1300] + noise(300) for i in range(25)}
    return {**{i: t for i, t in texts().items() if i != 10}, **out, 60: noise(350_000) + base[:500]}


def test_report_matches_a_table_of_all_windows(spark, tmp_path):
    rows = odd_texts()
    found = longrepeats.run_without_repeats(spark, saved(str(tmp_path / "data"), documents=documents(spark, rows)))
    assert {tuple(r) for r in found.collect()} == by_hand(rows)


@pytest.mark.parametrize("limits", [{"shard_bytes": 2000}, {"shard_bytes": 2000, "key_bytes": 1500}])
def test_small_shards_and_crowded_keys_change_nothing(spark, limits):
    rows = {i: t for i, t in odd_texts().items() if i != 60}
    _, parts = longrepeats.without_repeats(documents(spark, rows), **limits)
    left = Counter(bytes(r.text) for r in parts.collect())
    assert {hashlib.sha256(t).hexdigest() for t in left} == {r[4] for r in by_hand(rows) if r[2]}


def test_repeated_rows_lose_everything_and_an_empty_table_gives_no_rows(spark, tmp_path):
    long = "".join(random.Random(6).choices("abcdefg ", k=700))
    twice = documents(spark, {1: long}).union(documents(spark, {1: long}))
    found = longrepeats.run_without_repeats(spark, saved(str(tmp_path / "twice"), documents=twice)).collect()
    assert [(r.n_removed, r.n_spans) for r in found] == [(700, 1)] * 2
    assert longrepeats.run_without_repeats(spark, saved(str(tmp_path / "none"), documents=documents(spark, {}))).collect() == []
