"""The manifest's digests and proofs against a tree built by hand in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dockwise.llm import manifest
from tests.llm.rows import documents, saved

FULL = "doc_id bigint, source string, lang string, n_chars bigint, text string, steps string, part string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def beside(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in tree[:-1]:
        first = i - i % 3
        steps.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        i //= 3
    return steps


def by_hand(rows: list[tuple]) -> set[tuple]:
    """(doc_id, leaf, subroot, root, steps) of each row."""

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    sources: dict[str | None, list[tuple]] = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([d for *_, d in sorted(sources[s])]) for s in order]
    over = levels([t[-1][0] for t in trees])
    return {
        (key if known else None, d, trees[s][-1][0], over[-1][0], tuple(beside(trees[s], i) + beside(over, s)))
        for s, name in enumerate(order)
        for i, (known, key, d) in enumerate(sorted(sources[name]))
    }


@pytest.mark.parametrize("n", [0, 1, 4, 1500])
def test_proofs_match_a_tree_built_by_hand(spark, n):
    rows = [(i * 7 % 1000, f"s{i % 4}" if i % 3 else "hot", "es", i, f"text é {i}", "x", "y") for i in range(n)]
    if n > 1:
        rows += [(5, None, None, None, None, "x", "y"), (5, None, None, None, "", None, None), (None, "ñ", "es", 0, "z" * 200_000, "", "")]
    found = manifest.manifest(spark.createDataFrame(rows, FULL), "doc_id").collect()
    assert len(found) == len(rows)
    assert {(r["data"], r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.steps)) for r in found} == by_hand(rows)


def test_only_altered_texts_fail_the_check(spark, tmp_path):
    docs = documents(spark).withColumns({"lang": F.lit("es"), "n_chars": F.length("text").cast("bigint")})
    found = manifest.run_manifest(spark, saved(str(tmp_path / "data"), documents=docs)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    altered = {r.doc_id for r in docs.where("crc32(CAST(doc_id AS string)) % 2 = 0").collect()}
    assert {r.doc_id for r in found if not r.verified} == {i for i in altered if "\n" in (texts[i] or "")} != set()
    assert all((r.folded_root == r.root) == r.verified for r in found)
