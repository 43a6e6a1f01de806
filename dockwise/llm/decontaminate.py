"""Benchmark decontamination: find benchmark passages inside documents by winnowing.

A passage is 13 consecutive words of a benchmark item (an item of fewer words
is one passage).  From every run of 7 neighbouring 7-word grams, documents and
items both keep the gram with the smallest code.  Any shared passage holds one
whole run, so both sides keep at least one common gram: no passage is missed.
Equal grams are joined and extended word by word to the shared span.

The benchmark side may be large: documents are thinned by a bitmap of fixed
size and then joined, with Spark choosing the join from the written tables'
sizes.  Documents are read once and their texts are never shuffled.

Words are runs of digits, letters a-z and non-ASCII characters after
lower-casing A-Z.  A null or empty text has no words and is clean; a null or
empty item has no passages.  Rows repeated under one ``doc_id`` are one
document, and so are items repeated under one ``item_id`` (any of their
passages counts).  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.bitmap import bitmap_of, may_hold
from dockwise.llm.tables import map_texts, written
from dockwise.llm.wordhash import PLAIN, chunks, grams, words_of
from dockwise.session import table_path

PASSAGE = 13  # words in a passage
GRAM = 7  # words in a fingerprint
SIDE = PASSAGE - GRAM  # words to check on each side of a fingerprint
FILTER_BITS = 24

MARK = "struct<code:bigint,at:int,size:int,around:array<bigint>>"


def winnowed(codes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Positions of the smallest gram of every run of ``SIDE + 1`` grams that lies in one document."""
    found = grams(codes, GRAM)
    runs = len(found) - SIDE
    if runs <= 0:
        return np.zeros(0, np.int64)
    best, at = found[:runs].copy(), np.arange(runs)
    for step in range(1, SIDE + 1):
        other = found[step : step + runs]
        smaller = other <= best
        best = np.where(smaller, other, best)
        at = np.where(smaller, np.arange(step, step + runs), at)
    return np.unique(at[room[:runs] >= PASSAGE])


def marks(
    batches: Iterator[pa.RecordBatch], short: list[int], bitmap: np.ndarray | None, item: bool
) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words and its fingerprints with the words around them.

    ``short`` lists the lengths of items under 13 words; texts are also
    fingerprinted at those lengths.  With ``item``, a text gives either
    winnowed grams or, if short, itself as one gram.
    """
    filler = np.uint64(1 if item else 2)  # never equal on both sides
    for batch in batches:
        key, texts = batch.column(0), batch.column(1).to_pylist()
        for begin, run in chunks(texts):
            words = words_of(run, PLAIN)
            codes, first, room = words.codes, words.first, words.room()
            n_words = np.diff(first)
            found = [(winnowed(codes, room), PASSAGE, grams(codes, GRAM))]
            for size in range(1, PASSAGE) if item else short:
                at = np.flatnonzero(room >= size)
                if item:
                    at = np.intersect1d(at, first[:-1][n_words == size])
                found.append((at, size, grams(codes, size)))
            place, size_of, code = [], [], []
            for at, size, own in found:
                if bitmap is not None:
                    at = at[may_hold(bitmap, own[at])]
                place.append(at)
                code.append(own[at])
                size_of.append(np.full(len(at), size, np.int32))
            place, size_of, code = np.concatenate(place), np.concatenate(size_of), np.concatenate(code)
            doc = np.searchsorted(first, place, side="right") - 1
            order = np.argsort(doc, kind="stable")
            place, size_of, code, doc = place[order], size_of[order], code[order], doc[order]
            beside = place[:, None] + np.arange(-SIDE, GRAM + SIDE)
            inside = (beside >= first[doc][:, None]) & (beside < first[doc + 1][:, None])
            around = np.where(inside, codes[np.clip(beside, 0, max(0, len(codes) - 1))], filler) if len(codes) else beside
            width = PASSAGE + SIDE
            mark = pa.StructArray.from_arrays(
                [
                    pa.array(code.view(np.int64)),
                    pa.array((place - first[doc]).astype(np.int32)),
                    pa.array(size_of),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, width * len(code) + 1, width, dtype=np.int32)),
                        pa.array(np.ascontiguousarray(around).reshape(-1).view(np.int64)),
                    ),
                ],
                names=["code", "at", "size", "around"],
            )
            bounds = pa.array(np.searchsorted(doc, np.arange(len(run) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [key.slice(begin, len(run)), pa.array(n_words.astype(np.int64)), pa.ListArray.from_arrays(bounds, mark)],
                names=["key", "n_words", "marks"],
            )


def fingerprints(texts: DataFrame, key: str, short: list[int], bitmap: np.ndarray | None, item: bool) -> DataFrame:
    """(key, n_words, marks) per row of ``texts``."""
    rows = texts.select(F.col(key).alias("key"), F.col("text").cast("binary").alias("text"))
    kind = dict(rows.dtypes)["key"]
    return map_texts(
        rows,
        partial(marks, short=short, bitmap=bitmap, item=item),
        f"key {kind}, n_words bigint, marks array<{MARK}>",
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from.

    Returns doc_id, n_words, n_hit, items (sorted item ids as text).
    """
    items = written(
        fingerprints(benchmark, "item_id", [], None, True).selectExpr("key AS item_id", "inline(marks)"), "benchmark-marks"
    )
    short = [r["size"] for r in items.where(f"size < {PASSAGE}").select("size").distinct().collect()]  # 12 at most
    bitmap = bitmap_of(items, "code", FILTER_BITS)
    docs = written(fingerprints(documents, "doc_id", sorted(short), bitmap, False), "document-marks")
    same = "zip_with(d.around, i.around, (a, b) -> a = b)"
    hits = (
        docs.selectExpr("key AS doc_id", "inline(marks)")
        .alias("d")
        .join(items.alias("i"), ["code", "size"])
        .selectExpr("d.doc_id", "CAST(i.item_id AS STRING) AS item", "d.at", "size", f"{same} AS same")
        .selectExpr(
            "doc_id",
            "item",
            "at",
            "size",
            # Equal words next to the gram, up to the first difference.
            f"coalesce(nullif(array_position(reverse(slice(same, 1, {SIDE})), false), 0) - 1, {SIDE}) AS before",
            f"coalesce(nullif(array_position(slice(same, {SIDE + GRAM + 1}, {SIDE}), false), 0) - 1, {SIDE}) AS after",
        )
        .where(f"size < {PASSAGE} OR before + after >= {SIDE}")
        .selectExpr(
            "doc_id",
            "item",
            f"CAST(IF(size < {PASSAGE}, at, at - before) AS INT) AS begin",
            f"CAST(IF(size < {PASSAGE}, at + size, at + {GRAM} + after) AS INT) AS end",
        )
    )
    covered = (
        "aggregate(array_sort(spans), struct(0 AS reach, 0L AS n), "
        "(s, x) -> struct(greatest(s.reach, x.end) AS reach, "
        "s.n + greatest(0, x.end - greatest(s.reach, x.begin)) AS n), s -> s.n)"
    )
    per_doc = (
        hits.groupBy("doc_id")
        .agg(F.expr("collect_set(struct(begin, end)) AS spans"), F.expr("array_sort(collect_set(item)) AS items"))
        .selectExpr("doc_id AS hit_id", f"{covered} AS n_hit", "items")
    )
    return docs.join(per_doc, F.expr("key <=> hit_id"), "left").selectExpr(
        "key AS doc_id", "n_words", "coalesce(n_hit, 0L) AS n_hit", "coalesce(items, array()) AS items"
    )


CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"  # a twentieth of the words or more


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's benchmark overlap, with a digest of the items found."""
    found = contamination(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    return found.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        f"{CONTAMINATED} AS contaminated",
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without those that benchmark passages make up a twentieth of, or more."""
    found = contamination(documents, spark.read.parquet(table_path(data_dir, "benchmark")))
    bad = written(found.where(CONTAMINATED).select(F.col("doc_id").alias("contaminated_id")).distinct(), "contaminated")
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["contaminated_id"]), "left_anti")
