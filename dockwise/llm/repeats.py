"""Remove long passages that already stand in an earlier document, found by recompression.

Texts are rewritten over names instead of words.  The first round names every
run of one word; each later round splits all names into left and right ones
and gives every pair "left, right" a name of its own.  A name is a hash of
what it stands for, so all tasks agree on the names of every round without
exchanging them, and equal passages get equal names except near their ends.
Each name carries the stretch of text that decided it.

After the last round Spark counts which names stand in different texts.  A
window of 50 words can only be a repeat if every name decided inside it is
such a shared one, and only those windows, a small part of the corpus, are
compared: by the code of their own words, with the smallest ``doc_id`` that
holds each.  The shared names reach the tasks as a bitmap of fixed size; where
it is too full it lets more windows through, but the comparison decides.

Whole copies of a text are recognised by the name of the text.

Words are separated by white space and otherwise unchanged.  A null text has
no words.  Texts under 50 words lose nothing.  Rows repeated under one
``doc_id`` belong to one document and do not remove one another's words, also
if their texts differ; a null ``doc_id`` is smaller than no other and loses
nothing.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.bitmap import bitmap_of, may_hold
from dockwise.llm.tables import map_texts, written
from dockwise.llm.wordhash import SPACED, WORD_BASE, Words, chunks, grams, mix, words_of
from dockwise.session import table_path

WINDOW = 50  # words in a passage
PAIR_ROUNDS = 7  # a name stands for about seven words after them
FILTER_BITS = 27
DOCUMENT_BITS = 24


def names(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, low, high) of every name of the last round that words low:high of its document decide."""
    count = len(words.codes)
    if not count:
        return (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    out = 4 * count + 4  # outside every document, as the text might go on differently there
    code, low, high = words.codes, np.arange(count), np.arange(1, count + 1)

    def before(values: np.ndarray, edge: int) -> np.ndarray:
        """Value of the left neighbour, ``edge`` at a document's start."""
        return np.where(np.r_[False, doc[1:] == doc[:-1]], np.r_[edge, values[:-1]], edge)

    def after(values: np.ndarray, edge: int) -> np.ndarray:
        return np.where(np.r_[doc[1:] == doc[:-1], False], np.r_[values[1:], edge], edge)

    # Runs of one word.  What ends a run is part of what decided it.
    fresh = np.r_[True, (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])]
    head, tail = np.flatnonzero(fresh), np.flatnonzero(np.r_[fresh[1:], True])
    length = (tail - head + 1).astype(np.uint64)
    low, high = before(low, -out)[head], after(high, out)[tail]
    code, doc = np.where(length > 1, mix(code[head] + length * np.uint64(WORD_BASE)), code[head]), doc[head]

    for turn in range(1, PAIR_ROUNDS + 1):
        left = mix(code + np.uint64(turn)) & np.uint64(1) == 0
        pair = left & ~after(left, True)  # a left name before a right one
        second = before(pair, False)
        new_code = np.where(pair, mix(code * np.uint64(3) + np.r_[code[1:], 0]), code)
        new_high = np.where(left, after(high, out), high)
        new_low = np.where(left, low, before(low, -out))
        keep = ~second
        code, low, high, doc = new_code[keep], new_low[keep], new_high[keep], doc[keep]
    decided = (low >= 0) & (high <= count) & (high - low <= WINDOW)
    return code[decided], low[decided], high[decided]


def named_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its words, the text's own name, a digest of its words, and its names of the last round."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for begin, run in chunks(texts):
            words = words_of(run, SPACED)
            code, low, _ = names(words)
            n_words = np.diff(words.first)
            whole = [hashlib.sha256(b" ".join(t.split())) for t in run]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(begin, len(run)),
                    batch.column(2).slice(begin, len(run)),
                    pa.array(n_words.astype(np.int64)),
                    pa.array([int.from_bytes(w.digest()[:8], "big", signed=True) for w in whole]),
                    pa.array([w.hexdigest() for w in whole]),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(low, words.first).astype(np.int32)), pa.array(code.view(np.int64))
                    ),
                ],
                names=["doc_id", "version", "n_words", "name", "digest", "names"],
            )


def likely_windows(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, at, code, proof) of windows in which every decided name is a shared one."""
    for batch in batches:
        for begin, run in chunks(batch.column(1).to_pylist()):
            words = words_of(run, SPACED)
            code, low, high = names(words)
            own = ~may_hold(shared, code)
            # A name that no other text has rules out the windows around it.
            change = np.zeros(len(words.codes) + 2, np.int64)
            np.add.at(change, np.maximum(high[own] - WINDOW, 0), 1)
            np.add.at(change, low[own] + 1, -1)
            at = np.flatnonzero((np.cumsum(change)[: len(words.codes)] == 0) & (words.room() >= WINDOW))
            doc = np.searchsorted(words.first, at, side="right") - 1
            proof = grams(mix(words.codes + np.uint64(1)), WINDOW)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc + begin)),
                    batch.column(2).take(pa.array(doc + begin)),
                    pa.array((at - words.first[doc]).astype(np.int32)),
                    pa.array(grams(words.codes, WINDOW)[at].view(np.int64)),
                    pa.array((proof[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                names=["doc_id", "version", "at", "code", "proof"],
            )


def flagged(batches: Iterator[pa.RecordBatch], changed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose ``doc_id`` code may be among the changed documents."""
    for batch in batches:
        keep = may_hold(changed, batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64))
        yield batch.filter(pa.array(keep)).select([0, 1, 2])


def without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, n_removed, text) with the words of the listed windows taken out."""
    for batch in batches:
        removed, kept = [], []
        for text, places in zip(batch.column(2), batch.column(3)):
            words = text.as_py().split()
            change = np.zeros(len(words) + 1, np.int64)
            at = places.values.to_numpy(zero_copy_only=False)
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "version", "n_removed", "text"],
        )


def without_repeats(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left of each document, as two tables.

    The first has every document: doc_id, version (a code of the text), n_words,
    digest (SHA-256 of its words joined by one space) and copied, which says
    that the whole text is a repeat.  The second has the documents that lose a
    part: doc_id, version, n_removed and the remaining text.
    """
    text = F.col("text").cast("binary")
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    key = f"doc_id {dict(rows.dtypes)['doc_id']}, version bigint"
    texts = written(
        map_texts(rows, named_texts, f"{key}, n_words bigint, name bigint, digest string, names array<bigint>"), "named-texts"
    )
    shared = (
        texts.selectExpr("name", "explode(names) AS code")
        .groupBy("code")
        .agg(F.min("name").alias("a"), F.max("name").alias("b"))
        .where("a <> b")
    )
    bitmap = bitmap_of(shared, "code", FILTER_BITS)
    windows = written(
        map_texts(rows, partial(likely_windows, shared=bitmap), f"{key}, at int, code bigint, proof int"), "windows"
    )
    # Written, so that both sides of the join are plain shuffles and Spark can split a passage that stands everywhere.
    earliest = written(
        windows.groupBy("code", "proof")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .drop("high"),
        "earliest-windows",
    )
    places = written(
        windows.join(earliest, ["code", "proof"]).where("doc_id > low").groupBy("doc_id", "version").agg(F.collect_set("at").alias("places")),
        "repeated-windows",
    )
    first = texts.groupBy("name", "n_words").agg(F.min("doc_id").alias("low"))
    every = texts.join(first, ["name", "n_words"]).selectExpr(
        "doc_id", "version", "n_words", "digest", f"coalesce(doc_id > low AND n_words >= {WINDOW}, false) AS copied"
    )
    changed = bitmap_of(places.selectExpr("xxhash64(doc_id) AS code"), "code", DOCUMENT_BITS)
    parts = (
        rows.select("doc_id", "version", "text", F.xxhash64("doc_id").alias("code"))
        .transform(map_texts, partial(flagged, changed=changed), f"{key}, text binary")
        .join(places, ["doc_id", "version"])
        .transform(map_texts, without_windows, f"{key}, n_removed bigint, text binary")
        .dropDuplicates(["doc_id", "version"])
    )
    return every, parts


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those in repeated passages, and a digest of the rest."""
    every, parts = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    parts = parts.selectExpr("doc_id", "version", "n_removed", "sha2(text, 256) AS kept")
    return every.join(parts, ["doc_id", "version"], "left").selectExpr(
        "doc_id",
        "n_words",
        "CASE WHEN copied THEN n_words ELSE coalesce(n_removed, 0L) END AS n_removed",
        "CASE WHEN copied THEN sha2('', 256) ELSE coalesce(kept, digest) END AS kept_sha256",
    )
