"""Remove every stretch of 400 bytes or more that also stands anywhere else, found with suffix arrays.

Suffixes have to meet in one place to be compared, so texts are dealt out by
content.  Every window of 400 bytes goes by the smallest code of the shorter
grams inside it, which is the same wherever the window stands.  Neighbouring
windows with one such key form a piece of text.  Pieces whose key is found only
once in the corpus cannot hold a repeat.  All others are sent to the shard of
their key, equal pieces as one with the number of copies.

A shard puts its pieces one behind the other and sorts their suffixes
(``suffixarray``).  A window stands elsewhere if its suffix has 400 bytes in
common with the one before or after it in order, or if its piece has copies.
The windows found go back to the documents, and the bytes they cover are taken
out.

A key whose different pieces are too many for one shard, as around a passage
that stands in very many documents, is dealt again: its pieces are treated as
texts and cut by longer grams, at last by whole windows, which leaves only equal
pieces under one key.

Texts are taken as UTF-8 bytes; a null text is empty.  Every row is a document,
so rows that repeat a whole text lose it.  Texts under 400 bytes lose nothing.
An empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.bitmap import bitmap_of, may_hold
from dockwise.llm.suffixarray import permuted_common_prefixes, suffix_array
from dockwise.llm.tables import map_texts, written
from dockwise.llm.wordhash import BYTE_POWERS, byte_codes, mix
from dockwise.session import table_path

WINDOW = 400
GRAMS = (64, 250, 350, WINDOW)  # bytes in a gram, for the first cut and the further ones
STRIDE = 1 << 18  # windows looked at together
SHARD_BYTES = 2 << 20
KEY_BYTES = 8 << 20  # different pieces of one key that a shard takes
ROW_BITS = 24
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
BYTE_CODES = byte_codes(range(256), False)
LOW = np.uint64((1 << 20) - 1)


def keys(data: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, place of the gram it comes from) of every window; of equal grams the first one counts."""
    up, down = BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    code = mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    least = (code & ~LOW) | np.arange(len(code), dtype=np.uint64)
    width, size = WINDOW - gram + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & LOW).astype(np.int64)
    return code[place], place


def pieces(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """(row, at, n, key, piece, grams): ``n`` windows of a text from byte ``at`` on that have one key.

    ``piece`` stands for the key and all bytes of the windows; ``grams`` is the
    number of different places the key comes from.
    """
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for first, offset, texts in runs(batch.column(1)):
            data = np.frombuffer(b"".join(texts), np.uint8)
            length = np.array([len(t) for t in texts])
            end = np.cumsum(length)
            key, place = keys(data, gram)
            owner = np.repeat(np.arange(len(texts)), length)[: len(key)]
            whole = end[owner] - np.arange(len(key)) >= WINDOW
            moved = np.r_[True, place[1:] != place[:-1]]
            fresh = np.r_[True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1]) | (owner[1:] != owner[:-1])]
            if gram == WINDOW:
                fresh |= moved
            start = np.flatnonzero(fresh)
            n = np.diff(start, append=len(key))
            grams = np.add.reduceat((moved | fresh).astype(np.int64), start)
            some = whole[start]
            start, n, grams, owner, view = start[some], n[some], grams[some], owner[start[some]], memoryview(data)
            code = [xxhash.xxh3_64_intdigest(view[i : i + k + WINDOW - 1]) for i, k in zip(start.tolist(), n.tolist())]
            piece = mix(np.array(code, np.uint64) + mix(key[start]))
            at = np.array(offset)[owner] + start - (end - length)[owner]
            columns = [rows[np.array(first)[owner]], at, n, key[start].view(np.int64), piece.view(np.int64), grams]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "at", "n", "key", "piece", "grams"])


def runs(column: pa.Array) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """(index, offset, text) of a batch's texts, in runs of about ``STRIDE`` bytes.

    A longer text comes in several parts that overlap by a window less one
    byte; texts shorter than a window are left out.
    """
    places, texts, size = [], [], 0
    for i, text in enumerate(column):
        text = text.as_py() or b""
        for offset in range(0, len(text) - WINDOW + 1, STRIDE):
            part = text[offset : offset + STRIDE + WINDOW - 1]
            if texts and size + len(part) > STRIDE + WINDOW:
                yield *zip(*places), texts
                places, texts, size = [], [], 0
            places.append((i, offset))
            texts.append(part)
            size += len(part)
    if texts:
        yield *zip(*places), texts


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, piece, copies, crowded, text) of the wanted pieces of each text."""
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1)):
            text, wanted = text.as_py(), pa.RecordBatch.from_struct_array(wanted.values)
            found = [text[i : i + k + WINDOW - 1] for i, k in zip(wanted["at"].to_pylist(), wanted["n"].to_pylist())]
            names = ["key", "piece", "copies", "crowded"]
            yield pa.RecordBatch.from_arrays([*(wanted[c] for c in names), pa.array(found, pa.binary())], names=[*names, "text"])


def repeated_windows(texts: list[bytes], copies: list[int]) -> Iterator[tuple[int, int, int]]:
    """(index of the text, first, end) of every run of windows that stand elsewhere too."""
    length = np.array([len(t) for t in texts])
    end = np.cumsum(length + 1) - 1
    joined = np.frombuffer(b"\0".join([*texts, b"\0"]), np.uint8).astype(np.uint16) + 2
    joined[end], joined[-1] = 1, 0
    order = suffix_array(joined)
    common = permuted_common_prefixes(joined, order)
    alike = common >= WINDOW
    alike[order[:-1]] |= common[order[1:]] >= WINDOW
    owner = np.repeat(np.arange(len(texts)), length + 1)
    alike = (alike[:-1] | (np.array(copies)[owner] > 1)) & (end[owner] - np.arange(len(owner)) >= WINDOW)
    edges = np.flatnonzero(np.diff(np.r_[False, alike, False].astype(np.int8)))
    text = owner[edges[::2]]
    begin = (end - length)[text]
    return zip(text.tolist(), (edges[::2] - begin).tolist(), (edges[1::2] - begin).tolist())


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """(piece, first, end) for rows sorted by key; a key never spans two shards."""
    held: dict[int, tuple[bytes, int]] = {}
    size, last = 0, None

    def searched() -> pa.RecordBatch:
        texts, copies = zip(*held.values())
        names = list(held)
        found = [(names[i], first, end) for i, first, end in repeated_windows(texts, copies)]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["piece", "first", "end"])

    for batch in batches:
        for key, piece, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last and size >= shard_bytes:
                yield searched()
                held, size = {}, 0
            last = key
            if piece not in held:
                held[piece] = text, copies
                size += len(text)
    if held:
        yield searched()


def repeats(texts: DataFrame, level: int = 0, shard_bytes: int = SHARD_BYTES, key_bytes: int = KEY_BYTES) -> DataFrame:
    """(row, first, end): runs of windows in ``texts`` (row, text) that stand elsewhere too, by their first bytes."""
    schema = "row bigint, at bigint, n bigint, key bigint, piece bigint, grams bigint"
    cut = written(map_texts(texts, partial(pieces, gram=GRAMS[level]), schema), "pieces")
    different = written(
        cut.groupBy("key", "piece").agg(
            F.count("*").alias("copies"), F.sum("grams").alias("grams"), F.min(F.struct("row", "at", "n")).alias("home")
        ),
        "different-pieces",
    )
    last = level + 1 == len(GRAMS)
    shared = written(
        different.groupBy("key")
        .agg(F.sum("grams").alias("grams"), F.sum(F.col("home.n") + WINDOW - 1).alias("bytes"))
        .where("grams > 1")
        .selectExpr("key", f"bytes > {key_bytes} AND NOT {last} AS crowded"),
        "shared-keys",
    )
    wanted = written(
        different.join(shared, "key")
        .groupBy("home.row")
        .agg(F.collect_list(F.struct("home.at", "home.n", "key", "piece", "copies", "crowded")).alias("wanted")),
        "wanted-pieces",
    )
    found = (
        only(texts, bitmap_of(wanted, "row", ROW_BITS))
        .join(wanted, "row")
        .select("text", "wanted")
        .transform(map_texts, cut_out, "key bigint, piece bigint, copies bigint, crowded boolean, text binary")
    )
    crowded = not shared.where("crowded").isEmpty()
    if crowded:
        found = written(found, "piece-texts")
    windows = (
        found.where("NOT crowded")
        .select("key", "piece", "copies", "text")
        .repartition("key")
        .sortWithinPartitions("key")
        .transform(map_texts, partial(shards, shard_bytes=shard_bytes), "piece bigint, first bigint, end bigint")
    )
    if crowded:
        again = found.where("crowded").selectExpr("piece AS row", "explode(array_repeat(text, int(least(copies, 2)))) AS text")
        windows = windows.union(repeats(again, level + 1, shard_bytes, key_bytes))
    # Written, so that Spark can split a piece that stands in very many documents.
    windows = written(windows.toDF("piece", "first", "end"), "repeated-windows")
    return cut.join(windows, "piece").selectExpr("row", "at + first AS first", "at + end AS end")


def only(texts: DataFrame, rows: np.ndarray) -> DataFrame:
    """``texts`` (row, text) without most of those whose row is not in the bitmap."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(rows, batch.column(0).to_numpy().view(np.uint64))))

    return map_texts(texts, kept, texts.schema)


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, spans, text) with the bytes that the listed windows cover taken out; ``spans`` are their places."""
    for batch in batches:
        spans, kept = [], []
        for text, windows in zip(batch.column(1), batch.column(2)):
            text, own = text.as_py(), []
            for first, end in sorted((w["first"], w["end"] + WINDOW - 1) for w in windows.as_py()):
                if own and first <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], end)
                else:
                    own.append([first, end])
            spans.append([{"first": a, "end": b} for a, b in own])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *(s[1] for s in own)], [*(s[0] for s in own), len(text)])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS), pa.array(kept, pa.binary())], names=["row", "spans", "text"])


def without_repeats(documents: DataFrame, **limits: int) -> tuple[DataFrame, DataFrame]:
    """The documents as (doc_id, row, text), and those that lose something as (row, spans, text left).

    ``row`` stands for the id and the text of a document.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    windows = written(
        repeats(rows.select("row", "text"), **limits).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("windows")),
        "windows",
    )
    parts = (
        only(rows.select("row", "text"), bitmap_of(windows, "row", ROW_BITS))
        .join(windows, "row")
        .transform(map_texts, without_spans, "row bigint, spans array<struct<first: bigint, end: bigint>>, text binary")
    )
    return rows, parts


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes, those in repeated stretches, and a digest of the rest."""
    rows, parts = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    removed = "aggregate(spans, 0L, (n, span) -> n + span.end - span.first)"
    parts = parts.selectExpr("row", f"{removed} AS removed", "size(spans) AS spans", "sha2(text, 256) AS kept").distinct()
    every = rows.selectExpr("doc_id", "row", "octet_length(text) AS n_bytes", "sha2(text, 256) AS digest")
    return every.join(parts, "row", "left").selectExpr(
        "doc_id",
        "CAST(n_bytes AS bigint) AS n_bytes",
        "coalesce(removed, 0L) AS n_removed",
        "CAST(coalesce(spans, 0) AS bigint) AS n_spans",
        "coalesce(kept, digest) AS kept_sha256",
    )
