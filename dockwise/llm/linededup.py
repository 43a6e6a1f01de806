"""Line de-duplication: drop lines that many documents share.

Two passes over the texts.  The first counts, per distinct line, the documents
that hold it; counts are combined inside each batch before the shuffle, so a
line in a third of all documents stays cheap.  Lines found often enough go
into a sharded minimal perfect hash (``lineindex``); in the second pass each
document probes its arrays, so lines are never joined and texts never
shuffled.

A line's key is the line without white space at both ends and with A-Z
lower-cased.  A null or empty text is one empty line; empty keys are never
dropped.  Every row counts as one document.  Other columns are kept as they
are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.lineindex import LineIndex, shard_sql
from dockwise.llm.tables import map_texts, written
from dockwise.llm.wordhash import chunks
from dockwise.session import table_path

MIN_DOCUMENTS = 10
PROBE_BYTES = 4 << 20  # text whose lines probe the index together


def keys(lines: list[bytes]) -> np.ndarray:
    """Code of each line's key; 0 for an empty key."""
    digest = xxhash.xxh3_64_intdigest
    stripped = (line.strip().lower() for line in lines)
    return np.array([digest(key) or 1 if key else 0 for key in stripped], np.uint64)


def line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, n): documents of a batch that hold the line."""
    for batch in batches:
        for _, texts in chunks(batch.column(0).to_pylist(), PROBE_BYTES):
            codes, n = np.unique(np.concatenate([np.unique(keys(t.split(b"\n"))) for t in texts]), return_counts=True)
            some = codes != 0
            yield pa.RecordBatch.from_arrays([pa.array(codes[some].view(np.int64)), pa.array(n[some])], names=["code", "n"])


def common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """The index of lines found in at least ``min_documents`` documents, with their counts."""
    counts = (
        documents.select(F.col("text").cast("binary").alias("text"))
        .transform(map_texts, line_counts, "code bigint, n bigint")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_documents)
    )
    return LineIndex.write(written(counts, "common-lines"))


def probed(texts: list[bytes | None], index: LineIndex) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """Each text with its lines and which of them the index holds."""
    for _, run in chunks(texts, PROBE_BYTES):
        lines = [t.split(b"\n") for t in run]
        drop = index.count(keys([line for own in lines for line in own])) > 0
        yield from zip(run, lines, np.split(drop, np.cumsum([len(own) for own in lines])[:-1]))


def looked_up(texts: list[bytes | None], found: pa.Array) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """The same from the indexed codes found for each text."""
    for text, codes in zip(texts, found):
        lines = (text or b"").split(b"\n")
        known = codes.values.to_numpy().view(np.uint64) if codes.is_valid else np.zeros(0, np.uint64)
        yield text or b"", lines, np.isin(keys(lines), known) if len(known) else np.zeros(len(lines), bool)


def cleaned(texts: list[bytes | None], batch: pa.RecordBatch, index: LineIndex) -> Iterator[tuple[int, int, bytes]]:
    """(lines, dropped lines, remaining text) of each text; beyond a held index the batch ends in the codes found."""
    for text, lines, drop in probed(texts, index) if index.fits else looked_up(texts, batch.columns[-1]):
        n = int(drop.sum())
        yield len(lines), n, b"\n".join(line for line, gone in zip(lines, drop.tolist()) if not gone) if n else text


def digests(batches: Iterator[pa.RecordBatch], index: LineIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(n, gone, hashlib.sha256(t).hexdigest()) for n, gone, t in cleaned(batch.column(1).to_pylist(), batch, index)]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def replace_text(batches: Iterator[pa.RecordBatch], index: LineIndex, place: int, width: int) -> Iterator[pa.RecordBatch]:
    """The first ``width`` columns with cleaned texts; a text that loses no line stays as it is, null included."""
    for batch in batches:
        texts = pc.cast(batch.column(place), pa.binary()).to_pylist()
        new = [old if not gone else t for old, (_, gone, t) in zip(texts, cleaned(texts, batch, index))]
        rows = batch.select(list(range(width)))
        yield rows.set_column(place, rows.schema.field(place), pa.array(new, pa.binary()).cast(rows.schema.field(place).type))


def line_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, code): the distinct lines of each named text."""
    for batch in batches:
        codes = [np.setdiff1d(keys((t or b"").split(b"\n")), [0]).astype(np.uint64) for t in batch.column(1).to_pylist()]
        names = batch.column(0).take(pa.array(np.repeat(np.arange(len(codes)), [len(c) for c in codes])))
        found = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([names, pa.array(found.view(np.int64))], names=["name", "code"])


def indexed_codes(batches: Iterator[pa.RecordBatch], index: LineIndex) -> Iterator[pa.RecordBatch]:
    """The rows whose code the index holds."""
    for batch in batches:
        yield batch.filter(pa.array(index.count(batch.column(1).to_numpy().view(np.uint64)) > 0))


def with_found(rows: DataFrame, index: LineIndex) -> DataFrame:
    """``rows``, and beyond a held index a last column with the indexed codes of each text, null for none.

    Texts are named by their digest, so copies share one entry.  A line in a
    third of all documents fills one shard's rows; Spark splits those over
    several tasks, as it splits the copies of one text in the join.
    """
    if index.fits:
        return rows
    name, found = (letter * (1 + max(map(len, rows.columns))) for letter in "nf")  # longer than any column's name
    digest = "unhex(md5(CAST(text AS BINARY)))"
    codes = (
        map_texts(rows.selectExpr(f"{digest} AS name", "CAST(text AS BINARY) AS text"), line_codes, "name binary, code bigint")
        .selectExpr("*", f"{shard_sql('code', index.shards)} AS shard")
        .hint("rebalance", F.col("shard"))
        .sortWithinPartitions("shard")
        .select("name", "code")
        .mapInArrow(partial(indexed_codes, index=index), "name binary, code bigint")
    )
    hits = written(codes.groupBy(F.col("name").alias(name)).agg(F.collect_set("code").alias(found)), "line-hits")
    return rows.join(hits, F.expr(f"{digest} = {name}"), "left").drop(name)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, those dropped, and a digest of the text that stays."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    index = common_lines(documents)
    return map_texts(
        with_found(rows, index),
        partial(digests, index=index),
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_lines bigint, n_dropped bigint, kept_sha256 string",
    )


def drop_common_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with the lines that many of them share removed from their texts."""
    index = common_lines(documents)
    replace = partial(replace_text, index=index, place=documents.columns.index("text"), width=len(documents.columns))
    return map_texts(with_found(documents, index), replace, documents.schema)
