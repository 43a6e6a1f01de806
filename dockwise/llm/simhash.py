"""SimHash near-duplicates: 64-bit fingerprints linked at two or fewer differing bits.

Anchors come from a covering code: the 64 bits are cut into nine blocks of
seven and one single bit, and an anchor is a codeword of the perfect Hamming
(7, 4) code in every block.  Every 64-bit word lies within one bit per block
of exactly one anchor.

Two fingerprints that differ in two bits have a word halfway between them,
one bit from each.  So each distinct fingerprint is replicated to the anchors
of all words within one bit of it (about 26 on average); every linked pair
then meets at an anchor.  Where an anchor holds several fingerprints they are
compared through those halfway words: fingerprints one bit from the same word
are at most two bits apart, and the other way round.  A word has 65 such
neighbours at most, so no anchor, however full, leads to all pairs being
compared.

Only distinct fingerprints take part.  Copies of a text, however many, are
one fingerprint and meet their documents again in a join at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.components import components
from dockwise.llm.tables import map_texts, written
from dockwise.session import table_path

SHINGLE = 3  # words in a shingle
SEED = 42
BLOCKS, BLOCK = 9, 7  # blocks of the covering code; bit 63 stands alone

# Syndrome of a 7-bit block under the Hamming code: the 1-based place of the bit to flip, or 0.
SYNDROME = np.array([np.bitwise_xor.reduce([p + 1 for p in range(BLOCK) if v >> p & 1] or [0]) for v in range(1 << BLOCK)])
NEAREST = np.array([v ^ (1 << s - 1 if s else 0) for v, s in enumerate(SYNDROME)], np.uint64)


def fingerprint(text: bytes | None) -> int:
    """SimHash over the 3-word shingles of a text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    if len(words) < SHINGLE:
        codes = [digest(joined, SEED)]
    else:
        codes = [digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[SHINGLE - 1 :])]
    votes = np.zeros(64, np.int64)
    for begin in range(0, len(codes), 1 << 16):
        part = np.array(codes[begin : begin + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(codes), bitorder="little").view("<u8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, code) per document."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_texts(rows, fingerprint_batches, f"doc_id {dict(rows.dtypes)['doc_id']}, code bigint")


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchor nearest to each 64-bit word."""
    out = words & np.uint64(1 << 63)
    for block in range(BLOCKS):
        shift = np.uint64(block * BLOCK)
        out |= NEAREST[(words >> shift) & np.uint64((1 << BLOCK) - 1)] << shift
    return out


def halfway(codes: np.ndarray) -> np.ndarray:
    """Each code and its 64 neighbours at one bit, one row per code."""
    flips = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return codes[:, None] ^ flips


def replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, code) for every anchor that a linked fingerprint could share."""
    for batch in batches:
        all_codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for begin in range(0, len(all_codes), 4096):
            codes = all_codes[begin : begin + 4096]
            near = np.sort(anchors(halfway(codes)), axis=1)
            fresh = np.ones(near.shape, bool)
            fresh[:, 1:] = near[:, 1:] != near[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(near[fresh].view(np.int64)), pa.array(np.repeat(codes, fresh.sum(axis=1)).view(np.int64))],
                names=["anchor", "code"],
            )


def meeting_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, code) for the words within one bit of a code that belong to the row's anchor."""
    for batch in batches:
        anchor, code = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
        for begin in range(0, len(code), 4096):
            some = slice(begin, begin + 4096)
            words = halfway(code[some])
            own = anchors(words) == anchor[some][:, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[own].view(np.int64)), pa.array(np.repeat(code[some], own.sum(axis=1)).view(np.int64))],
                names=["word", "code"],
            )


def links(codes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct codes at most two bits apart, directly or through one another."""
    placed = codes.mapInArrow(replicas, "anchor bigint, code bigint")
    shared = placed.selectExpr(
        "anchor", "code", "min(code) OVER (PARTITION BY anchor) AS low", "max(code) OVER (PARTITION BY anchor) AS high"
    ).where("low < high")
    met = shared.select("anchor", "code").mapInArrow(meeting_words, "word bigint, code bigint")
    return (
        met.groupBy("word")
        .agg(F.collect_set("code").alias("codes"))  # 65 at most
        .where("size(codes) > 1")
        .selectExpr("array_min(codes) AS a", "explode(codes) AS b")
        .where("a <> b")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document its fingerprint and the smallest ``doc_id`` reachable over links.

    Returns doc_id, code (the fingerprint as a signed 64-bit number) and
    component_id.  Null, empty and blank texts share fingerprint 0.  Rows
    repeated under one ``doc_id`` link the components of their texts' codes
    only if the codes link; a null ``doc_id`` is linked like any other but is
    no component's smallest id unless it has no other.  Other columns are
    ignored.
    """
    docs = written(fingerprints(documents), "fingerprints")
    codes = written(docs.groupBy("code").agg(F.min("doc_id").alias("low_id")), "codes")
    roots = components(links(codes.select("code")))
    rooted = codes.join(roots, F.expr("code = node"), "left").selectExpr("code", "low_id", "coalesce(root, code) AS root")
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("code", "component_id")
    return docs.join(named, "code").select("doc_id", "code", "component_id")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.selectExpr("doc_id", "lpad(lower(hex(code)), 16, '0') AS fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with one document, the smallest ``doc_id``, of each near-duplicate group.

    Repeated rows of the kept ``doc_id`` are that same document and stay.
    """
    found = near_duplicates(documents)
    extra = written(
        found.where("NOT (doc_id <=> component_id)").select(F.col("doc_id").alias("extra_id")).distinct(), "near-copies"
    )
    return documents.join(extra, documents["doc_id"].eqNullSafe(extra["extra_id"]), "left_anti")
