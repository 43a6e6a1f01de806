"""A sharded minimal perfect hash over line codes, with a fingerprint and a count per line.

Codes are 64-bit hashes.  A shard's hash has levels: each level is a bit array
in which a code takes the bit its level hash names, unless another code wants
the same one; those go on to the next level.  The number of set bits before a
code's own bit is its place, so ``n`` codes use places 0 to n - 1 with nothing
wasted and no keys stored beside the fingerprints.

Spark builds the shards, one bounded group each, and writes them to the shared
work folder.  Tasks read only the shards they need and hold a few of them
(``HELD_SHARDS``).  Codes for a larger index are best sorted by shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark.sql import DataFrame

from dockwise.llm.wordhash import BYTE_BASE, MASK, mix
from dockwise.session import fresh_path

SHARD_LINES = 500_000  # lines in a shard, about 7 MB
HELD_SHARDS = 8  # shards a task keeps in memory
SPARE = 2  # bits per code on each level

INDEX = "shard int, sizes array<bigint>, bits binary, fingerprints binary, counts binary"


def places(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit each code names on a level of ``size`` bits."""
    return (mix(codes + np.uint64((level + 1) * BYTE_BASE & MASK)) % np.uint64(size)).astype(np.int64)


class Shard:
    """One minimal perfect hash with its arrays."""

    def __init__(self, sizes: list[int], bits: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray):
        self.sizes, self.bits, self.fingerprints, self.counts = sizes, bits, fingerprints, counts
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])  # set bits before each byte

    @classmethod
    def build(cls, codes: np.ndarray, counts: np.ndarray) -> Shard:
        """Index distinct codes."""
        sizes, levels, left = [], [], codes
        while len(left):
            size = -(-SPARE * len(left) // 8) * 8
            place = places(left, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[place]]
        bits = np.packbits(np.concatenate(levels), bitorder="little") if levels else np.zeros(0, np.uint8)
        shard = cls(sizes, bits, np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint32))
        at = shard.index(codes)
        shard.fingerprints[at], shard.counts[at] = codes, np.minimum(counts, 0xFFFFFFFF)
        return shard

    def index(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code; a code that was not indexed gets some place or -1."""
        out, left, before = np.full(len(codes), -1), np.arange(len(codes)), 0
        for level, size in enumerate(self.sizes):
            place = before + places(codes[left], level, size)
            byte, bit = self.bits[place >> 3], (place & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 > 0
            lower = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[left[hit]] = (self.rank[place >> 3] + lower)[hit]
            left, before = left[~hit], before + size
        return out

    def count(self, codes: np.ndarray) -> np.ndarray:
        """The count of each code, 0 for codes that were not indexed."""
        if not len(self.counts):
            return np.zeros(len(codes), np.uint32)
        at = self.index(codes)
        return np.where((at >= 0) & (self.fingerprints[at] == codes), self.counts[at], 0)


def shard_of(codes: np.ndarray, shards: int) -> np.ndarray:
    return ((codes >> np.uint64(1)) % np.uint64(shards)).astype(np.int64)


def shard_sql(code: str, shards: int) -> str:
    return f"CAST(shiftrightunsigned({code}, 1) % {shards} AS INT)"


def build_shards(rows: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """One index row per shard in a task's rows, which hold whole shards only."""
    table = pa.Table.from_batches(rows, schema=pa.schema([("code", pa.int64()), ("n", pa.int64())]))
    codes, counts = (table.column(c).to_numpy() for c in ("code", "n"))
    codes = codes.view(np.uint64)
    own = shard_of(codes, shards)
    for number in np.unique(own):
        here = own == number
        made = Shard.build(codes[here], counts[here])
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": int(number),
                    "sizes": made.sizes,
                    "bits": made.bits.tobytes(),
                    "fingerprints": made.fingerprints.tobytes(),
                    "counts": made.counts.tobytes(),
                }
            ],
            schema=pa.schema(
                [("shard", pa.int32()), ("sizes", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("bits", "fingerprints", "counts"))]
            ),
        )


class LineIndex:
    """The written shards of an index, opened by tasks as they need them."""

    def __init__(self, path: str, shards: int):
        self.path, self.shards = path, shards
        self.fits = shards <= HELD_SHARDS  # a task can hold the whole index
        self.held: dict[int, Shard] = {}

    @classmethod
    def write(cls, lines: DataFrame) -> LineIndex:
        """Index a table of distinct (code BIGINT, n BIGINT)."""
        spark = lines.sparkSession
        shards = max(1, -(-lines.count() // SHARD_LINES))
        path = fresh_path(spark, "line-index")
        (
            lines.selectExpr("code", "n", f"{shard_sql('code', shards)} AS shard")
            .repartition(shards, "shard")
            .select("code", "n")
            .mapInArrow(partial(build_shards, shards=shards), INDEX)
            .write.partitionBy("shard")
            .parquet(path)
        )
        return cls(path, shards)

    def shard(self, number: int) -> Shard:
        """One shard; the one read first makes room when too many are held."""
        if number not in self.held:
            if len(self.held) >= HELD_SHARDS:
                del self.held[next(iter(self.held))]
            system, folder = pyarrow.fs.FileSystem.from_uri(self.path if ":" in self.path else f"file://{self.path}")
            folder = f"{folder}/shard={number}"
            found = []
            if system.get_file_info(folder).type == pyarrow.fs.FileType.Directory:
                found = ds.dataset(folder, format="parquet", filesystem=system).to_table().to_pylist()
            row = found[0] if found else {"sizes": [], "bits": b"", "fingerprints": b"", "counts": b""}
            self.held[number] = Shard(
                row["sizes"],
                np.frombuffer(row["bits"], np.uint8),
                np.frombuffer(row["fingerprints"], np.uint64),
                np.frombuffer(row["counts"], np.uint32),
            )
        return self.held[number]

    def count(self, codes: np.ndarray) -> np.ndarray:
        """The count of each code, 0 if not indexed."""
        out, own = np.zeros(len(codes), np.int64), shard_of(codes, self.shards)
        order = np.argsort(own, kind="stable")
        numbers, begins = np.unique(own[order], return_index=True)
        for number, at in zip(numbers.tolist(), np.split(order, begins[1:])):
            out[at] = self.shard(number).count(codes[at])
        return out
