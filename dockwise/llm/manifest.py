"""A Merkle manifest of a data set: one root digest, and for every document the proof that it is in it.

A document's leaf is the SHA-256 of its fields.  Within a source, leaves stand
in order of ``doc_id``; every three neighbours become one digest, level by
level, until one is left.  The digests of the sources, in order of source,
are joined in the same way into the root.

A leaf's place is written in digits of base three.  Blocks of ``FAN ** LEVELS``
leaves are shuffled together once, then grouped by one digit less at a time,
each group nesting the structs of its children, so a block ends as one row that
holds its whole tree.  Block digests are the leaves of the next blocks above.
On the way back every row is unfolded in place, and each child takes along the
digests beside it.  Only whole blocks meet their proofs from above in a join.
Places come from a range partitioning and its row counts, so a source that
holds most documents is spread like any other.

Nulls are leaves like other values (``-``), null sources and ids come first.
Rows with one ``doc_id`` stand in order of their leaves.  Other columns are
ignored.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.tables import written
from dockwise.session import table_path

FAN = 3
LEVELS = 6  # levels inside a block: 729 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf(**changed: str) -> Column:
    """Digest of a document's fields; a field can be given as another SQL expression."""
    values = [f"CAST({changed.get(name, name)} AS string)" for name in FIELDS]
    return F.expr(f"sha2(concat({', '.join(f"coalesce(concat(octet_length({v}), ':', {v}), '-')" for v in values)}), 256)")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (part, key, digest, data) with each one's ``place`` in its part and the part's ``height`` in levels."""
    dealt = written(
        leaves.repartitionByRange("part", "key", "digest").withColumn("shard", F.spark_partition_id()), "leaves"
    )
    part = Window.partitionBy("part")
    height = " + ".join(f"CAST(n > {FAN ** h} AS int)" for h in range(39))
    shards = (
        dealt.groupBy("part", "shard")
        .agg(F.count("*").alias("n"))
        .select(
            "part",
            "shard",
            (F.sum("n").over(part.orderBy("shard")) - F.col("n")).alias("earlier"),
            F.sum("n").over(part).alias("n"),
        )
        .selectExpr("part", "shard", "earlier", f"{height} AS height")
    )
    here = Window.partitionBy("part", "shard").orderBy("key", "digest")
    return (
        dealt.join(shards, ["part", "shard"])
        .withColumn("place", F.col("earlier") + F.row_number().over(here) - 1)
        .select("part", "place", "height", "digest", "data")
    )


def blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes``, its tree nested in ``children``, to be a node of the next level itself."""
    digits = [f"place div {FAN ** i} % {FAN} AS digit{i}" for i in range(1, LEVELS)]
    rows = nodes.selectExpr(
        "part", f"place div {FAN ** LEVELS} AS block", "height", *digits, f"struct(place % {FAN} AS digit, digest, data) AS node"
    ).repartition("part", "block")
    for level in range(LEVELS):
        above = [f"digit{i}" for i in range(level + 1, LEVELS)]
        rows = rows.groupBy("part", "block", "height", *above).agg(F.array_sort(F.collect_list("node")).alias("children"))
        # A part that is down to one digest is done; its digest goes up as it is.
        digest = f"CASE WHEN height > {level} THEN sha2(array_join(children.digest, ''), 256) ELSE children[0].digest END"
        if above:
            rows = rows.selectExpr(
                "part", "block", "height", *above[1:], f"struct({above[0]} AS digit, {digest} AS digest, children) AS node"
            )
    return rows.selectExpr("part", "block AS place", "height", f"{digest} AS digest", "children")


def unfolded(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The nodes in each block (digest, data) with their places and the steps from each to the root."""
    for level in reversed(range(LEVELS)):
        rows = rows.select(
            "part", "place", "height", "steps", *keep,
            F.col("children.digest").alias("run"), F.posexplode("children").alias("i", "child"),
        ).selectExpr(
            "part",
            f"place * {FAN} + child.digit AS place",
            "height",
            f"""CASE WHEN height > {level} THEN concat(array(struct(
                array_join(slice(run, 1, i), '') AS before, array_join(slice(run, i + 2, {FAN}), '') AS after)), steps)
                ELSE steps END AS steps""",
            *keep,
            *(["child.children"] if level else ["child.digest", "child.data"]),
        )
    return rows.drop("height")


def tree(leaves: DataFrame) -> list[DataFrame]:
    """The blocks over ``leaves``, lowest first; the last table has one row per part."""
    nodes, levels = placed(leaves), []
    while True:
        levels.append(written(blocks(nodes), "blocks"))
        if levels[-1].where(f"height > {LEVELS}").isEmpty():
            return levels
        nodes = levels[-1].selectExpr(
            "part", "place", f"greatest(height - {LEVELS}, 0) AS height", "digest", "CAST(NULL AS string) AS data"
        )


def proved(levels: list[DataFrame], tops: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every leaf with its steps to the root; ``tops`` has the steps above each part and the columns to keep."""
    rows = tops.withColumn("place", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        rows = unfolded(level.drop("digest").join(rows.select("part", "place", "steps", *keep), ["part", "place"]), keep)
    return rows.drop("place")


def manifest(documents: DataFrame, data: Column | str) -> DataFrame:
    """(leaf, data, steps, subroot, root) of every document.

    ``steps`` has one (before, after) for each level up to the root: the
    digests that stand to both sides.  ``data`` is taken along as it is.
    """
    leaves = documents.select(
        F.expr("coalesce(concat('=', source), '')").alias("part"),
        F.col("doc_id").alias("key"),
        leaf().alias("digest"),
        (F.expr(data) if isinstance(data, str) else data).alias("data"),
    )
    by_source = tree(leaves)
    over_sources = tree(by_source[-1].selectExpr("'' AS part", "part AS key", "digest", "struct(part, digest) AS data"))
    root = over_sources[-1].selectExpr("part", "digest AS root", f"{NO_STEPS} AS steps")
    subroots = proved(over_sources, root, ["root"]).selectExpr("data.part", "data.digest AS subroot", "root", "steps")
    return proved(by_source, subroots, ["subroot", "root"]).withColumnRenamed("digest", "leaf").drop("part")


def folded(start: str) -> str:
    """SQL for the root that a leaf and its steps lead to."""
    return f"aggregate(steps, {start}, (digest, step) -> sha2(concat(step.before, digest, step.after), 256))"


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, and check the proofs against a copy in which half the documents lost their line breaks."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    altered = F.expr("crc32(CAST(doc_id AS string)) % 2 = 0")
    found = F.when(altered, leaf(text="replace(text, '\n', '')"))
    return (
        manifest(documents, F.struct("doc_id", found.alias("found")))
        .withColumn("folded_root", F.expr(folded("coalesce(data.found, leaf)")))
        .selectExpr(
            "data.doc_id",
            "leaf",
            "subroot",
            "root",
            "sha2(array_join(transform(steps, s -> s.before || s.after), ''), 256) AS proof_sha256",
            "folded_root",
            "folded_root = root AS verified",
        )
    )
