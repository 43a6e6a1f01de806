"""Quality rules with cross-document line frequency, in DataFrame functions only.

Two kinds of rule.  A text's own counts fail it when it is very short or
repeats itself.  Lines that many different documents of one source share
(menus, notices, sign-offs) are taken out of the account, and a document of
which too little is left without them is rejected as depleted.

Copies of one text must not turn its own lines into boilerplate.  Exact copies
count as one document.  Near copies have nearly all their text in common, a
fifth of it at most being their own.  A line therefore counts as shared if enough
different documents hold it beside more text of their own than that, however many
pages hold nothing else.  Where pages have little besides their menu, it is also
enough that most of those that hold the line have some other line of their own;
near copies rather have altered forms of lines that the others still hold.  An
altered line is known by its first or last words.

A null or empty text has no words and fails.  A null source is a source of its
own.  Each row is judged by itself, also if its ``doc_id`` is repeated.  Other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import written
from dockwise.session import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words in a repeated passage
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
MAX_SOURCE_DOCUMENTS = 20  # different documents of a source that may share a line
EDGE = 3  # words at either end by which an altered line is known
MIN_LEFT_PCT = 20  # characters a document must keep without shared lines
COPY_OWN_PCT = 20  # characters of its own that a near copy can have


def text_counts(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, a code of its text, and its lines as (code, length, edges).

    Each step is a column of its own, so long arrays are built once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        documents.select("doc_id", F.col("source").cast("string").alias("source"), text.alias("text"))
        .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
        .withColumn("lines", lines)
        .selectExpr(
            "doc_id",
            "source",
            "CAST(size(words) AS BIGINT) AS n_words",
            "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
            f"CAST(regexp_count(text, r'{SYMBOLS}') AS BIGINT) AS n_symbols",
            "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
            "xxhash64(text) AS version",
            "transform(lines, x -> struct(lower(trim(x)) AS line, length(x) AS length)) AS lines",
            "transform(words, w -> xxhash64(w)) AS codes",
        )
        .withColumn(
            "lines",
            F.expr(
                "transform(lines, x -> struct(xxhash64(source, x.line) AS code, x.length AS length, "
                f"IF(size(split(x.line, ' ', {2 * EDGE})) < {2 * EDGE}, array(), array("
                f"xxhash64(source, 'first', substring_index(x.line, ' ', {EDGE})), "
                f"xxhash64(source, 'last', substring_index(x.line, ' ', -{EDGE})))) AS edges))"
            ),
        )
        .withColumn(
            "grams",
            F.expr(
                f"slice(transform(codes, (c, i) -> xxhash64({', '.join(['c', *(f'get(codes, i + {k})' for k in range(1, WINDOW))])})), "
                f"1, greatest(size(codes) - {WINDOW - 1}, 0))"
            ),
        )
        # Only texts that repeat a window are sorted.
        .withColumn(
            "ordered",
            F.expr(
                "IF(size(array_distinct(grams)) = size(grams), array(), "
                "array_sort(transform(grams, (g, i) -> struct(g AS code, i AS at))))"
            ),
        )
        .withColumn(
            "again",
            F.expr(
                "array_sort(transform(filter(ordered, (g, i) -> "
                "g.code = get(ordered, i - 1).code OR g.code = get(ordered, i + 1).code), g -> g.at))"
            ),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            f"aggregate(transform(again, (p, i) -> least({WINDOW}, coalesce(get(again, i + 1) - p, {WINDOW}))), "
            "0L, (n, x) -> n + x) AS n_repeat_words",
            "version",
            "lines",
        )
    )


def common_lines(counted: DataFrame) -> DataFrame:
    """The lines that too many different texts of their source hold, as (code, edges)."""
    return (
        counted.selectExpr("version", "explode(array_distinct(transform(lines, x -> struct(x.code, x.edges)))) AS line")
        .selectExpr("version", "line.code", "line.edges")
        .distinct()
        .groupBy("code", "edges")
        .agg(F.count("*").alias("n"))
        .where(f"n > {MAX_SOURCE_DOCUMENTS}")
        .select("code", "edges")
    )


def found_lines(counted: DataFrame, common: DataFrame) -> DataFrame:
    """Every document's lines that are common ones (``whole``) or altered forms of them."""
    keys = common.selectExpr("explode(array_append(edges, code)) AS key").distinct()
    return (
        counted.selectExpr("row", "version", "aggregate(lines.length, 0L, (n, x) -> n + x) AS chars", "posexplode(lines) AS (at, line)")
        .selectExpr("row", "version", "chars", "at", "line.code", "line.length", "explode(array_append(line.edges, line.code)) AS key")
        .join(keys, "key")
        .groupBy("row", "version", "chars", "at", "code", "length")
        .agg(F.expr("bool_or(key = code)").alias("whole"))
    )


def shared_lines(found: DataFrame) -> DataFrame:
    """Codes of the common lines that do not owe their number to near copies of one text."""
    own = (
        found.groupBy("row", "chars")
        .agg(F.sum("length").alias("known"))
        .selectExpr("row", "chars > known AS own", f"100 * (chars - known) > {COPY_OWN_PCT} * chars AS apart")
    )
    return (
        found.where("whole")
        .join(own, "row")
        .groupBy("code", "version")
        .agg(F.expr("bool_or(own)").alias("own"), F.expr("bool_or(apart)").alias("apart"))
        .groupBy("code")
        .agg(F.count("*").alias("n"), F.count_if("own").alias("own"), F.count_if("apart").alias("apart"))
        .where(f"apart > {MAX_SOURCE_DOCUMENTS} OR own > {MAX_SOURCE_DOCUMENTS} AND 2 * own >= n")
        .select("code")
    )


def judged(documents: DataFrame) -> DataFrame:
    """Every document's counts, whether they fail it, and whether it is kept."""
    counted = written(text_counts(documents).withColumn("row", F.monotonically_increasing_id()), "text-counts")
    found = written(found_lines(counted, written(common_lines(counted), "common-lines")), "found-lines")
    depleted = (
        found.where("whole")
        .join(written(shared_lines(found), "shared-lines"), "code")
        .groupBy("row", "chars")
        .agg(F.sum("length").alias("gone"))
        .where(f"100 * (chars - gone) < {MIN_LEFT_PCT} * chars")
        .selectExpr("row", "true AS depleted")
    )
    return (
        counted.drop("lines", "version")
        .join(depleted, "row", "left")
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND depleted IS NULL"))
        .drop("row", "depleted")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judged(spark.read.parquet(table_path(data_dir, "documents")))


def drop_rejected(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without rejected ones; texts stay as they are.

    Rows repeated under one ``doc_id`` go together if any of them is rejected.
    """
    rejected = written(
        judged(documents).where("NOT kept").select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected"
    )
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")
