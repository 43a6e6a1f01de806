"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Few texts are labelled, and an unlabelled text may be toxic too.  The
classifier is therefore trained on positives and unlabelled texts only, with
the non-negative risk estimator: the loss of calling unlabelled texts clean is
corrected by the share of toxic ones among them (the class prior), and kept
from falling below zero, which would reward fitting noise.

Features are the presence of words and of word beginnings.  Training uses a
sample of bounded size (``MAX_POSITIVES``, ``MAX_UNLABELLED``), taken by hash,
so it does not depend on order or source; every text is scored whole.  Spark
counts the sample's features, and only those the classifier uses are collected.

A fifth of all documents, by the CRC-32 of ``doc_id``, is held out: neither
their labels nor their texts are used in training.  A null text counts as
empty; a text without known features gets the score of an empty one.  Without
any confirmed toxic text every score is the class prior.  Rows repeated under
one ``doc_id`` are scored each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import map_texts, written
from dockwise.llm.wordhash import PLAIN, chunks, words_of
from dockwise.session import table_path

MAX_POSITIVES, MAX_UNLABELLED = 4000, 12000  # texts to train on
FEATURE_BITS = 20
BEGINNINGS = (5, 7)  # bytes of word beginnings
KEPT_FEATURES = 2048
MIN_TEXTS = 4  # toxic training texts a feature must stand in
CERTAINTY = 4  # standard deviations by which it must be commoner there than at large
STEPS, RATE, DECAY = 400, 0.05, 1e-4
PRIOR = 0.1  # share of toxic texts where labels do not tell


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each word and word beginning; a pair can repeat."""
    words = words_of(texts, PLAIN)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    codes = [words.codes, *(words.prefix_codes(n) for n in BEGINNINGS)]
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    return np.tile(text, len(codes)), (np.concatenate(codes) & mask).astype(np.int32)


def feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(features([t.as_py() or b""])[1]) for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int32()))], names=["confirmed", "unlabelled", "features"]
        )


@dataclass
class Model:
    """A weight per feature, 0 for unused ones, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        text, feature = features(texts)
        used = np.flatnonzero(self.weights[feature])
        pairs = np.unique((text[used].astype(np.int64) << FEATURE_BITS) | feature[used])
        total = np.bincount(pairs >> FEATURE_BITS, self.weights[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
        return sigmoid(total + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def told_features(in_pos: np.ndarray, in_unl: np.ndarray, positives: int, unlabelled: int) -> np.ndarray:
    """The features that tell most, from the numbers of confirmed and unlabelled texts that have each."""
    share, base = in_pos / positives, (in_unl + 1) / (unlabelled + 1)
    # What a feature tells: how much more often toxic texts have it than texts at large.
    spread = np.sqrt(base / positives)  # what chance alone makes of the share
    sure = (in_pos >= MIN_TEXTS) & (share > 2 * base) & (share - base > CERTAINTY * spread)
    told = np.where(sure, share * np.log(np.maximum(share, 1e-12) / base), 0)
    chosen = np.argsort(-told, kind="stable")[:KEPT_FEATURES]
    return chosen[told[chosen] > 0]


def fit(positives: list[np.ndarray], unlabelled: list[np.ndarray], chosen: np.ndarray, prior: float) -> Model:
    """Train on sets of ``chosen`` features, given by their places there, by the non-negative positive-unlabelled risk."""
    size = 1 << FEATURE_BITS
    if not positives or not unlabelled:
        return Model(np.zeros(size), float(np.log(prior / (1 - prior))))
    rows = [*positives, *unlabelled]
    text, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    known = len(positives)
    weights, first, second = np.zeros((3, len(chosen) + 1))  # the last one is the bias
    weights[-1] = np.log(prior / (1 - prior))
    for turn in range(1, STEPS + 1):
        out = sigmoid(np.bincount(text, weights[column], len(rows)) + weights[-1])
        slope = out * (1 - out)
        # Sigmoid loss: calling a text clean costs `out`, calling it toxic costs `1 - out`.
        negative_risk = out[known:].mean() - prior * out[:known].mean()
        push = np.r_[-prior * slope[:known] / known, slope[known:] / (len(rows) - known)]
        if negative_risk >= 0:
            push[:known] -= prior * slope[:known] / known
        else:  # overfitted: step back on the negative part alone
            push = np.r_[prior * slope[:known] / known, -slope[known:] / (len(rows) - known)]
        gradient = np.r_[np.bincount(column, push[text], len(chosen)) + DECAY * weights[:-1], push.sum()]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= RATE * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
    table = np.zeros(size)
    table[chosen] = weights[:-1]
    return Model(table, float(weights[-1]))


def first_ids(rows: DataFrame, code: Column, limit: int) -> DataFrame:
    """The ``limit`` rows of ``doc_id`` with the smallest codes.

    Codes spread evenly, so about twice as many rows lie below a known bound,
    and only those are ordered.  If repeated ids leave too few there, all are.
    """
    total = rows.count()
    below = rows.where(code < int(2 * limit / total * 2**64) - 2**63) if total > 2 * limit else rows
    if total > 2 * limit and below.count() < limit:
        below = rows
    return below.orderBy(code, "doc_id").limit(limit)


def places_of(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's chosen features, by their places in ``chosen``."""
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    for batch in batches:
        sets = [place[t.values.to_numpy()] for t in batch.column(2)]
        yield batch.set_column(2, "features", pa.array([x[x >= 0] for x in sets], pa.list_(pa.int32())))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """The classifier, from training rows only."""
    known = labels.where(~held_out())
    prior = known.select(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    prior = min(max(PRIOR if prior is None else prior, 0.01), 0.5)
    confirmed = known.where("toxic = 1").select("doc_id").distinct()
    ids = documents.sparkSession.createDataFrame(
        first_ids(confirmed, F.xxhash64("doc_id"), MAX_POSITIVES)
        .selectExpr("doc_id AS id", "true AS confirmed", "false AS unlabelled")
        .union(
            first_ids(documents.where(~held_out()).select("doc_id"), F.xxhash64("doc_id", F.lit(1)), MAX_UNLABELLED)
            .selectExpr("doc_id AS id", "false AS confirmed", "true AS unlabelled")
        )
        .groupBy("id").agg(F.max("confirmed").alias("confirmed"), F.max("unlabelled").alias("unlabelled"))
        .collect(),
        f"id {dict(documents.dtypes)['doc_id']}, confirmed boolean, unlabelled boolean",
    )
    schema = "confirmed boolean, unlabelled boolean, features array<int>"
    sample = written(
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(ids), F.expr("doc_id = id"))  # MAX_POSITIVES + MAX_UNLABELLED rows at most
        .select("confirmed", "unlabelled", "text")
        .transform(map_texts, feature_sets, schema),
        "toxicity-sample",
    )
    texts = sample.selectExpr("count_if(confirmed)", "count_if(unlabelled)").first()
    if not all(texts):
        return fit([], [], np.zeros(0, int), prior)
    counts = (  # 2 ** FEATURE_BITS rows at most
        sample.selectExpr("confirmed", "unlabelled", "explode(features) AS feature")
        .groupBy("feature")
        .agg(F.expr("count_if(confirmed) AS in_pos"), F.expr("count_if(unlabelled) AS in_unl"))
        .where(F.col("in_pos") >= MIN_TEXTS)
        .toArrow()
    )
    have = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    have[:, counts["feature"].to_numpy()] = [counts["in_pos"].to_numpy(), counts["in_unl"].to_numpy()]
    chosen = told_features(*have, *texts)
    used = sample.mapInArrow(partial(places_of, chosen=chosen), schema).toArrow().to_pydict()
    sets = [np.array(x, np.int64) for x in used["features"]]
    return fit(*([x for x, own in zip(sets, used[c]) if own] for c in ("confirmed", "unlabelled")), chosen, prior)


def score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [model.scores(run) for _, run in chunks(batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.concatenate(parts) if parts else [], pa.float64())],
            names=["doc_id", "held_out", "score"],
        )


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, score) per document."""
    rows = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    return map_texts(
        rows,
        partial(score_batches, model=model),
        f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, score double",
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = train(documents, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity(documents, model).withColumn("predicted", F.expr("CAST(score >= 0.5 AS INT)"))
