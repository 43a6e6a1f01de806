"""From raw documents to token ids: the corpus preparation stages, in order.

Each stage takes the documents its predecessor kept, with all their columns,
and is written to the shared work folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import decontaminate, encode, linededup, quality, simhash
from dockwise.llm.tables import written
from dockwise.session import table_path

STAGES = [
    ("quality rules", quality.drop_rejected),
    ("line dedup", linededup.drop_common_lines),
    ("near-duplicates", simhash.drop_near_duplicates),
    ("benchmark decontamination", decontaminate.drop_contaminated),
    ("token ids", encode.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
