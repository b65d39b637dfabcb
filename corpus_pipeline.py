"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` names the stages and their functions. Each takes the documents that
the stage before it kept and returns those that it keeps; the last one returns
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality
from starloom.llm.repeats import drop_repeats
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.storage import stored
from starloom.llm.toxicity import drop_toxic


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that look like junk."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject toxic documents, as the table ``labels`` marks them."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document already holds."""
    return drop_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each one returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
