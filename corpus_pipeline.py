"""From raw documents to packed training sequences, in five stages.

1. quality: documents that the quality rules reject go.
2. site lines: lines that a source repeats on many of its documents go.
3. near-duplicates: one document of each group stays.
4. mixing: sources are brought to their target weights; documents are left out or repeated.
5. packing: what is left is encoded and laid out in sequences of 1,024 tokens.

A stage takes the Spark session, the documents that the stage before kept, and the folder of
tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.mixing import mixed_documents
from shoplens.llm.near_text import drop_near_duplicates
from shoplens.llm.packing import pack_sequences
from shoplens.llm.quality import keep_good, quality_model
from shoplens.llm.shared import documents, stored
from shoplens.llm.site_lines import drop_site_boilerplate


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rules are learned from all labelled documents but the held-out third."""
    return keep_good(docs, quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines on more than a tenth of a source's documents go; all documents stay."""
    return drop_site_boilerplate(docs).select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by an overlap of 75%, over any number of links, the one with the smallest id stays."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of sources that are to grow are repeated, up to three times; others are left out."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per training sequence: its token ids, and the pieces of documents that it holds."""
    return pack_sequences(docs)


STAGES = [
    ("quality", quality),
    ("site_lines", site_lines),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored for the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
