"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir), works on all that the stage before
kept, and returns a DataFrame with the columns of ``docs``; the last returns
the packed pieces.  ``run`` writes every stage's result as Parquet and reads it
again for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.decontamination import without_benchmark
from sextant.llm.encoding import tokenizer_path
from sextant.llm.exact_dedup import corpus_copies
from sextant.llm.near_dedup import near_duplicates
from sextant.llm.packing import pack_documents
from sextant.llm.quality import good_documents
from sextant.llm.tables import saved
from sextant.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled good."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each text, and rows without a doc_id."""
    return docs.join(corpus_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and rows
    without a doc_id."""
    later = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not contaminated by the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
