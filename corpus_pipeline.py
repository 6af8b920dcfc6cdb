"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, documents, tables_dir)``
and returns a DataFrame; ``run`` writes it as Parquet and hands the written table
to the next step.  All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jaccard, line_dedup, mixing, packing, quality
from shoplens.llm.storage import corpus_table, saved


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the trees fitted to ``labels``."""
    labels = corpus_table(spark, tables_dir, "labels")
    return quality.keep_good_documents(documents, quality.fit_quality_model(documents, labels))


def cut_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document holds."""
    cut = line_dedup.drop_repeated_lines(documents)
    return cut.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in cut.columns else {})


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard.drop_similar_documents(documents)


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their targets; documents may repeat."""
    return mixing.mix_documents(documents)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack token ids into sequences of 4096: a row for each piece, with its ids."""
    return packing.pack_documents(documents, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    documents = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
