"""Prepare a corpus for training: judge, de-duplicate, decontaminate, mix, tokenise.

``run(spark, tables_dir)`` applies the stages to the table ``documents`` below
``tables_dir``.  Each stage takes what its predecessor kept, as a table written
to the shared work folder.  All but the last return documents with all their
columns; the last returns what the token files hold of each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm import decontaminate, mixing, quality, simhash, token_files
from hourlens.llm.tables import documents, stored
from hourlens.session import work_dir
from hourlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens`` of every document in the packed token files."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER}"
    manifest = token_files.write_tokens(docs, work_dir(spark, "tokens"), tokenizer)
    return token_files.read_tokens(manifest).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the whole corpus."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
