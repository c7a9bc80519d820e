"""Prepare a document table for training: filter, deduplicate, decontaminate, mask and pack.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and read
back before the next one, so a lost executor repeats at most one stage. All but the last return
the columns of ``documents``; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabprep.llm.decontaminate import drop_contaminated
from tabprep.llm.near_duplicates import keep_first_of_class
from tabprep.llm.packing import pack_documents
from tabprep.llm.quality_rules import keep_good
from tabprep.llm.secret_scan import mask_secrets
from tabprep.llm.tables import Phases
from tabprep.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_of_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_secrets(docs, Phases(spark, "secret_ledger").folder)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of a fixed length."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mask_secrets", mask),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    phases = Phases(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = phases.keep(stage(spark, docs, folder), name)
    return docs
