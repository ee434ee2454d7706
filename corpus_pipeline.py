"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table, which is written as Parquet and read again for the next
one. The first four return the columns of the documents they were given, whatever their names.

Documents need ``doc_id`` and ``text``. Texts that are null or have no letter go in the first stage. Of equal texts and of
near copies, the smallest id stays; a row that repeats another goes. An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from surgewatch.llm.exact_copies import drop_exact_copies
from surgewatch.llm.language_id import fill_languages
from surgewatch.llm.near_copies import drop_near_copies
from surgewatch.llm.packing import pack_documents
from surgewatch.llm.repeated_passages import drop_repeated_passages
from surgewatch.session import fresh_dir

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language, and fill in a missing ``lang``."""
    spark.conf.set(ROWS_PER_BATCH, "2000")  # texts are long, and each task holds a batch several times over
    return fill_languages(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents that differ in white space only."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return drop_near_copies(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("passages", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``root/documents.parquet``; their tables stay below the shared checkpoint folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
