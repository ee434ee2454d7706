"""Token counts of a corpus for every context limit, from an exact histogram of document lengths.

One pass encodes the documents and counts them by length. Sums over the histogram then answer, for
each length as a context limit: how many documents fit, how many tokens they hold, and how many tokens
remain when longer documents are cut at the limit. No statistic is estimated.

Defined cases: a null or empty text has length 0; repeated rows count as often as they come; an
empty table gives an empty report. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.llm.encoding import text_slices, word_tokenizer


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the length of the whole text in tokens."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                names = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([names, pa.array(encoder.lengths(texts))], names=["doc_id", "tokens"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(measure, "doc_id long, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``tokens, documents``: how many documents have each length."""
    return lengths.groupBy("tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, read as a context limit.

    ``documents_fitting`` and ``tokens_fitting`` cover documents up to the limit, ``documents_longer``
    the rest, ``tokens_truncated`` all documents cut at the limit, and ``quantile`` is the share of
    documents that fit. Only the histogram, a row per distinct length, is ordered in one place.
    """
    shorter = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    fitting = F.sum("documents").over(shorter)
    tokens = F.sum(F.col("tokens") * F.col("documents")).over(shorter)
    return histogram.select(
        F.col("tokens").alias("context_limit"),
        "documents",
        fitting.alias("documents_fitting"),
        tokens.alias("tokens_fitting"),
        rest.alias("documents_longer"),
        (tokens + F.col("tokens") * rest).alias("tokens_truncated"),
        (fitting / (fitting + rest)).alias("quantile"),
    )


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The report for all documents, whole texts, with the lower-casing word tokenizer."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return context_limits(length_histogram(token_lengths(docs, path)))
