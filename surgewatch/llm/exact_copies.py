"""Exact copies among documents, found by merging digests up and down a tree.

Texts are compared after every run of white space has become one space. A document's entry is the SHA-256
of that text with a second, independent hash to verify it. The entries are dealt to parts by a hash of
the id. On the way up, each round groups the entries of ``FAN_IN`` parts and keeps the smallest id and the
number of rows per digest. On the way down, every part learns from its parent which document stays. A digest
therefore never has more than ``FAN_IN`` entries to merge at a node, and its documents stay spread over all
parts, however many copies there are.

Defined cases: null counts as the empty text. A null id stays only where no copy has an id. Rows that
repeat an id and its text are all counted, and all marked as kept. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.session import materialize

RUNS = 256
FAN_IN = 16


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_entries(docs: DataFrame, runs: int = RUNS) -> DataFrame:
    """``doc_id, digest, check, run`` of every document."""
    text = normalized_text(F.col("text"))
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
    )


def smallest_ids(entries: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """For each run and digest in it: ``keep_id`` and ``group_size`` over all runs."""
    levels = [entries.groupBy("run", "digest", "check").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = levels[-1].groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "check")
        levels.append(merged.agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    known = levels.pop()
    for level in reversed(levels):
        parents = known.withColumnRenamed("run", "parent")
        members = level.select("run", F.floor(F.col("run") / fan_in).alias("parent"), "digest", "check")
        known = members.join(parents, ["parent", "digest", "check"]).drop("parent")
    return known


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    entries = materialize(digest_entries(docs), "checkpoint")
    found = entries.join(smallest_ids(entries), ["run", "digest", "check"])
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: that with the smallest id. Columns may have any name."""
    text = F.sha2(normalized_text(F.col("text")), 256)
    read = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "doc_id", text.alias("digest"))
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("kept"))
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("kept"))
    return read.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def corpus_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copies among all documents of a corpus."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))


CORPUS_EXACT_COPIES_SQL = r"""
with normal as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id is not distinct from min(doc_id) over same as kept, text_sha256
from normal
window same as (partition by text_sha256)
"""
