"""Licence mentions in documents, by ordered signature rules.

A document is read as its words: runs of ASCII letters and digits (lower-cased) and other characters. A few
words gate the rules; each rule is tried only where its own keyword stands. Matches that
overlap are resolved in the order of the text: one inside another goes, of two that only overlap the one with
the higher priority stays, and the earlier one if the priorities are equal.

Three phrases are always counted at every place they stand, whatever the rules decide. Defined cases: a null or
empty text has no words and no labels; repeated rows are each scanned; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.license_rules import expression_rules, signature_rules

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
GATE = (
    "licen[sc]e|cc0|spdx| cc by |creative commons|all rights reserved|bsd| mit no attribution |gpl| permission | permitted "
    "|redistributions | advertising materials | the origin of this software | altered source versions | unencumbered "
    "| waived all copyright | end user documentation | licensor "
)
TOP_PRIORITY = 3


def word_text(text: Column) -> Column:
    """The words of a text with one space before, between and after them; empty without words."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = F.trim(words)
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_places(words: Column, n_words: Column) -> Column:
    """For each phrase that stands in the text: its label, places, and first and last word."""
    found = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} "
        before = F.left(words, F.instr(words, sought))
        after = F.substring_index(words, sought, -1)
        place = F.struct(
            F.lit(label).alias("label"),
            F.regexp_count(words, F.lit(f"(?<= ){phrase}(?= )")).cast("long").alias("places"),
            (_spaces(before) - 1).alias("first"),
            (n_words - _spaces(after) - len(phrase.split())).alias("last"),
        )
        found.append(F.when(F.contains(words, F.lit(sought)), place))
    return F.array_compact(F.array(*found))


def _matches(words: Column) -> Column:
    """Every match of every rule whose keyword stands in the text, as (start, minus end, minus priority, label)."""
    rules = F.array(
        *(
            F.struct(*(F.lit(v).alias(k) for k, v in zip(("label", "keyword", "priority", "pattern"), rule, strict=True)))
            for rule in signature_rules() + expression_rules()
        )
    )

    def spans(rule: Column) -> Column:
        lengths = F.arrays_zip(
            F.transform(F.split(words, rule["pattern"]), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), F.length).alias("match"),
        )

        def next_span(found: Column, part: Column) -> Column:
            start = found["at"] + part["gap"]
            span = F.struct(start.alias("start"), (-start - part["match"]).alias("end"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"))
            return F.struct(
                F.coalesce(start + part["match"], found["at"]).alias("at"),
                F.when(part["match"].isNull(), found["spans"]).otherwise(F.concat(found["spans"], F.array(span))).alias("spans"),
            )

        none = F.array().cast("array<struct<start int, end int, rank int, label string>>")
        return F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), next_span, lambda found: found["spans"])

    tried = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    return F.array_sort(F.flatten(F.transform(tried, spans)))


def _resolved(matches: Column) -> Column:
    """The labels that remain, and the highest priority among them."""
    kind = "struct<start int, end int, rank int, label string>"
    start = F.struct(
        F.lit(None).cast(kind).alias("last"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("top")
    )

    def settled(state: Column) -> Column:
        labels = F.array_union(state["labels"], F.array_compact(F.array(state["last"]["label"])))
        top = F.greatest(state["top"], F.coalesce(-state["last"]["rank"], F.lit(0)))
        return F.struct(labels.alias("labels"), top.alias("top"))

    def sweep(state: Column, match: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (match["start"] >= -last["end"])
        better = ~apart & (match["end"] < last["end"]) & (match["rank"] < last["rank"])
        done = settled(state)
        return F.struct(
            F.when(apart | better, match).otherwise(last).alias("last"),
            F.when(apart, done["labels"]).otherwise(state["labels"]).alias("labels"),
            F.when(apart, done["top"]).otherwise(state["top"]).alias("top"),
        )

    return F.aggregate(matches, start, sweep, settled)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document.

    ``n_base`` counts the places of the three phrases, ``first_word`` and ``last_word`` are where the first and the last
    begin, and ``base_labels`` names them. ``labels`` adds what the rules found; ``score`` is 1 for an
    identifier, two thirds for a grant, one third for a mention and 0 for nothing.
    """
    read = docs.select("doc_id", word_text(F.col("text")).alias("words"))
    read = read.withColumn("n_words", F.greatest(_spaces(F.col("words")) - 1, F.lit(0)))
    gated = F.col("words").rlike(GATE)
    places = F.when(gated, _phrase_places(F.col("words"), F.col("n_words")))
    found = read.withColumn("base", places).withColumn("rules", F.when(gated, _resolved(_matches(F.col("words")))))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.col("base")["label"], none)
    total = F.aggregate("base", F.lit(0).cast("long"), lambda total, place: total + place["places"])
    labels = F.array_union(base, F.coalesce(F.col("rules")["labels"], none))
    top = F.greatest(F.coalesce(F.col("rules")["top"], F.lit(0)), F.when(F.size(base) > 0, 1).otherwise(0))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(total, F.lit(0)).alias("n_base"),
        F.array_min(F.col("base")["first"]).alias("first_word"),
        F.array_max(F.col("base")["last"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        (top / TOP_PRIORITY).alias("score"),
    )


def scanned_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Licence mentions of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
