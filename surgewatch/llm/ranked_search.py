"""Ranked lexical search: the best documents for each of many queries.

Documents are indexed in segments, one per batch of rows, that list for every query term the documents with it and how
often they have it. Term and length statistics are added up over all segments, so a score does not depend on where a
document lies.

In a segment, a query's lists are searched in a mix of two ways. Its short lists are added up first, term at a time, into
one list of partial scores. That list and the long ones, each with the most it can add, are then walked document at a
time, in order of the documents: only documents in lists that could lift them into the best ``k`` are looked at, and a
document is given up as soon as the remaining lists cannot. The threshold is kept from segment to segment of a task.

Terms are those of ``plain_words``. With N documents that have a term, L terms in them, and df documents with the term,
its weight is ``w = floor(1000 ln((2N+2) / (2df+1)))``. A document of n terms has ``m = 75 + 25nN div L`` and gets
``w * (10^9 tf div (1000 tf + 12 m))`` for each term of the query, as often as the query has it.

Queries are sent to the tasks in blocks of a bounded size. Each block reads the documents once.

Defined cases: a null text has no terms; queries without a term that occurs have no rows; equal scores go by ascending id,
rows with equal ids and scores in any order; rows without an id come first among equals; queries that share an id and a
text are one; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.llm.encoding import text_slices
from surgewatch.llm.plain_words import plain_words
from surgewatch.llm.spreading import stored
from surgewatch.llm.stated_items import BLOCK_BYTES, item_blocks

BEST = 20
SHORT_SHARE = 1 / 8  # lists are added up term at a time until they hold this share of a segment's documents
STRETCH = 2048  # documents scored between two looks at the threshold
NO_ID = np.iinfo(np.int64).min
SEGMENT = "docs binary, sizes binary, n_docs long, n_terms long, terms array<int>, held array<int>, rows binary, counts binary"


def index_segments(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Segments of an index over ``doc_id, text`` for the terms of ``vocabulary``, which numbers them."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, np.int64), []
            for first, texts in text_slices(batch.column(1)):
                rows, numbers = [], []
                for row, text in enumerate(texts, first):
                    words = plain_words(text)
                    sizes[row] = len(words)
                    known = [vocabulary[word] for word in filter(vocabulary.__contains__, words)]
                    numbers.append(np.array(known, np.int64))
                    rows.append(np.full(len(known), row))
                keys.append(np.unique(np.concatenate(numbers) * batch.num_rows + np.concatenate(rows), return_counts=True))
            if not keys:
                continue
            found, counts = (np.concatenate(column) for column in zip(*keys, strict=True))
            order = np.argsort(found, kind="stable")
            found, counts = found[order], counts[order]
            terms, held = np.unique(found // batch.num_rows, return_counts=True)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "docs": batch.column(0).fill_null(NO_ID).to_numpy().tobytes(),
                        "sizes": sizes.tobytes(),
                        "n_docs": int(np.count_nonzero(sizes)),
                        "n_terms": int(sizes.sum()),
                        "terms": terms,
                        "held": held,
                        "rows": (found % batch.num_rows).astype(np.int32).tobytes(),
                        "counts": counts.astype(np.int32).tobytes(),
                    }
                ],
                schema=kinds,
            )

    whole, lists = pa.int64(), pa.list_(pa.int32())
    kinds = pa.schema(
        [(name, pa.binary()) for name in ("docs", "sizes")]
        + [("n_docs", whole), ("n_terms", whole), ("terms", lists), ("held", lists)]
        + [(name, pa.binary()) for name in ("rows", "counts")]
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, SEGMENT)


def _summed(rows: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once, in order, with the sum of its scores."""
    order = np.argsort(rows, kind="stable")
    rows, scores = rows[order], scores[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[starts], np.add.reduceat(scores, starts)


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], height: int, docs: np.ndarray, best: list, k: int = BEST) -> None:
    """Put a segment's best documents for one query into the heap ``best`` of ``(score, -doc)``.

    ``lists`` has the rows, in order, and scores of each term; ``height`` is the number of rows in the segment.
    """
    lists = sorted(lists, key=lambda entry: len(entry[0]))
    held = np.cumsum([len(rows) for rows, _ in lists])
    short = max(1, int(np.searchsorted(held, height * SHORT_SHARE, "right")))
    if short > 1:
        lists = [_summed(*map(np.concatenate, zip(*lists[:short], strict=True))), *lists[short:]]
    lists.sort(key=lambda entry: int(entry[1].max()))
    most = np.cumsum([0, *(int(scores.max()) for _, scores in lists)])  # what the lists up to one can add
    least = best[0][0] if len(best) == k else 1
    needed = int(np.searchsorted(most[1:], least, "left"))  # a document in none of the lists from here on stays below
    if needed == len(lists):
        return
    candidates = lists[needed][0] if needed == len(lists) - 1 else np.unique(np.concatenate([rows for rows, _ in lists[needed:]]))
    for start in range(0, len(candidates), STRETCH):
        rows = candidates[start : start + STRETCH]
        total = np.zeros(len(rows), np.int64)
        for place in range(len(lists) - 1, -1, -1):
            able = total + most[place + 1] >= least
            if not able.all():
                rows, total = rows[able], total[able]
            if not len(rows):
                break
            listed, scores = lists[place]
            at = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
            total += np.where(listed[at] == rows, scores[at], 0)
        for row, score in zip(rows.tolist(), total.tolist(), strict=True):
            if score >= least:
                entry = (score, -int(docs[row]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)
                least = best[0][0] if len(best) == k else 1


def search_segments(
    segments: DataFrame, queries: list[dict[int, int]], weights: dict[int, int], n_docs: int, n_terms: int, k: int = BEST
) -> DataFrame:
    """``query, doc_id, score``: the best ``k`` documents of every task for each query (term numbers with how often)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for segment in (row for batch in batches for row in batch.to_pylist()):
            docs, sizes = (np.frombuffer(segment[name], np.int64) for name in ("docs", "sizes"))
            rows, counts = (np.frombuffer(segment[name], np.int32) for name in ("rows", "counts"))
            lengths = 75 + 25 * sizes * n_docs // max(n_terms, 1)
            counts = counts.astype(np.int64)
            shares = 10**9 * counts // (1000 * counts + 12 * lengths[rows])
            ends = np.cumsum(segment["held"]).tolist()
            lists = {term: slice(end - held, end) for term, held, end in zip(segment["terms"], segment["held"], ends, strict=True)}
            for query, found in zip(queries, best, strict=True):
                wanted = [(lists[term], weights[term] * times) for term, times in query.items() if term in lists and weights[term]]
                if wanted:
                    best_rows([(rows[at], shares[at] * weight) for at, weight in wanted], len(docs), docs, found, k)
        columns = zip(*((query, -doc, score) for query, found in enumerate(best) for score, doc in found), strict=True)
        kinds = zip(("query", "doc_id", "score"), [*columns] or [()] * 3, strict=True)
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in kinds})

    return segments.select("docs", "sizes", "terms", "held", "rows", "counts").mapInArrow(search, "query long, doc_id long, score long")


def _search_block(docs: DataFrame, block: list[tuple[str | None, str]], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for a block of queries."""
    terms = [Counter(plain_words(text)) for _, text in block]
    vocabulary = {word: number for number, word in enumerate(dict.fromkeys(word for found in terms for word in found))}
    segments = stored(index_segments(docs, vocabulary))
    n_docs, n_terms = (total or 0 for total in segments.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    listed = segments.select(F.explode(F.arrays_zip("terms", "held")).alias("of"))
    # One number for each term of the block, so the block's size bounds it.
    held = listed.groupBy("of.terms").agg(F.sum("of.held").alias("held")).collect()
    weights = {term: int(1000 * log((2 * n_docs + 2) / (2 * documents + 1))) for term, documents in held}
    queries = [{vocabulary[word]: times for word, times in found.items()} for found in terms]
    best = search_segments(segments, queries, weights, n_docs, n_terms, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = F.element_at(F.array(*(F.lit(item_id) for item_id, _ in block)), F.col("query").cast("int") + 1)
    return ranked.select(named.alias("item_id"), "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each item's text."""
    found = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for block in item_blocks(items, block_bytes):
        found = found.union(_search_block(docs, block, k))
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(*(spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark")))


BENCHMARK_MATCHES_SQL = r"""
with document_terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), item_terms as (
    select item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), postings as (
    select doc_id, term, count(*) as tf from document_terms group by all
), sizes as (
    select doc_id, sum(tf)::bigint as n from postings group by all
), totals as (
    select count(*) as documents, sum(n)::bigint as terms from sizes
), weights as (
    select term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::bigint as w
    from postings, totals group by all
), scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms))))::bigint as score
    from item_terms join postings using (term) join weights using (term) join sizes using (doc_id), totals
    group by all having score > 0
)
select item_id, (row_number() over best)::int as rank, doc_id, score
from scores
window best as (partition by item_id order by score desc, doc_id)
qualify rank <= 20
"""
