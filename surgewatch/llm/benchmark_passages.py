"""Passages of benchmark items in documents, found with a Wu-Manber search for many strings at once.

A window is a run of ``width`` consecutive words of an item; an item of fewer words is one window. Windows of similar
length share tables. A shift table tells, for the eight bytes that end at a place in a document, how far the search can
move on without missing a window; most places are never looked at. Where it says zero, the hash of these bytes and of
the window's first ones selects the windows to test, and a direct comparison confirms them. Thousands of places of a
batch of documents move on side by side.

The items are sent to every task in blocks of a bounded size; a larger set takes several passes over the documents.

Defined cases: a null text, or one without words, has no words and no passage; items without words are ignored; items
that share an id count once; the words of an item without an id are marked, but it is not named; repeated rows are each
searched; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import text_slices
from surgewatch.llm.plain_words import plain_words
from surgewatch.llm.stated_items import BLOCK_BYTES, item_blocks

WIDTH = 10
BLOCK = 8  # bytes looked at in one place
LONGEST_HEAD = 64  # bytes of a window that the tables know
SLOT_BITS = 18
LANE = 512  # places that one of the parallel searches covers
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "doc_id long, n_words long, spans array<struct<first: long, past: long>>, items array<string>"


def windows(words: list[bytes], width: int = WIDTH) -> set[bytes]:
    """The windows of an item, each with a space around every word."""
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {b" %b " % b" ".join(words[start : start + width]) for start in starts}


def _eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from every place, as one number."""
    found = np.empty(len(data) - 7, "<u8")
    for offset in range(8):
        part = np.frombuffer(data, "<u8", (len(data) - offset) // 8, offset)
        found[offset::8] = part
    return found


class _Tables:
    """Shift table and buckets for windows of similar length."""

    def __init__(self, texts: list[bytes]):
        self.head = min(LONGEST_HEAD, *map(len, texts))
        self.block = BLOCK if self.head >= 2 * BLOCK else max(1, self.head // 2)
        self.texts = texts
        padded = b"".join(b"\0" * BLOCK + text[: self.head] + b"\0" * BLOCK for text in texts)
        numbers, row = _eight_bytes(padded), self.head + 2 * BLOCK
        starts = np.arange(len(texts)) * row + BLOCK
        self.shifts = np.full(1 << SLOT_BITS, self.head - self.block + 1, np.uint8)
        for end in range(self.block, self.head + 1):  # the smallest shift of a slot is written last
            self.shifts[self._slots(numbers[starts + end - BLOCK])] = self.head - end
        keys = self._keys(numbers, starts)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _slots(self, ending: np.ndarray) -> np.ndarray:
        """Table slots for the last bytes of ``ending``, the eight bytes before a place."""
        return ((ending >> np.uint64(8 * (BLOCK - self.block))) * MIX) >> np.uint64(64 - SLOT_BITS)

    def _keys(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash of the first and of the last bytes of the heads that start in the given places."""
        dropped = np.uint64(8 * (BLOCK - self.block))
        last = numbers[starts + self.head - BLOCK] >> dropped
        return (last * MIX ^ (numbers[starts] << dropped)) * MIX

    def occurrences(self, data: bytes, numbers: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """``(start, window)`` of every window in ``data``, which has eight more bytes at either end."""
        at = np.arange(BLOCK + self.head, len(data) - BLOCK + 1, LANE)
        limits, stops = np.minimum(at + LANE, len(data) - BLOCK + 1), []
        while len(at):
            shifts = self.shifts[self._slots(numbers[at - BLOCK])]
            stops.append(at[shifts == 0])
            at = at + np.maximum(shifts, 1)
            inside = at < limits
            at, limits = at[inside], limits[inside]
        starts = np.concatenate([np.empty(0, np.int64), *stops]) - self.head
        keys = self._keys(numbers, starts)
        first, past = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        for number in np.flatnonzero(first < past).tolist():
            start = int(starts[number])
            for text in self.order[first[number] : past[number]].tolist():
                if data.startswith(self.texts[text], start):
                    yield start, self.texts[text]


class PassageSearch:
    """Finds the windows of items in batches of texts."""

    def __init__(self, items: list[tuple[str | None, str]], width: int = WIDTH):
        self.owners: dict[bytes, set[str]] = {}
        for item_id, text in items:
            for window in windows(plain_words(text), width):
                self.owners.setdefault(window, set()).update([] if item_id is None else [item_id])
        groups: dict[int, list[bytes]] = {}
        for window in sorted(self.owners):
            groups.setdefault(min(len(window), LONGEST_HEAD).bit_length(), []).append(window)
        self.tables = [_Tables(texts) for texts in groups.values()]

    def search(self, texts: list[str], known: list[list[dict]]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
        """Word counts, runs of marked words and item ids of each text; ``known`` runs are merged in."""
        words = [plain_words(text) for text in texts]
        joined = [b" %b " % b" ".join(found) for found in words]
        data = b"".join([b" " * BLOCK, *joined, b" " * BLOCK])
        numbers = _eight_bytes(data)
        starts = np.cumsum([BLOCK, *map(len, joined)])
        items: list[set[str]] = [set() for _ in texts]
        marked = [[(run["first"], run["past"]) for run in runs or ()] for runs in known]
        found = [occurrence for tables in self.tables for occurrence in tables.occurrences(data, numbers)]
        if found:
            letters = np.frombuffer(data, np.uint8)
            before = np.cumsum((letters[:-1] == 32) & (letters[1:] != 32))  # words begun up to the next place
            places = np.array([start for start, _ in found])
            rows = np.searchsorted(starts, places, "right") - 1
            firsts = before[places] - before[starts[rows] - 1] - 1
            for row, first, (_, window) in zip(rows.tolist(), firsts.tolist(), found, strict=True):
                marked[row].append((first, first + window.count(b" ") - 1))
                items[row] |= self.owners[window]
        return [*map(len, words)], [_merged(runs) for runs in marked], items


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few runs as possible, in order."""
    out: list[tuple[int, int]] = []
    for first, past in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def benchmark_passages(docs: DataFrame, items: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every document: runs of marked words, from 0, and the items they are of."""

    def search_for(block: list[tuple[str | None, str]], carried: bool):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageSearch(block, width)
            kinds = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])), pa.list_(pa.string())
            for batch in batches:
                spans, named = batch.column(2), batch.column(3)
                for first, texts in text_slices(batch.column(1)):
                    rows = slice(first, first + len(texts))
                    counts, runs, owners = finder.search(texts, spans[rows].to_pylist())
                    owners = [sorted(new.union(old or ())) for new, old in zip(owners, named[rows].to_pylist(), strict=True)]
                    runs = [[{"first": a, "past": b} for a, b in found] for found in runs]
                    columns = [pa.array(counts, pa.int64()), pa.array(runs, kinds[0]), pa.array(owners, kinds[1])]
                    # A later pass reads the text again, so it goes along.
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[rows], *columns, *([batch.column(1)[rows]] if carried else [])],
                        names=["doc_id", "n_words", "spans", "items", *(["text"] if carried else [])],
                    )

        return search

    found = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(None).cast("array<struct<first: long, past: long>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    blocks = item_blocks(items, block_bytes)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        carried = following is not None
        found = found.mapInArrow(search_for(block, carried), FOUND + ", text string" * carried)
        if not carried:
            return found
        found, block = found.select("doc_id", "text", "spans", "items"), following


def contaminated_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and in those of which items."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["past"] - run["first"])
    return benchmark_passages(docs, items).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
