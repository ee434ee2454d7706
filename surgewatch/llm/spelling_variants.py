"""Spelling variants among the words of a corpus, grouped by the more frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the other. Of two halves of a word, a
near word then has one unchanged at the same end, and that is how they meet: a word is sent to the tasks of the halves
it may share, once for its beginning and once for its end.

A task joins its words with delimiters and indexes them both ways: an FM-index of the text finds what stands before a
known string, that of the reversed text what stands behind it. A search matches one half exactly, from its end of the
word inwards, and goes on across the other half with one error allowed. It only narrows intervals of suffix ranks, so its
work depends on the length of a word and the alphabet, not on how many words share a half. A half that very many words
share is dealt to several tasks, each with a part of its words and all searches for it.

A word's form is the most frequent near word, the smallest in code-point order among equals, if it is at least twice as
frequent as the word. Following forms leads to the word's root.

Defined cases: a null text has no words; repeated rows all count; an empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import text_slices
from surgewatch.llm.spreading import stored

SHORTEST, RAREST, CLEARLY = 5, 3, 2
LETTERS = "a-zÀ-ÿ"
WORDS_HELD = 300_000
WORDS_PER_TASK = 50_000
WORDS_PER_HALF = 50_000
SEARCHES = 10_000  # searches that go on side by side


def count_words(docs: DataFrame, shortest: int = SHORTEST, typo_every: int | None = None) -> DataFrame:
    """``word, n`` for every run of letters (A-Z lower-cased) of at least ``shortest`` characters.

    With ``typo_every``, a word loses one character wherever a checksum of the document's id and the word is divisible by
    that number. This plants variants whose right form is known, to measure how well they are found.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0)[first : first + len(texts)].to_pylist(), texts, strict=True):
                    found = Counter(runs.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                    start = crc32(f"{doc_id}:".encode())
                    for word, n in found.items():
                        if typo_every and (mark := crc32(word.encode(), start)) % typo_every == 0:
                            lost = mark % len(word)
                            word = word[:lost] + word[lost + 1 :]
                        held[word] = held.get(word, 0) + n
                if len(held) > WORDS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held = {}
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


class DelimitedIndex:
    """An FM-index over distinct words with a delimiter behind each; searches go from the end of a word to its start."""

    def __init__(self, words: list[str]):
        joined = "".join(f"{word}\0" for word in words)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        self.alphabet, text = np.unique(points, return_inverse=True)
        self.size = len(text)
        ends = np.flatnonzero(text == 0)
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        order = self._ranked(text, ends[owner])
        self.before = text[order - 1]  # the letter before each suffix; before a word stands a delimiter
        self.owner = owner[order]
        # Sorted by letter, then rank: a place in it is where the interval of a longer string begins.
        places = np.argsort(self.before, kind="stable")
        self.steps = self.before[places] * self.size + places
        self.behind = np.empty(self.size, np.int64)
        self.behind[places] = np.arange(self.size)

    @staticmethod
    def _ranked(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The suffixes in order, compared up to their word's delimiter; equal ones in order of the words."""
        rank, width, kinds = text.astype(np.int64), 1, 0
        places = np.arange(len(text))
        while True:
            further = places + width
            inside = further <= ends
            later = np.where(inside, rank[np.minimum(further, len(text) - 1)] + 1, 0)
            known, rank = np.unique(rank * (len(text) + 2) + later, return_inverse=True)
            if len(known) == kinds:
                return np.argsort(rank, kind="stable")
            kinds, width = len(known), width * 2

    def narrowed(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings with one more letter in front."""
        return tuple(np.searchsorted(self.steps, letters * self.size + bound) for bound in (low, high))

    def all_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each interval, every letter that may stand in front: the interval's number, the letter, the new interval."""
        wide = high - low > len(self.alphabet)
        which = np.repeat(np.flatnonzero(wide), len(self.alphabet) - 1)
        letters = np.tile(np.arange(1, len(self.alphabet)), int(wide.sum()))
        found = [(which, letters, *self.narrowed(letters, low[which], high[which]))]
        narrow = np.flatnonzero(~wide)
        held = (high - low)[narrow]
        which = np.repeat(narrow, held)
        ranks = np.arange(len(which)) - np.repeat(np.cumsum(held) - held, held) + low[which]
        found.append((which, self.before[ranks], self.behind[ranks], self.behind[ranks] + 1))
        which, letters, low, high = (np.concatenate(column) for column in zip(*found, strict=True))
        kept = (low < high) & (letters > 0)
        return which[kept], letters[kept], low[kept], high[kept]

    def near(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and an indexed one with one error before the last ``exact`` letters."""
        lengths = np.array([*map(len, words)], np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        places = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[places] == points, places, len(self.alphabet))  # unknown letters match nothing
        starts = np.cumsum(lengths) - lengths
        query, left = np.arange(len(words)), lengths.copy()
        n_words = int(np.count_nonzero(self.before == 0))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), n_words)  # all delimiters
        border = lengths - np.array(exact, np.int64)
        changed: list[tuple[np.ndarray, ...]] = []
        while len(query):
            free = np.flatnonzero(left <= border[query])
            which, put, new_low, new_high = self.all_before(low[free], high[free])
            which = free[which]
            changed.append((query[which], left[which], new_low, new_high))  # a letter inserted
            ahead = left > 0
            swapped = ahead[which]
            swapped[swapped] = put[swapped] != letters[starts[query[which[swapped]]] + left[which[swapped]] - 1]
            changed.append((query[which[swapped]], left[which[swapped]] - 1, new_low[swapped], new_high[swapped]))
            free = free[ahead[free]]
            changed.append((query[free], left[free] - 1, low[free], high[free]))  # a letter deleted
            query, left, low, high = (column[ahead] for column in (query, left, low, high))
            low, high = self.narrowed(letters[starts[query] + left - 1], low, high)
            left = left - 1
            query, left, low, high = (column[low < high] for column in (query, left, low, high))
            changed = [self._finished(changed, letters, starts)] if len(changed) > 12 else changed
        query, left, low, high = self._finished(changed, letters, starts)
        # What is left reaches back to a word's start where a delimiter stands in front.
        first, past = self.narrowed(np.zeros(len(query), np.int64), low, high)
        whole = first < past
        found = np.unique(query[whole] * self.size + self.owner[self.steps[first[whole]]])
        return found // self.size, found % self.size

    def _finished(self, states: list[tuple[np.ndarray, ...]], letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Match the rest of each word exactly."""
        query, left, low, high = (np.concatenate(column) for column in zip(*states, strict=True))
        done = []
        while len(query):
            over = left == 0
            done.append(tuple(column[over] for column in (query, left, low, high)))
            query, left, low, high = (column[~over] for column in (query, left, low, high))
            low, high = self.narrowed(letters[starts[query] + left - 1], low, high)
            kept = low < high
            query, left, low, high = query[kept], left[kept] - 1, low[kept], high[kept]
        return tuple(np.concatenate(column) for column in zip(*done, strict=True)) if done else (query, left, low, high)


def _near_in_task(rows: pa.Table) -> pa.Table:
    """``word, n, near, near_n`` for the searches of a task among its words."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    backwards = rows["begins"][0].as_py()
    place = {word: row for row, word in enumerate(words)}  # a word comes once for each half it may share
    indexed = sorted({word for word, holds in zip(words, rows["holds"].to_pylist(), strict=True) if holds})
    if not indexed:
        return pa.table({name: pa.array([], kind) for name, kind in (("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64()))})
    index = DelimitedIndex([word[::-1] for word in indexed] if backwards else indexed)
    asking = sorted({word for word, asks in zip(words, rows["asks"].to_pylist(), strict=True) if asks})
    ours, theirs = [], []
    for start in range(0, len(asking), SEARCHES):
        part = asking[start : start + SEARCHES]
        halves = [len(word) // 2 if backwards else len(word) - len(word) // 2 for word in part]
        for query, found in zip(*index.near([word[::-1] for word in part] if backwards else part, halves), strict=True):
            word, other = part[query], indexed[found]
            if backwards or not other.startswith(word[: len(word) // 2]):  # else it is found by its beginning
                ours.append(place[word])
                theirs.append(place[other])
    columns = rows["word"].combine_chunks(), pa.array(counts)
    named = [column.take(pa.array(side, pa.int64())) for side in (ours, theirs) for column in columns]
    return pa.Table.from_arrays(named, ["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of near words of ``word, n``, in both directions. Words must be distinct."""
    size = F.length("word")

    def halves(begins: bool) -> Column:
        """The halves that a word shares with near words that are as long, or one longer or shorter."""

        def half(change: int) -> Column:
            front = F.floor((size + change) / 2).cast("int")
            kept = front if begins else size + change - front
            text = F.substring("word", F.lit(1), kept) if begins else F.substring("word", size - kept + 1, kept)
            return F.struct(F.lit(begins).alias("begins"), text.alias("half"))

        return F.array_distinct(F.array(half(0), half(-1), half(1)))

    # The first half of each list is the word's own, which it is searched by.
    sent = words.select("word", "n", F.explode(F.array(halves(True), halves(False))).alias("halves"))
    sent = sent.select("word", "n", F.posexplode("halves").alias("place", "of"))
    sent = sent.select("word", "n", "of.begins", F.xxhash64("of.half").alias("half"), (F.col("place") == 0).alias("asks"))
    common = sent.groupBy("begins", "half").agg(F.count("*").alias("held")).where(F.col("held") > WORDS_PER_HALF)
    sent = sent.join(stored(common), ["begins", "half"], "left")
    session = words.sparkSession
    tasks = max(words.count() * 2 // WORDS_PER_TASK, int(session.conf.get("spark.sql.shuffle.partitions")))
    parts = F.ceil(F.col("held") / WORDS_PER_HALF).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    shared = F.transform(F.sequence(F.lit(0), parts - 1), lambda part: F.struct(part.alias("part"), (part == own).alias("holds")))
    alone = F.array(F.struct(F.lit(-1).alias("part"), F.lit(True).alias("holds")))
    sent = sent.withColumn("to", F.explode(F.when(F.col("held").isNull(), alone).otherwise(shared)))
    sent = sent.where("to.holds or asks")
    task = F.when(F.col("held").isNull(), F.pmod("half", F.lit(tasks))).otherwise(F.col("half"))
    dealt = sent.select("word", "n", "begins", "asks", task.alias("task"), F.col("to.part").alias("part"), F.col("to.holds").alias("holds"))
    return dealt.groupBy("begins", "task", "part").applyInArrow(_near_in_task, "word string, n long, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to ``word, form``: where following forms ends. Each round doubles the steps taken."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, clearly: int = CLEARLY) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``word, n``."""
    words = stored(words)
    order = F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))  # most frequent first, then by code point
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("best"))
    joined = words.join(found, "word", "left")
    frequent = -F.col("best.rank") >= clearly * F.col("n")
    forms = joined.select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    return with_roots(stored(forms)).select("word", "form", "root", "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The variants among all words that occur three times or more, with one in 97 words of each text misspelt."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return spelling_variants(count_words(docs, typo_every=97).where(F.col("n") >= RAREST))
