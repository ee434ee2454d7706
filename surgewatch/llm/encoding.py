"""Whole-text token ids at the cost of encoding each distinct word once."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
VOCABULARY_LIMIT = 400_000


_HELPERS: dict[object, object] = {}


def process_helper(key: object, make: Callable[[], object]) -> object:
    """A helper that a worker process keeps for its later tasks.

    Only the one used last is kept, so that the vocabularies of successive jobs do not add up.
    """
    if key not in _HELPERS:
        if _HELPERS:
            _HELPERS.clear()
            _give_back_memory()
        _HELPERS[key] = make()
    return _HELPERS[key]


def tidy_task(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, which leaves the worker process small: it waits for its next task with that memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _give_back_memory()

    return run


def tidy_group(work: Callable[..., pa.Table], *given: object) -> pa.Table:
    """``work(*given)`` for a large group that needs no helper: those of earlier jobs go, and freed memory is given back."""
    _HELPERS.clear()
    found = work(*given)
    _give_back_memory()
    return found


def _give_back_memory() -> None:
    """Return freed memory to the system, which allocators otherwise keep for the process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(first row, texts)`` in runs of about ``limit`` bytes; null becomes the empty string.

    A text longer than the limit makes a run of its own, so memory follows the longest text.
    """
    start, held, size = 0, [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        if held and size + len(text) > limit:
            yield start, held
            start, held, size = row, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


class _Numbering(dict):
    """Numbers words in the order they are first seen and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordwiseEncoder:
    """Encodes texts by looking up the ids of their words.

    ``split`` cuts a text where the tokenizer never merges across, and ``encode_words`` gives the ids of
    a list of words. The ids of a text are then those of its words in a row, equal to encoding it
    whole. ``parts`` may name simpler words with the same ids in a row, so that fewer are encoded. At
    ``vocabulary_limit`` the words seen last are forgotten, the rare ones as a rule, so memory is bounded.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        parts: Callable[[str], tuple[str, ...]] = lambda word: (word,),
        vocabulary_limit: int = VOCABULARY_LIMIT,
    ):
        self._split, self._encode_words, self._parts, self._limit = split, encode_words, parts, vocabulary_limit
        self._numbers = _Numbering()
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _forget_late_words(self) -> None:
        kept = self._limit // 2
        numbers = _Numbering()
        numbers.update(islice(self._numbers.items(), kept))
        self._numbers, self._ends = numbers, self._ends[: kept + 1].copy()
        self._ids = self._ids[: self._ends[-1]].copy()

    def _learn(self) -> None:
        """Store the ids of new words, in the order of their numbers."""
        new, known = self._numbers.new, len(self._ends) - 1
        if not new:
            return
        composed = {}
        for number, word in enumerate(list(new), known):
            if (parts := self._parts(word)) != (word,):
                composed[number] = [self._numbers[part] for part in parts]
        self._numbers.new = []
        plain = [number for number in range(known, known + len(new)) if number not in composed]
        found = dict(zip(plain, self._encode_words([new[number - known] for number in plain]), strict=True))
        for number, parts in composed.items():
            found[number] = [
                token
                for part in parts
                for token in (found[part] if part >= known else self._ids[self._ends[part] : self._ends[part + 1]].tolist())
            ]
        in_order = [found[number] for number in range(known, known + len(new))]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(in_order), np.uint32)])
        lengths = np.fromiter(map(len, in_order), np.int64, len(in_order))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of all texts in a row, and where each text's words end, from 0."""
        if len(self._numbers) > self._limit:
            self._forget_late_words()
        number = self._numbers.__getitem__
        per_text = [np.fromiter(map(number, words), np.int64, len(words)) for words in map(self._split, texts)]
        self._learn()
        return np.concatenate([np.empty(0, np.int64), *per_text]), np.cumsum([0, *map(len, per_text)])

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Token counts of the texts."""
        words, cuts = self._words(texts)
        tokens = np.cumsum(np.concatenate([[0], np.diff(self._ends)[words]]))
        return np.diff(tokens[cuts])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        words, cuts = self._words(texts)
        lengths = np.diff(self._ends)[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._ends[words] - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[cuts[1:-1]]) if texts else []


def word_tokenizer(path: str) -> WordwiseEncoder:
    """An encoder for a lower-casing ``tokenizers`` file that drops white space and splits off punctuation.

    Such a tokenizer treats the stretches between spaces and line feeds on their own, so a text's ids
    (without added special tokens) are those of the stretches. It is kept for later tasks of the process.
    """
    return process_helper(("words", path), lambda: _word_tokenizer(path))


def _word_tokenizer(path: str) -> WordwiseEncoder:
    # Spark runs a task on every core already; threads of the tokenizer would only hold memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def encode_words(words: list[str]) -> list[list[int]]:
        """Lower-case ASCII words need no normalising and splitting, so the model takes them as they are."""
        plain = [word.isascii() and word.isalpha() and word.islower() for word in words]
        others = [word for word, is_plain in zip(words, plain, strict=True) if not is_plain]
        rest = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            [token.id for token in model.tokenize(word)] if is_plain else next(rest).ids
            for word, is_plain in zip(words, plain, strict=True)
        ]

    def parts(word: str) -> tuple[str, ...]:
        stem, end = (word[:-1], word[-1:]) if word[-1:] in (".", ",") else (word, "")
        if not stem.isalpha():
            return (word,)
        stem = stem.lower() if stem.isascii() else stem
        return (stem, end) if end else (stem,)

    return WordwiseEncoder(lambda text: text.replace("\n", " ").split(" "), encode_words, parts)
