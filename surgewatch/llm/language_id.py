"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector: the
letters' vectors, shifted by their place in the run, multiplied element by element. Adding up the
vectors of all runs gives a document's profile, and adding up a language's documents its prototype.
A document gets the language whose prototype has the largest cosine with its profile.

Anything but a letter counts as a gap between words, and case is ignored. Defined cases: a text that is
null or has no letter is ``und`` with score 0; ties go to the first language in alphabetical order;
repeated rows are each predicted; an empty table gives an empty result. Without labelled text every
document is ``und``. Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import process_helper, text_slices, tidy_task

DIMENSIONS = 1024
TRAINING_DOCUMENTS = 5_000  # of each language
TRAINING_TASKS = 8
UNDETERMINED = "und"
GAP = 32


@cache
def _letter_table() -> np.ndarray:
    """For every code point: itself where it is a letter, else the gap."""
    return np.array([point if chr(point).isalpha() else GAP for point in range(0x110000)], np.uint32)


def _numbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them; all are below ``bound``."""
    if bound > 4 * len(values) + (1 << 21):
        return np.unique(values, return_inverse=True)
    known = np.flatnonzero(np.bincount(values, minlength=1))
    places = np.zeros(bound, np.int32)
    places[known] = np.arange(len(known))
    return known, places[values]


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of three letters or gaps, a row of code points each; which runs occur; in which text."""
    joined = [f"  {text.lower()} ".encode("utf-32-le", "surrogatepass") for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(text) // 4 for text in joined])
    points = _letter_table()[np.frombuffer(b"".join(joined), "<u4")]
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != GAP) | (points[:-1] != GAP)
    owner = owner[kept]
    alphabet, letters = _numbered(points[kept], 0x110000)
    size = len(alphabet)
    inside = (owner[:-2] == owner[2:]) & (alphabet[letters[1:-1]] != GAP)
    runs = (letters[:-2].astype(np.int64) * size + letters[1:-1]) * size + letters[2:]
    known, places = _numbered(runs[inside], size**3)
    return np.stack([alphabet[known // size**2], alphabet[known // size % size], alphabet[known % size]], 1), places, owner[:-2][inside]


class Profiles:
    """Bundles texts into profiles; the vectors of runs seen before are kept up to a limit."""

    def __init__(self, dimensions: int = DIMENSIONS, limit: int = 20_000):
        self.dimensions, self.limit = dimensions, limit
        self.letters: dict[int, np.ndarray] = {}
        self.runs: dict[tuple[int, ...], np.ndarray] = {}

    def _letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            signs = np.random.default_rng(point).integers(0, 2, self.dimensions)
            self.letters[point] = (2 * signs - 1).astype(np.int8)
        return self.letters[point]

    def _run(self, run: tuple[int, ...]) -> np.ndarray:
        if run not in self.runs:
            first, second, third = map(self._letter, run)
            self.runs[run] = np.roll(first, 2) * np.roll(second, 1) * third
        return self.runs[run]

    def bundle(self, texts: list[str], groups: np.ndarray | None = None) -> np.ndarray:
        """One profile per text, or per group when ``groups`` numbers the texts' groups from 0."""
        known, place, owner = letter_runs(texts)
        if groups is not None:
            owner = groups[owner]
        height = len(texts) if groups is None else int(groups.max()) + 1
        out = np.zeros((height, self.dimensions), np.float32)
        width = 4096
        for start in range(0, len(known), width):
            if len(self.runs) > self.limit:
                self.runs.clear()
            vectors = np.stack([self._run(tuple(run)) for run in known[start : start + width].tolist()]).astype(np.float32)
            here = (place >= start) & (place < start + width) if len(known) > width else slice(None)
            cells = owner[here] * len(vectors) + place[here] - start
            counts = np.bincount(cells, minlength=height * len(vectors)).reshape(height, -1)
            out += counts.astype(np.float32) @ vectors
        return out


def learn_prototypes(
    labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS, dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """Prototypes from ``text`` and ``lang``, by language.

    Of a language with more labelled documents than ``max_documents``, about that many are used, chosen by a hash of the
    text; equal texts count once. Each of a few tasks returns one vector per language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().collect()  # one row per language, as the prototypes have
    if not counts:
        return {}
    every = F.create_map(*(F.lit(value) for lang, count in counts for value in (lang, -(-count // max_documents))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), every[F.col("lang")]) == 0)
    sample = sample.select("text", "lang").distinct().repartition(TRAINING_TASKS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = process_helper(("profiles", dimensions), lambda: Profiles(dimensions)), {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, texts in text_slices(batch.column(0)):
                names, groups = np.unique(langs[first : first + len(texts)], return_inverse=True)
                for name, vector in zip(names.tolist(), profiles.bundle(texts, groups), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        vectors = [vector.tobytes() for vector in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array(vectors, pa.binary())], ["lang", "sum"])

    total: dict[str, np.ndarray] = {}
    for lang, vector in sample.mapInArrow(tidy_task(add_up), "lang string, sum binary").collect():
        total[lang] = total.get(lang, 0) + np.frombuffer(vector)
    return {lang: total[lang] / np.linalg.norm(total[lang]) for lang in sorted(total) if total[lang].any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to ``docs``, in place of columns of these names.

    Only ``text`` is looked at.
    """
    langs = np.array([*prototypes, UNDETERMINED])
    dimensions = len(next(iter(prototypes.values()))) if prototypes else DIMENSIONS
    matrix = np.stack([*prototypes.values(), np.zeros(dimensions)]).astype(np.float32).T
    given = docs.drop("lang_pred", "score")
    place = given.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = process_helper(("profiles", dimensions), lambda: Profiles(dimensions))
        for batch in batches:
            for first, texts in text_slices(batch.column(place)):
                found = profiles.bundle(texts)
                norms = np.linalg.norm(found, axis=1)
                cosines = found @ matrix / np.maximum(norms, 1e-9)[:, None]
                best = np.where(norms > 0, cosines[:, :-1].argmax(axis=1) if len(langs) > 1 else -1, len(langs) - 1)
                score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(np.float64)
                kept = batch.slice(first, len(texts)).columns
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(langs[best]), pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"]
                )

    fields = [f"`{name}` {kind}" for name, kind in given.dtypes]
    return given.mapInArrow(tidy_task(predict), ", ".join([*fields, "lang_pred string", "score double"]))


def fill_languages(docs: DataFrame) -> DataFrame:
    """``docs`` that are in a language, with a missing ``lang`` filled in; learns from the ``lang`` of the others.

    Documents without a letter are in none and go. Without labelled text, ``lang`` stays as it is. Other columns may have
    any name and stay as they are, and so does a table without ``lang``.
    """
    prototypes = learn_prototypes(docs) if "lang" in docs.columns else {}
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in ("text", "lang")))
    found = identify_languages(docs.select("text", "lang", others.alias("others")), prototypes).where(F.col("lang_pred") != UNDETERMINED)
    filled = found.select("text", F.coalesce("lang", "lang_pred").alias("lang"), "others.*")
    return filled.select(*(F.col(f"`{name}`") for name in docs.columns))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, by a checksum of the id, whose labels are not learned from.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    prototypes = learn_prototypes(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")
