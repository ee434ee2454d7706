"""Packing documents into training sequences: bounded-space online best fit.

Every document becomes its token ids and an end mark. A document longer than a sequence is cut into
full pieces and a rest; no other document is cut. Pieces then arrive one by one in an order that a hash
fixes. Each goes into the open sequence with the least free space that still holds it. A lane keeps a
fixed number of sequences open; to open one more, it closes the fullest.

Defined cases: a null or empty text is the end mark alone; equal and repeated rows are packed as
often as they come; a null id is kept; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import text_slices, tidy_task, word_tokenizer

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
DOCUMENTS_PER_LANE = 100_000
END_ID = 0
ENCODED_BYTES = 1 << 19  # texts encoded at once; their words and ids take many times that


class BestFit:
    """Places lengths into sequences of ``capacity``, at most ``open_limit`` of them open at a time."""

    def __init__(self, capacity: int, open_limit: int = OPEN_SEQUENCES):
        self.capacity, self.open_limit = capacity, open_limit
        self.used = self.open = 0
        self.free_spaces = 0  # bit f is set while an open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_spaces &= ~(1 << free)
        self.open -= 1
        return sequence

    def _keep(self, sequence: int, free: int) -> None:
        if not free:
            return
        if self.open == self.open_limit:
            fullest = (self.free_spaces & -self.free_spaces).bit_length() - 1
            if fullest >= free:
                return
            self._take(fullest)
        self.by_free[free].append(sequence)
        self.free_spaces |= 1 << free
        self.open += 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens."""
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.used
            self.used += 1
        self._keep(sequence, free - length)
        return sequence, self.capacity - free


def document_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``with_ids``, the ids themselves as
    little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them. The checksum
    is of the same bytes.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        for batch in batches:
            names = batch.column(0)
            for first, texts in text_slices(batch.column(1), ENCODED_BYTES):
                rows = []
                for row, ids in enumerate(encoder.encode(texts), first):
                    ids = np.append(ids, END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        held = ids[start : start + capacity].tobytes()
                        rows.append((names[row].as_py(), piece, start, len(held) // 4, crc32(held), held))
                made = list(zip(*rows, strict=True))[: 5 + with_ids]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(made, kinds, strict=False)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(made)],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy_task(cut), columns)


def pack_pieces(
    pieces: DataFrame, lanes: int, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    The pieces are dealt to ``lanes`` tasks by a hash and packed there one by one; a lane's memory is its
    open sequences and one batch. A sequence's pieces lie side by side from offset 0.
    """
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.withColumn("_order", order).repartition(lanes, "_order").sortWithinPartitions("_order", "start")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(capacity, open_limit)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [fit.place(length) for length in batch.column("length").to_pylist()]
            sequences = pa.array([first + sequence for sequence, _ in placed], pa.int64())
            offsets = pa.array([offset for _, offset in placed], pa.int64())
            kept = batch.drop_columns(["_order"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, sequences, offsets], names=[*kept.schema.names, "sequence_id", "offset"]
            )

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of 2048 tokens."""
    lanes = max(1, -(-docs.count() // DOCUMENTS_PER_LANE))
    return pack_pieces(document_pieces(docs, tokenizer_path, with_ids=with_ids), lanes)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
