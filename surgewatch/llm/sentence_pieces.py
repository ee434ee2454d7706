"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is parsed and its tokenizer rebuilt: normaliser, the mark for spaces, byte fallback, and
either unigram scores or merges ordered by score. Texts are encoded stretch by stretch, many at a time
and on several threads, and every distinct stretch is compared with the SentencePiece library itself.

Defined cases: a null or empty text has no ids; equal and repeated rows are each encoded; an empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import WordwiseEncoder, process_helper, text_slices

SPACE_MARK = "▁"
# Field numbers and values of the model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, UNIGRAM, BPE = 3, 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield field, data[at : at + size]
        at += size


def read_model(data: bytes) -> dict:
    """Pieces as ``(text, score, type)``, the model type and the normaliser's settings."""
    found = list(_fields(data))
    pieces = []
    for field, value in found:
        if field == PIECES:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    trainer = dict(_fields(dict(found).get(TRAINER, b"")))
    normalizer = dict(_fields(dict(found).get(NORMALIZER, b"")))
    return {
        "pieces": pieces,
        "type": trainer.get(MODEL_TYPE, UNIGRAM),
        "charsmap": normalizer.get(2, b""),
        "dummy_prefix": bool(normalizer.get(3, 1)),
        "squeeze_spaces": bool(normalizer.get(4, 1)),
    }


def rebuild_tokenizer(model: dict):
    """The ``tokenizers`` equivalent of a parsed model; it expects the leading space to be there."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    pieces = model["pieces"]
    unknown = next(number for number, piece in enumerate(pieces) if piece[2] == UNKNOWN)
    fallback = any(piece[2] == BYTE for piece in pieces)
    if model["type"] == UNIGRAM:
        core = models.Unigram([piece[:2] for piece in pieces], unk_id=unknown, byte_fallback=fallback)
    elif model["type"] == BPE:
        numbers = {text: number for number, (text, _, _) in enumerate(pieces)}
        ranked = sorted((-score, number) for number, (_, score, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED))
        merges = [
            (text[:cut], text[cut:])
            for text in (pieces[number][0] for _, number in ranked)
            for cut in range(1, len(text))
            if text[:cut] in numbers and text[cut:] in numbers
        ]
        core = models.BPE(numbers, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {model['type']} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze_spaces"]:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE_MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class PieceCodec:
    """Encodes and decodes whole texts; ``differing`` counts stretches where the two libraries disagree."""

    def __init__(self, path: str, threads: int = 2):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        self.model = read_model(data)
        self.tokenizer = rebuild_tokenizer(self.model)
        self.original = SentencePieceProcessor(model_proto=data)
        self.threads, self.differing = threads, 0
        # No piece may reach over the start of a run of spaces; only then can texts be cut there.
        cuttable = all(re.fullmatch(f"{SPACE_MARK}*[^{SPACE_MARK}]*", text) for text, _, _ in self.model["pieces"])
        plain = self.model["dummy_prefix"] and not self.model["squeeze_spaces"] and not self.model["charsmap"]
        self._words = WordwiseEncoder(self._stretches if cuttable and plain else lambda text: [text], self._encode_new)

    def _stretches(self, text: str) -> list[str]:
        """Cut before every run of spaces, with one space understood before each stretch."""
        if "  " in text or text[:1] == " ":
            return [stretch[1:] for stretch in re.findall(" +[^ ]*", f" {text}")]
        return text.split(" ") if text else []

    def _encode_new(self, stretches: list[str]) -> list[list[int]]:
        """Ids by the rebuilt tokenizer; where SentencePiece differs, its ids hold."""
        led = [f" {stretch}" for stretch in stretches] if self.model["dummy_prefix"] else stretches
        found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(led, add_special_tokens=False)]
        expected = self.original.encode(stretches, num_threads=self.threads)
        for place, (ours, theirs) in enumerate(zip(found, expected, strict=True)):
            if ours != theirs and stretches[place]:
                self.differing += 1
                found[place] = theirs
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """SentencePiece ids of each text."""
        return self._words.encode(texts)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of lists of ids."""
        texts = self.tokenizer.decode_batch([row.tolist() for row in ids], skip_special_tokens=False)
        return [text[1:] if self.model["dummy_prefix"] and text[:1] == " " else text for text in texts]


def piece_codec(path: str) -> PieceCodec:
    """The codec for a model file, kept for later tasks of the process."""
    return process_helper(("pieces", path), lambda: PieceCodec(path))


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``doc_id, tokens, ids_crc32, restored`` (decoding gives the text back), ``corrected``
    (stretches first seen with this row's batch for which the SentencePiece library's ids replaced the rebuilt
    tokenizer's) and, with ``with_ids``, ``ids`` as little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                before = codec.differing
                ids = codec.encode(texts)
                packed = [row.astype("<u4").tobytes() for row in ids]
                columns = {
                    "doc_id": batch.column(0).slice(first, len(texts)),
                    "tokens": pa.array([len(row) for row in ids], pa.int64()),
                    "ids_crc32": pa.array(map(crc32, packed), pa.int64()),
                    "restored": pa.array([a == b for a, b in zip(codec.decode(ids), texts, strict=True)], pa.bool_()),
                    "corrected": pa.array([codec.differing - before] * len(texts), pa.int64()),
                } | ({"ids": pa.array(packed, pa.binary())} if with_ids else {})
                yield pa.RecordBatch.from_pydict(columns)

    columns = "doc_id long, tokens long, ids_crc32 long, restored boolean, corrected long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, columns)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids`` as ``encode_documents`` returns them."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            ids = [np.frombuffer(row or b"", "<u4") for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codec.decode(ids))], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def sentence_piece_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the 32,000-piece model that has byte fallback."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_ids=False)
