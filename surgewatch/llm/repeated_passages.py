"""Removing passages that an earlier document already has, with distributed suffix sorting.

Every byte goes that is covered by a string of 50 bytes which also starts in a document with a smaller id. The strings
are looked up in the documents as given, not in what is left of them.

Sorting all suffixes of a corpus in one place is impossible, so equal strings must meet without it. Each string of 50
bytes is assigned the smallest hash among its stretches of 16 bytes. Equal strings have equal hashes, and successive
strings mostly share theirs, so a document falls into pieces of some 70 bytes, each with one hash.

1. Documents are dealt to cells of a few megabytes. Each cell sends its hashes to buckets, which tell it
   which of them another document has too.
2. Only pieces with such a hash are sent to the hash's bucket, equal ones once per cell.
3. A bucket finds equal pieces, then sorts the suffixes of the others that have 50 bytes, eight bytes at a time.
   Suffixes whose 50 bytes no other has are left out by their hash, and the rest is sorted in parts of bounded size.
   Neighbours that agree on 50 bytes form a class. Its smallest id keeps the string.
4. Each cell removes the spans it gets back.

Defined cases: null counts as the empty text; texts under 50 bytes stay; a null id counts as larger than any; rows
with equal ids keep what they share; an empty table gives an empty result. Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.encoding import tidy_group
from surgewatch.llm.suffixes import PrefixHashes, sliding, sort_suffixes

SPAN = 50
GRAM = 16
CELL_BYTES = 8 << 20
BUCKETS_PER_CELL = 3
BLOCK_BYTES = 1 << 20
STRINGS_AT_ONCE = 200_000
LAST_ID = np.iinfo(np.int64).max


def _ordered(cell: pa.Table) -> pa.Table:
    """A cell's documents in an order that does not depend on how they arrived."""
    return cell.sort_by([("doc_id", "ascending"), ("_bytes", "ascending")])


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """``(first row, texts)`` in runs of about a megabyte."""
    start, size = 0, 0
    for row, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, texts[start:row]
            start, size = row, 0
        size += len(text)
    if texts:
        yield start, texts[start:]


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces whose strings of 50 bytes share a hash: the hash, the text, and first and last string."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < SPAN:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    lengths = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    least = sliding(PrefixHashes(data).rolling(GRAM), SPAN - GRAM + 1, np.minimum)
    whole = owner[: len(least)] == owner[SPAN - 1 :]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(least)) - 1
    first, last = first[whole[first]], last[whole[first]]
    before = (np.cumsum(lengths) - lengths)[owner[first]]
    return least[first], owner[first], first - before, last - before


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, list[bytes]]]:
    """The distinct groups, and the rows of each as bytes."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    return found, {
        name: [part.tobytes() for part in np.split(values[order], starts[1:])] if len(found) else []
        for name, values in columns.items()
    }


def _ids(cell: pa.Table) -> np.ndarray:
    return cell["doc_id"].cast(pa.int64()).fill_null(LAST_ID).to_numpy()


def _hashes_by_bucket(buckets: int):
    def send(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        """A cell's distinct hashes, by bucket, and which of them several of its documents have."""
        cell = _ordered(cell)
        ids, texts = _ids(cell), cell["_bytes"].to_pylist()
        parts = [(least, ids[first + owner]) for first, block in _blocks(texts) for least, owner, _, _ in [_pieces(block)]]
        least, owner = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(least, kind="stable")
        least, owner = least[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.empty(0, np.int64)
        several = np.maximum.reduceat(owner, starts) > np.minimum.reduceat(owner, starts) if len(starts) else starts > 0
        least = least[starts]
        found, packed = _packed(least % np.uint64(buckets), {"hashes": least, "several": several})
        sender = pa.array(np.full(len(found), key[0].as_py()), pa.int64())
        return pa.table({"bucket": found.astype(np.int64), "cell": sender, **{k: pa.array(v, pa.binary()) for k, v in packed.items()}})

    return send


def _repeated(bucket: pa.Table) -> pa.Table:
    """For each cell, those of its hashes that several documents have."""
    sent = [np.frombuffer(hashes, np.uint64) for hashes in bucket["hashes"].to_pylist()]
    several = np.frombuffer(b"".join(bucket["several"].to_pylist()), bool)
    every = np.concatenate(sent)
    ordered = np.sort(every)
    known = np.unique(np.concatenate([every[several], ordered[1:][ordered[1:] == ordered[:-1]]]))
    asked = np.split(np.isin(every, known), np.cumsum([*map(len, sent)])[:-1])
    answers = [hashes[found].tobytes() for hashes, found in zip(sent, asked, strict=True)]
    return pa.table({"cell": bucket["cell"], "hashes": pa.array(answers, pa.binary())})


def _pieces_by_bucket(buckets: int):
    def send(key: tuple[pa.Scalar, ...], cell: pa.Table, repeated: pa.Table) -> pa.Table:
        """The pieces whose hash other documents have; a piece that an earlier document of the cell has is left out.

        Such a piece is wholly covered. It is sent to bucket -1 as a finding, without its bytes.
        """
        cell = _ordered(cell)
        ids, texts = _ids(cell), cell["_bytes"].to_pylist()
        known = np.unique(np.frombuffer(b"".join(repeated["hashes"].to_pylist()), np.uint64))
        holders: dict[bytes, int] = {}
        to, rows, starts, pieces = [], [], [], []
        for first_row, block in _blocks(texts):
            least, owner, first, last = _pieces(block)
            kept = np.isin(least, known)
            chosen = zip(*(column[kept].tolist() for column in (least, owner, first, last)), strict=True)
            for hash_, text, start, end in chosen:
                piece, row = block[text][start : end + SPAN], first_row + text
                covered = holders.setdefault(piece, ids[row]) < ids[row]
                to.append(-1 if covered else hash_ % buckets)
                rows.append(row)
                starts.append(start)
                pieces.append(piece)
        rows = np.array(rows, np.int64)
        columns = {"rows": rows, "ids": ids[rows], "starts": np.array(starts, np.int64), "lengths": np.array([*map(len, pieces)], np.int64)}
        found, packed = _packed(np.array(to, np.int64), columns)
        order = np.argsort(to, kind="stable")
        cuts = np.searchsorted(np.array(to, np.int64)[order], found, "right")
        data = [b"".join(pieces[i] for i in order[a:b]) if to_ >= 0 else b"" for to_, a, b in zip(found, [0, *cuts], cuts, strict=False)]
        sender = pa.array(np.full(len(found), key[0].as_py()), pa.int64())
        packed |= {"data": data}
        # Findings are dealt to buckets by their cell, so that they do not all meet in one.
        found = np.where(found < 0, -1 - key[0].as_py(), found)
        return pa.table({"bucket": found, "cell": sender, **{k: pa.array(v, pa.binary()) for k, v in packed.items()}})

    return send


def _strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of 50 bytes within the pieces: their places in the joined pieces, and their hashes."""
    places, hashes, before = [], [], 0
    for _, block in _blocks(pieces):
        owner = np.repeat(np.arange(len(block)), [*map(len, block)])
        within = np.flatnonzero(owner[: 1 - SPAN] == owner[SPAN - 1 :])
        places.append(within + before)
        hashes.append(PrefixHashes(np.frombuffer(b"".join(block), np.uint8)).rolling(SPAN)[within])
        before += len(owner)
    return np.concatenate(places), np.concatenate(hashes)


def _alike(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The rows whose hash others have too, in parts of some 200,000 that keep equal hashes together."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    several = same[1:] | same[:-1]
    order, heads = order[several], np.flatnonzero(~same[:-1][several])
    while len(order):
        cut = np.searchsorted(heads, STRINGS_AT_ONCE, "right")
        end = heads[cut] if cut < len(heads) else len(order)
        yield order[:end]
        order, heads = order[end:], heads[cut:] - end


def _covered(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of pieces that a smaller id covers: the piece, and start and end in it.

    Of equal pieces, the one with the smallest id stands for all; the others' ids are larger or equal to its own.
    """
    holders: dict[bytes, int] = {}
    for piece, id_ in zip(pieces, ids.tolist(), strict=True):
        if holders.setdefault(piece, id_) > id_:
            holders[piece] = id_
    numbers = {piece: number for number, piece in enumerate(holders)}
    kind = np.array([numbers[piece] for piece in pieces], np.int64)
    first_id = np.array([*holders.values()], np.int64)
    lengths = np.array([*map(len, holders)], np.int64)
    whole = np.flatnonzero(ids > first_id[kind])
    spans = [(whole, np.zeros(len(whole), np.int64), lengths[kind[whole]])]

    data = np.frombuffer(b"".join(holders), np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    places, short = _strings([*holders])
    covered = []
    for part in _alike(short):
        ordered, classes = sort_suffixes(data, places[part], SPAN)
        least = np.full(classes[-1] + 1, LAST_ID)
        np.minimum.at(least, classes, first_id[owner[ordered]])
        covered.append(ordered[first_id[owner[ordered]] > least[classes]])
    places = np.sort(np.concatenate([np.empty(0, np.int64), *covered]))
    if len(places):
        # Successive strings make one span; it holds for every copy of the piece with the smallest id.
        new = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(owner[places]) > 0)])
        first = places[new]
        end = places[np.append(np.flatnonzero(new)[1:], len(places)) - 1] + SPAN
        begin = (np.cumsum(lengths) - lengths)[owner[first]]
        held = np.flatnonzero(ids == first_id[kind])
        held = held[np.argsort(kind[held], kind="stable")]
        low, high = (np.searchsorted(kind[held], owner[first], side) for side in ("left", "right"))
        copies = high - low
        which = np.repeat(low - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
        spans.append((held[which], np.repeat(first - begin, copies), np.repeat(end - begin, copies)))
    return tuple(np.concatenate(column) for column in zip(*spans, strict=True))


def _spans_by_cell(bucket: pa.Table) -> pa.Table:
    """For each cell, the spans to remove: row, start and end."""
    cells = np.array(bucket["cell"].to_pylist(), np.int64)
    rows, ids, starts, lengths = (
        [np.frombuffer(part, np.int64) for part in bucket[name].to_pylist()] for name in ("rows", "ids", "starts", "lengths")
    )
    cells = np.repeat(cells, [len(part) for part in rows])
    rows, ids, starts, lengths = map(np.concatenate, (rows, ids, starts, lengths))
    if bucket["bucket"][0].as_py() < 0:
        piece, start, end = np.arange(len(rows)), np.zeros(len(rows), np.int64), lengths
    else:
        data, ends = b"".join(bucket["data"].to_pylist()), np.cumsum(lengths)
        pieces = [data[end - length : end] for end, length in zip(ends.tolist(), lengths.tolist(), strict=True)]
        piece, start, end = _covered(pieces, ids)
    columns = {"rows": rows[piece], "starts": starts[piece] + start, "ends": starts[piece] + end}
    found, packed = _packed(cells[piece], columns)
    return pa.table({"cell": found, **{name: pa.array(parts, pa.binary()) for name, parts in packed.items()}})


def _whole(text: bytes, start: int, end: int) -> tuple[int, int]:
    """A span of UTF-8 text, widened to whole characters."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _removed(cell: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    """The cell's documents without the spans."""
    cell = _ordered(cell)
    texts = cell["_bytes"].to_pylist()
    rows, starts, ends = (np.frombuffer(b"".join(spans[name].to_pylist()), np.int64) for name in ("rows", "starts", "ends"))
    order = np.lexsort((starts, rows))
    removed, runs, last, kept = [0] * len(texts), [0] * len(texts), [0] * len(texts), {}
    for row, start, end in zip(rows[order].tolist(), starts[order].tolist(), ends[order].tolist(), strict=True):
        if whole_characters:
            start, end = _whole(texts[row], start, end)
        parts = kept.setdefault(row, [])
        if start > last[row] or not runs[row]:
            parts.append(texts[row][last[row] : start])
            runs[row] += 1
            last[row] = start
        if end > last[row]:
            removed[row] += end - last[row]
            last[row] = end
    left = [b"".join([*kept[row], text[last[row] :]]) if row in kept else text for row, text in enumerate(texts)]
    added = {"n_bytes": [*map(len, texts)], "n_removed": removed, "n_spans": runs}
    out = cell.drop_columns(["cell", "_bytes"])
    for name, values in added.items():
        out = out.append_column(name, pa.array(values, pa.int64()))
    return out.append_column("kept", pa.array(left, pa.binary()))


def remove_repeated_passages(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans`` and ``kept`` (the remaining bytes) to ``docs``, in place of ``text``.

    With ``whole_characters``, a character that a passage shares in part goes with it, so that text is left.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(-(-total // CELL_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = cells * BUCKETS_PER_CELL
    others = [name for name in docs.columns if name not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"), *others, data.alias("_bytes"))

    hashes, choose = _hashes_by_bucket(buckets), _pieces_by_bucket(buckets)
    sent = dealt.groupBy("cell").applyInArrow(lambda key, cell: tidy_group(hashes, key, cell), "bucket long, cell long, hashes binary, several binary")
    repeated = sent.groupBy("bucket").applyInArrow(lambda bucket: tidy_group(_repeated, bucket), "cell long, hashes binary")
    pieces = dealt.groupBy("cell").cogroup(repeated.groupBy("cell"))
    pieces = pieces.applyInArrow(
        lambda key, cell, repeated: tidy_group(choose, key, cell, repeated),
        "bucket long, cell long, rows binary, ids binary, starts binary, lengths binary, data binary",
    )
    spans = pieces.groupBy("bucket").applyInArrow(lambda bucket: tidy_group(_spans_by_cell, bucket), "cell long, rows binary, starts binary, ends binary")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in dealt.dtypes if name not in ("cell", "_bytes"))
    return dealt.groupBy("cell").cogroup(spans.groupBy("cell")).applyInArrow(
        lambda cell, spans: tidy_group(_removed, cell, spans, whole_characters), f"{fields}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts, and ``n_chars`` where there is one, without repeated passages.

    A character that a passage shares in part goes with it. Null texts stay null. Columns may have any name.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    given = docs.select("doc_id", "text", F.col("text").isNull().alias("missing"), F.struct(*others).alias("others"))
    found = remove_repeated_passages(given, whole_characters=True)
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    columns = {name: F.col(f"others.`{name}`") for name in docs.columns if name != "text"} | {"text": text}
    if "n_chars" in columns:
        changed = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(changed)
    return found.select(*(columns[name].alias(name) for name in docs.columns))


def corpus_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = remove_repeated_passages(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
