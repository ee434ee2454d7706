"""Near copies among documents: MinHash with banding, checked signatures and full sets, connected components.

A document's set holds its distinct shingles: runs of ``width`` consecutive words (ASCII letters lower-cased, words
parted by ASCII white space), five unless told otherwise. A text of fewer words is one shingle. Two documents are linked when their sets have a Jaccard
similarity of 0.8 or more. Documents with equal sets are one case, and only their smallest id is compared.

Each set has 315 minima of universal hash functions, in 45 bands of 7; a byte of each is its signature. Sets whose
signatures agree on a band share a bucket. In a bucket, each set is compared with the smallest id and with its neighbours in the order of the minima that
follow the band, so the work grows with the bucket and not with its square. A pair passes if its signatures agree well
enough, and is linked if its full sets confirm it. Pairs with the smallest id come first; neighbours are confirmed
only where they would join two components. Buckets that still hold several components are then searched in full:
each set meets every set of another component there, in blocks, so no pair that shares a bucket is missed.

A pair at the threshold shares a bucket with a probability of 0.99997, and a more similar one with more.
Defined cases: a null or empty text, or one of white space, has no set and is linked with nothing; repeated rows
and ties go to the smallest id; an empty table gives an empty result. Rows need an id; those without are
their own component. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.llm.components import connected_components
from surgewatch.llm.encoding import process_helper, text_slices, tidy_task
from surgewatch.llm.spreading import stored, with_group_minimum

BANDS, ROWS = 45, 7
MINIMA = BANDS * ROWS
WIDTH = 5  # words in a shingle; fewer link texts that share phrases only
SHARED, TOTAL = 80, 100  # linked when TOTAL * intersection >= SHARED * union
AGREEMENT = 0.68  # five standard errors below 0.8
NEIGHBOURS = 2  # decides how many components the last search still finds apart, not the result
LARGE_BUCKET = 5000
BLOCK, BLOCK_SHINGLES = 4000, 4_000_000  # sets in a block, and shingles in all of them
BROADCAST_BUCKETS = 100_000
MARKS = 1 << 25  # bits of the field that tells which documents' sets are needed
WORDS_KEPT = 200_000
MIX = np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        found = self[word] = xxh3_64_intdigest(word)
        return found


def word_shingles(text: str, width: int = WIDTH) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    hashes = process_helper("word hashes", _WordHashes)
    if len(hashes) > WORDS_KEPT:
        hashes.clear()
    words = text.encode("utf-8", "surrogatepass").lower().split()
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    following = single ^ (single >> np.uint64(29))
    found = single
    for place in range(1, min(width, len(words))):
        found = found[:-1] * MIX + following[place:]
    found = (found ^ (found >> np.uint64(32))) * MIX
    return np.unique(found ^ (found >> np.uint64(32)))


@cache
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2029)
    factors, shifts = rng.integers(0, 1 << 32, (2, MINIMA, 1), np.uint32)
    return factors | np.uint32(1), shifts


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    factors, shifts = _hash_functions()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    blocks = [(factors * short[start : start + 2048] + shifts).min(axis=1) for start in range(0, len(short), 2048)]
    return np.min(blocks, axis=0)


def signatures(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of every document; the last two are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sizes, digests, marks = [], [], []
                for text in texts:
                    shingles = word_shingles(text, width)
                    sizes.append(len(shingles))
                    if not len(shingles):
                        digests.append(None), marks.append(None)
                        continue
                    mixed = (minima(shingles).astype(np.uint64) + np.uint64(1)) * MIX
                    digests.append(xxh3_128_digest(shingles.tobytes()))
                    marks.append((mixed >> np.uint64(56)).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(first, len(texts)),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "digest": pa.array(digests, pa.binary()),
                        "signature": pa.array(marks, pa.binary()),
                    }
                )

    columns = "doc_id long, n_shingles long, digest binary, signature binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy_task(sign), columns)


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``doc_id, band, key`` of every set that is not alone in a bucket, with the ids it is compared with there.

    ``tops`` holds the smallest ids of the bucket, ``near`` the neighbours. A large bucket is dealt to parts by a hash of
    the id. Its members still meet its smallest id.
    """

    def marks(band: Column) -> Column:
        return F.substring("signature", band * ROWS + 1, F.lit(ROWS))

    members = signed.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    band = F.col("band")
    members = members.select("doc_id", "band", F.xxhash64("band", marks(band)).alias("key"), marks((band + 1) % BANDS).alias("after"))
    large = members.groupBy("key").agg(F.count("*").alias("held"), F.min("doc_id").alias("top"))
    large = stored(large.where(F.col("held") > LARGE_BUCKET))
    known = F.broadcast(large) if large.count() <= BROADCAST_BUCKETS else large
    parts = F.ceil(F.coalesce("held", F.lit(1)) / LARGE_BUCKET)
    members = members.join(known, "key", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
    bucket = Window.partitionBy("key", "part")
    near = [F.lag("doc_id", step).over(bucket.orderBy("after", "doc_id")) for step in range(1, NEIGHBOURS + 1)]
    tops = F.array("top", F.min("doc_id").over(bucket))
    met = members.select("doc_id", "band", "key", "held", F.count("*").over(bucket).alias("here"), tops.alias("tops"), F.array(*near).alias("near"))
    return met.where("here > 1 or held is not null").drop("here", "held")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a > b`` that are compared in a bucket; ``first`` marks those with the bucket's smallest id."""

    def partners(column: str, first: bool) -> Column:
        return F.transform(column, lambda other: F.struct(other.alias("other"), F.lit(first).alias("first")))

    pairs = shared.select("doc_id", F.explode(F.concat(partners("tops", True), partners("near", False))).alias("met"))
    pairs = pairs.where("met.other != doc_id")
    ordered = pairs.select(F.greatest("doc_id", "met.other").alias("a"), F.least("doc_id", "met.other").alias("b"), "met.first")
    return ordered.groupBy("a", "b").agg(F.max("first").alias("first"))


def agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs whose signatures agree on enough minima for a link to be possible."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ours, theirs = (
                    np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, MINIMA)
                    for name in ("signature_a", "signature_b")
                )
                passed = (ours == theirs).mean(axis=1) >= AGREEMENT
                yield batch.select(["a", "b", "first"]).filter(pa.array(passed))

    for side in ("a", "b"):
        marks = signed.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(marks, side)
    return pairs.select("a", "b", "first", "signature_a", "signature_b").mapInArrow(tidy_task(check), "a long, b long, first boolean")


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A bit field of fixed size with a mark at the hash of every ``doc_id``."""
    place = _place("doc_id")
    bits = ids.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) % 64 as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    field = np.zeros(MARKS // 64, np.int64)
    field[found["word"].to_numpy()] = found["bits"].to_numpy()
    return field


def shingle_sets(docs: DataFrame, needed: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and full set, as ``word_shingles`` gives it, of the ``needed`` ids and of few others.

    Texts stay where they are: the needed ids reach them as marks in a bit field, which some other ids share.
    """
    field = marked_ids(needed)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(field[place >> 6] >> (place & 63) & 1 == 1))
            for first, texts in text_slices(batch.column(1)):
                found = pa.array([word_shingles(text, width).tobytes() for text in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), found], ["doc_id", "shingles"])

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ids.select("doc_id", "text", _place("doc_id")).mapInArrow(tidy_task(collect), "doc_id long, shingles binary")


def similar(ours: bytes, theirs: bytes) -> bool:
    """Whether two full sets are similar enough for a link."""
    total = (len(ours) + len(theirs)) // 8
    both = np.frombuffer(ours + theirs, np.uint64).copy()
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return TOTAL * shared >= SHARED * (total - shared)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)
            passed = [similar(ours.as_py(), theirs.as_py()) for ours, theirs in sets]  # one pair at a time: sets can be large
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(tidy_task(check), "a long, b long")


def confirmed_links(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The pairs of documents that are linked."""
    pairs = stored(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    return confirmed(pairs, stored(shingle_sets(docs, ids, width)))


def across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that are not in one component yet."""
    for side in ("a", "b"):
        known = components.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(known, side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return pairs.where("in_a != in_b").select("a", "b")


def _candidates(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each left row of a block, the right rows that may be linked to it and are in another component.

    A pair may share several buckets and is given in the first of them only.
    """
    names = ("doc_id", "n_shingles", "component", "low", "left", "band")
    ids, sizes, groups, low, left, band = (block.column(name).to_numpy() for name in names)
    marks = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint8).reshape(-1, MINIMA)
    right = np.flatnonzero(~left)
    for row in np.flatnonzero(left):
        once = (groups[right] == low[row]) | (ids[right] < ids[row])
        small, large = np.minimum(sizes[right], sizes[row]), np.maximum(sizes[right], sizes[row])
        near = right[once & (groups[right] != groups[row]) & (TOTAL * small >= SHARED * large)]
        near = near[np.count_nonzero(marks[near] == marks[row], axis=1) >= AGREEMENT * MINIMA]
        agreed = (marks[near] == marks[row]).reshape(-1, BANDS, ROWS).all(axis=2)
        near = near[agreed.argmax(axis=1) == band[row]]
        if len(near):
            yield int(row), near


def _with_candidates(block: pa.Table) -> pa.Table:
    """The rows of a block that have a candidate in it; left rows list the ids of theirs."""
    ids = block.column("doc_id").to_numpy()
    wanted, lists = np.zeros(block.num_rows, bool), [None] * block.num_rows
    for row, near in _candidates(block):
        wanted[row] = wanted[near] = True
        lists[row] = ids[near]
    found = block.select(["key", "x", "y", "doc_id", "component"])
    return found.append_column("near", pa.array(lists, pa.list_(pa.int64()))).filter(pa.array(wanted))


def _joining_links(block: pa.Table) -> pa.Table:
    """Links, confirmed on full sets, that join the components of a block; none between those already joined."""
    ids, groups = block.column("doc_id").to_pylist(), block.column("component").to_pylist()
    sets, lists = block.column("shingles"), block.column("near")
    place = {doc_id: row for row, doc_id in enumerate(ids)}
    joined = {group: group for group in groups}
    links = []
    for row, doc_id in enumerate(ids):
        ours = sets[row].as_py()
        for other in lists[row].as_py() or ():
            old, new = joined[groups[row]], joined[groups[place[other]]]
            if old != new and similar(ours, sets[place[other]].as_py()):
                links.append((doc_id, other))
                joined = {group: new if now == old else now for group, now in joined.items()}
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def remaining_links(
    docs: DataFrame, signed: DataFrame, shared: DataFrame, components: DataFrame, width: int = WIDTH
) -> DataFrame:
    """Links ``a, b`` that join all components with a link between them in any bucket.

    In each bucket, the sets outside its smallest component are the left side and all its sets the right side. Both
    are dealt to blocks of a bounded number and size of sets, and a task compares one block with another. No pairs
    are stored: rows with a candidate fetch their full sets, and only links leave a task.
    """
    known = components.withColumnRenamed("node", "doc_id")
    placed = signed.select("doc_id", "n_shingles").join(known, "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    keys = shared.select("doc_id", "band", "key").join(placed, "doc_id")
    held = keys.groupBy("key").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    members = keys.drop("n_shingles").join(held.where("low != high").drop("high"), "key")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_right = F.transform(every, lambda other: F.struct(other.alias("x"), own.alias("y"), F.lit(False).alias("left")))
    as_left = F.transform(every, lambda other: F.struct(own.alias("x"), other.alias("y"), F.lit(True).alias("left")))
    sides = F.when(F.col("component") == F.col("low"), as_right).otherwise(F.concat(as_right, as_left))
    dealt = members.select("doc_id", "component", "low", "band", "key", F.inline(sides))
    dealt = dealt.join(signed, "doc_id")
    columns = "key long, x long, y long, doc_id long, component long, near array<long>"
    near = stored(dealt.groupBy("key", "x", "y").applyInArrow(_with_candidates, columns))
    sets = shingle_sets(docs, near, width)
    return near.join(sets, "doc_id").groupBy("key", "x", "y").applyInArrow(_joining_links, "a long, b long")


def near_copies(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``."""
    signed = stored(signatures(docs, width))
    with_set = signed.where("digest is not null and doc_id is not null")
    classes = stored(with_group_minimum(with_set.select("doc_id", "n_shingles", "digest"), ["digest"], "doc_id", "class_id"))
    firsts = classes.where("doc_id = class_id").select("doc_id").distinct()
    compared = with_set.select("doc_id", "n_shingles", "signature").join(firsts, "doc_id")
    compared = stored(compared.dropDuplicates(["doc_id"]))

    shared = stored(shared_buckets(compared))
    agreed = stored(agreeing(candidate_pairs(shared), compared))

    # One partner of each set first: most sets then are in their component, and few other pairs are left to confirm.
    partner = agreed.groupBy("a").agg(F.min_by("b", F.struct(~F.col("first"), "b")).alias("b"))
    links = stored(confirmed_links(docs, partner, width))
    more = stored(confirmed_links(docs, across(agreed.select("a", "b"), connected_components(links)), width))
    joined = connected_components(links.union(more))
    last = remaining_links(docs, compared, shared, joined, width)
    components = connected_components(joined.toDF("a", "b").union(last)).withColumnRenamed("node", "class_id")

    linked = classes.join(components, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = signed.where("digest is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id. Columns may have any name."""
    kept = near_copies(docs).where("kept").select("doc_id")
    return docs.alias("given").join(kept.alias("kept"), F.col("given.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")


def corpus_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of near copies among all documents, by pairs of words."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), width=2)
