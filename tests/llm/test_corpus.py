"""Corpus preparation on small tables built here, held against plain restatements of each rule."""

import hashlib
import os
import re
import time
import zlib
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surgewatch.llm import (
    components,
    exact_copies,
    fingerprints,
    language_id,
    license_rules,
    license_scan,
    near_copies,
    packing,
    repeated_passages,
    sentence_pieces,
    sharding,
    token_counts,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"

rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(3000)]


def prose(words):
    return " ".join(rng.choice(VOCABULARY, words)) + "."


PASSAGE = prose(60)
BASE = prose(120)
# Made up for the test: copies, shared passages, odd characters, a very long text, and rows without text.
TEXTS = [
    prose(200),
    BASE,
    BASE.replace(" ", "\n \t", 3),
    BASE + " tail",
    f"{prose(30)} {PASSAGE} {prose(30)}",
    f"{prose(5)} {PASSAGE}",
    f"{PASSAGE}é漢字",
    "é" * 80 + "x",
    "è" + "é" * 79,
    None,
    "",
    " \n",
    "one",
    "One",
    "12 345 !!",
    prose(9000),
    "to " * 400,
    "MIT License, and the mit\nlicense. " + prose(40),
    "Licensed under the Apache License, Version 2.0.",
    "GNU Lesser General Public License v2.1",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "xx" if i % 2 else None, None, len(text or ""), "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_exact_copies_follow_normalized_text(docs, empty, spark):
    found = by_id(exact_copies.exact_copies(docs))
    normal = [" ".join(re.split(r"[\x20\x09-\x0D]+", text or "")) for text in TEXTS]
    for doc_id, text in enumerate(normal):
        row = found[doc_id]
        assert (row["keep_id"], row["group_size"]) == (normal.index(text), normal.count(text))
        assert row["kept"] == (normal.index(text) == doc_id)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.exact_copies(empty).count() == 0
    repeated = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert exact_copies.drop_exact_copies(repeated).count() == len(set(normal))


def jaccard_components(texts, width):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1) if size})
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if value == high else value for value in root]
    return sets, root


@pytest.mark.parametrize(("neighbours", "block", "width"), [(4, 4000, 2), (1, 5, 2), (2, 4000, 5)])
def test_near_copies_equal_all_pairs(docs, empty, spark, monkeypatch, neighbours, block, width):
    """Neighbours and blocks decide how the search runs, not what it finds."""
    monkeypatch.setattr(near_copies, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = list(TEXTS)
    for _ in range(60):  # chains of edits, so that some links exist between copies only
        words = texts[rng.integers(20, len(texts)) if len(texts) > 20 else 1].split(" ")
        for place in rng.integers(0, len(words), rng.integers(1, 9)):
            words[place] = str(rng.choice(VOCABULARY))
        texts.append(" ".join(words))
    sets, root = jaccard_components(texts, width)
    found = by_id(near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }
    assert near_copies.near_copies(empty).count() == 0


def test_texts_that_share_word_pairs_only_are_kept(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i % 20 == 10 else word for i, word in enumerate(words)]  # 89 of 109 pairs, 71 of 121 runs of five
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(edited)), (2, " ".join([*words, "end"]))], "doc_id long, text string")
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {0, 1}
    assert {r.doc_id for r in near_copies.near_copies(docs, width=2).where("kept").collect()} == {0}


def test_remaining_links_join_components_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(10)] + [" ".join(words[:60]), "something else"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 3) for i in range(10)], "node long, component long")
    signed = near_copies.signatures(docs)
    links = near_copies.remaining_links(docs, signed, near_copies.shared_buckets(signed), known)
    found = {(r.a, r.b) for r in links.collect()}
    assert {a % 3 for pair in found for a in pair} == {0, 1, 2}
    assert all(max(pair) < 10 and pair[0] % 3 != pair[1] % 3 for pair in found)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)}


def removed_passages(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        grams = [data[i : i + 50] for i in range(len(data) - 49)]
        covered = bytearray(len(data))
        for place, gram in enumerate(grams):
            if gram in seen:
                covered[place : place + 50] = b"\1" * 50
        seen |= set(grams)
        kept = bytes(byte for byte, gone in zip(data, covered, strict=True) if not gone)
        out.append((len(data), sum(covered), sum(1 for run in bytes(covered).split(b"\0") if run), kept))
    return out


def test_repeated_passages_equal_brute_force(docs, empty):
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    expected = removed_passages(TEXTS)
    for doc_id, row in found.items():
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected[doc_id]
        assert row["digest"] == "clash"
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_short_alphabets_and_overlaps_equal_brute_force(spark):
    texts = ["".join(rng.choice(["a", "b"], rng.integers(40, 400), p=[0.97, 0.03])) for _ in range(60)]
    found = by_id(repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for _, r in sorted(found.items())] == removed_passages(texts)


def test_a_common_line_between_many_texts_takes_seconds():
    letters = rng.integers(97, 123, (12_000, 20)).astype(np.uint8)
    line = bytes(rng.integers(97, 123, 79).astype(np.uint8))
    pieces = [bytes(row[:10]) + line + bytes(row[10:]) for row in letters]
    began = time.process_time()
    piece, start, end = repeated_passages._covered(pieces, np.arange(len(pieces)))
    assert time.process_time() - began < 5
    seen, expected = set(), {}
    for number, text in enumerate(pieces):
        grams = {text[place : place + 50]: place for place in range(len(text) - 49)}
        if places := [place for gram, place in grams.items() if gram in seen]:
            expected[number] = (min(places), max(places) + 50)
        seen |= set(grams)
    assert {number: (first, last) for number, first, last in zip(piece.tolist(), start.tolist(), end.tolist(), strict=True)} == expected


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(docs, WORDS).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == ids
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 2048))
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and 4 * r["length"] == len(r["ids"]) for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 2048
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_best_fit_is_tight_and_bounded():
    fit, lengths = packing.BestFit(2048, open_limit=64), rng.integers(1, 2049, 20_000).tolist()
    filled = {}
    for length in lengths:
        sequence, offset = fit.place(length)
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
        assert fit.open <= 64
    assert max(filled.values()) <= 2048
    assert sum(lengths) / 2048 / len(filled) > 0.93


def test_token_counts_for_every_limit(docs, empty):
    lengths = [r["tokens"] for r in token_counts.token_lengths(docs, WORDS).collect()]
    for row in token_counts.context_limits(token_counts.length_histogram(token_counts.token_lengths(docs, WORDS))).collect():
        limit = row["context_limit"]
        assert row["documents_fitting"] == sum(n <= limit for n in lengths)
        assert row["documents_longer"] == sum(n > limit for n in lengths)
        assert row["tokens_truncated"] == sum(min(n, limit) for n in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(token_counts.token_lengths(empty, WORDS))).count() == 0


def test_sentence_pieces_match_the_original_and_decode(docs, empty):
    from sentencepiece import SentencePieceProcessor

    original = SentencePieceProcessor(model_file=PIECES)
    encoded = sentence_pieces.encode_documents(docs, PIECES)
    for doc_id, row in by_id(encoded).items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == original.encode(TEXTS[doc_id] or "")
        assert row["restored"] and not row["corrected"]
    assert {i: r["text"] for i, r in by_id(sentence_pieces.decode_documents(encoded, PIECES)).items()} == {
        i: text or "" for i, text in enumerate(TEXTS)
    }
    assert sentence_pieces.encode_documents(empty, PIECES).count() == 0


def test_unigram_models_are_rebuilt_with_scores():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("▁ab", -1.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), ("ab", -5.0, 1)]
    model = {"pieces": pieces, "type": sentence_pieces.UNIGRAM, "charsmap": b"", "squeeze_spaces": False}
    assert sentence_pieces.rebuild_tokenizer(model).encode(" abab").ids == [2, 3, 4]


def test_languages_are_told_apart_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.predicted_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(docs, empty, spark):
    prototypes = language_id.learn_prototypes(docs)
    found = by_id(language_id.identify_languages(docs, prototypes))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {9, 10, 11, 14}
    assert all(0 <= r["score"] <= 1 and r["digest"] == "clash" for r in found.values())
    assert language_id.learn_prototypes(empty) == {}
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_shards_are_even_gapless_and_reproducible(docs, empty, spark):
    rows = sharding.shard_documents(docs, shards=6).collect()
    assert rows and sorted(rows) == sorted(sharding.shard_documents(docs.repartition(5), shards=6).collect())
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        data = (TEXTS[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 1000])
def test_permutation_reaches_every_row(spark, rows):
    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows).alias("place")).collect()
    assert sorted(r["place"] for r in places) == list(range(rows))


def test_row_numbers_span_ranges(spark):
    numbered = sharding.numbered_rows(spark.range(500).withColumn("id", F.col("id") * 7), ["id"], rows_per_range=40)
    assert all(r["id"] == 7 * r["row_number"] for r in numbered.collect())


def test_fingerprints_locate_edits(spark):
    text = "\n".join(prose(30).replace(" ", ", ", 9) for _ in range(6))
    lines = text.split("\n")
    edited = "\n".join([*lines[:2], prose(30), *lines[3:]])
    pairs = spark.createDataFrame([(text, edited), (text, text), (text, prose(300)), (None, ""), ("", text)], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    rows = pairs.select(a.alias("a"), b.alias("b")).select(
        (fingerprints.root_digest(F.col("a")) == fingerprints.root_digest(F.col("b"))).alias("same"),
        fingerprints.differing_sections(F.col("a"), F.col("b")).alias("where"),
        fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
    )
    first, equal, other, nothing, one_empty = rows.collect()
    assert not first["same"] and first["where"] == [2] and 0.7 < first["near"] < 1
    assert equal["same"] and equal["where"] == [] and equal["near"] == 1
    assert other["near"] < 0.1 and nothing["same"] and nothing["near"] == 1 and one_empty["near"] == 0


def test_fingerprints_keep_likeness_after_one_edit(spark):
    """Made-up texts without punctuation, without spaces, in one long run, and cut to three quarters."""
    plain = " ".join(rng.choice(VOCABULARY, 2000))
    han = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 2000)))
    short = " ".join(rng.choice(VOCABULARY, 60))[:328]
    pairs = [
        (plain, f"{plain[:5000]}edited{plain[5000:]}", 0.95),
        (han, f"{han[:1000]}x{han[1000:]}", 0.95),
        ("é" * 300 + plain, "é" * 290 + plain, 0.95),
        (short, short[:246], 0.7),
        ("one two three four", "one two three five", 0.7),
    ]
    frame = spark.createDataFrame(pairs, "a string, b string, least double")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = frame.select(a.alias("a"), b.alias("b"), "least").select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), "least")
    assert all(row["least"] <= row["near"] < 1 for row in found.collect())


def test_paragraphs_are_bounded_and_lose_nothing(docs):
    lines = docs.select(F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    for row in lines.select("line", fingerprints.paragraphs(F.col("line")).alias("parts")).collect():
        assert row["parts"] and "".join(row["parts"]) == row["line"]
        assert max(map(len, row["parts"])) <= 256


def test_license_places_and_labels(docs, empty):
    found = by_id(license_scan.scan_licenses(docs))
    mit = found[17]
    assert (mit["n_base"], mit["first_word"], mit["last_word"], mit["base_labels"], mit["labels"]) == (2, 0, 4, "mit", "mit")
    assert (found[18]["base_labels"], found[18]["labels"]) == ("apache", "apache,apache-2.0")
    assert (found[19]["base_labels"], found[19]["labels"]) == ("gpl", "gpl,lgpl-2.1")
    assert (found[9]["n_words"], found[0]["n_words"], found[0]["labels"], found[0]["first_word"]) == (0, 200, "", None)
    assert license_scan.scan_licenses(empty).count() == 0


def wordings(pattern):
    """Every text that a pattern of groups, character sets and optional parts can match."""
    if group := re.search(r"\(([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * bool(group[2])
    elif group := re.search(r"\[([^]]*)\]", pattern):
        choices = group[1]
    elif group := re.search(r"(.)\?", pattern):
        choices = [group[1], ""]
    else:
        yield pattern
        return
    for choice in choices:
        yield from wordings(pattern[: group.start()] + choice + pattern[group.end() :])


def test_every_license_rule_fires_on_its_own_wordings(spark):
    examples = []
    for label, _, priority, pattern in license_rules.signature_rules():
        texts = wordings(pattern.removeprefix("(?<= )").removesuffix("(?= )"))
        examples += [(label, priority, text) for text in (islice(texts, 1) if priority == 2 else texts)]
    docs = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(examples)], "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs.repartition(8)))
    missed = [
        example
        for i, example in enumerate(examples)
        if example[0] not in found[i]["labels"].split(",") or round(3 * found[i]["score"]) < example[1]
    ]
    assert not missed


def test_license_identifiers_need_no_name(spark):
    lines = ["GPL-3.0-or-later", "LGPL-2.1-only", "MPL-2.0", "0BSD", "OFL-1.1", "CC-BY-SA-4.0"]
    docs = spark.createDataFrame([(i, f"# SPDX-License-Identifier: {line}") for i, line in enumerate(lines)], "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs))
    assert [found[i]["labels"] for i in range(6)] == ["gpl-3.0", "lgpl-2.1", "mpl-2.0", "bsd-0-clause", "ofl-1.1", "cc-by-sa-4.0"]


def test_license_texts_and_notices(spark):
    """Lines made up from licence texts and notices, with the labels they must get."""
    lines = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": {"mit"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted": {"bsd"},
        "This code is licensed under GPLv3.": {"gpl-3.0"},
        "license: Apache-2.0": {"apache-2.0"},
        "Licensed under the MIT or the BSD license": {"mit", "bsd"},
        "GNU GPL version 2 license": {"gpl-2.0"},
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache-2.0"},
        "We asked for permission to park; the origin of the car is unknown.": set(),
    }
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs))
    assert [set(found[i]["labels"].split(",")) - {""} for i in range(len(lines))] == [*lines.values()]


def test_pipeline_stages_keep_the_columns(docs, spark):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    left = by_id(docs)
    assert {0, 1, 4, 5, 12} <= set(left) and not {2, 3, 9, 10, 11, 13, 14} & set(left)
    assert left[0]["text"] == TEXTS[0] and PASSAGE not in left[5]["text"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == len(left)


def test_pipeline_stages_take_columns_of_any_name(spark):
    names = ["_text", "_kept_id", "_kept_text", "cell", "_bytes", "n_removed", "kept", "score", "lang_pred", "digest", "row", "others", "missing"]
    # Made up for the test: a mark for unreadable characters that the document had before, and a passage cut inside characters.
    texts = [f"{PASSAGE} \uFFFD {prose(30)}", f"\uFFFD {'é' * 40}ê {PASSAGE}x \uFFFD {prose(20)}", f"{'é' * 40}ë {prose(40)}", None, "12"]
    langs = ["en", "en", None, None, "en"]
    rows = [(i, text, lang, *map(str, range(len(names)))) for i, (text, lang) in enumerate(zip(texts, langs, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, "").cache()
        assert docs.columns == columns
        assert {row[3:] for row in docs.collect()} == {rows[0][3:]}
    left = by_id(docs)
    assert set(left) == {0, 1, 2} and {row["lang"] for row in left.values()} == {"en"}
    assert left[0]["text"] == texts[0] and left[1]["text"].count("\uFFFD") == 2 and PASSAGE not in left[1]["text"]
    assert left[2]["text"] == texts[2][41:]  # the first byte of its ë is shared


def test_pipeline_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.isEmpty()


def test_workers_keep_no_helper_of_an_earlier_job_while_they_cut_passages():
    """Vocabularies of successive jobs would add up in an executor's memory."""
    from surgewatch.llm import encoding

    encoding.process_helper("words of an earlier job", dict)
    assert encoding.tidy_group(lambda text: (text, len(encoding._HELPERS)), "kept") == ("kept", 0)
