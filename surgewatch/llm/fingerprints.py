"""Document fingerprints: Merkle trees over paragraphs and sections.

A section is a stretch between line feeds. It is read as words: ASCII letters up to and with the next other
character, so scripts without spaces are read by character. Each of a section's first eight words is a paragraph,
which gives short texts enough of them. After these, a paragraph ends with a word whose hash meets a fixed
condition, or at 256 characters. An edit thus changes the paragraphs around it only, whatever the text's length,
script or punctuation; one in a single stretch of more than 256 letters also changes those that follow in it.
Paragraph digests are hashed into the section's, and section digests into the root. A fingerprint is written as
``root:section marks/section marks/...``, where the marks are eight hexadecimal digits per paragraph.

Equal texts have equal fingerprints, and equal roots mean equal texts. Sections that differ show where two
texts do, without the texts. Defined cases: null counts as the empty text, which has one empty
section; likeness is then 1 with another empty text and else 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "(?s)(?<=[^A-Za-z])(?=.)"
SINGLE_WORDS = 8
WORDS_PER_PARAGRAPH = 12  # on average
LONGEST_PARAGRAPH = 256
MARK_DIGITS = 8
SECTION_DIGITS = 16


def paragraphs(line: Column) -> Column:
    """The paragraphs of a section, which together are the section; an empty one has one empty paragraph."""

    def closed(word: Column, place: Column) -> Column:
        last = (place < SINGLE_WORDS) | (F.pmod(F.xxhash64(word), F.lit(WORDS_PER_PARAGRAPH)) == 0)
        return F.when(last, F.concat(word, F.lit("\n"))).otherwise(word)  # a section has no line feed of its own

    marked = F.array_join(F.transform(F.split(line, WORD_END), closed), "")
    return F.regexp_extract_all(F.when(line == "", "").otherwise(marked), F.lit(f"[^\n]{{1,{LONGEST_PARAGRAPH}}}|^$"), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    text = F.coalesce(text, F.lit(""))

    def section(line: Column) -> Column:
        digests = F.transform(paragraphs(line), lambda paragraph: F.sha2(paragraph, 256))
        return F.transform(
            F.array(digests),
            lambda found: F.struct(
                F.sha2(F.concat_ws("", found), 256).alias("digest"),
                F.concat_ws("", F.transform(found, lambda digest: F.left(digest, F.lit(MARK_DIGITS)))).alias("marks"),
            ),
        )[0]

    def written(sections: Column) -> Column:
        root = F.sha2(F.concat_ws("", sections["digest"]), 256)
        parts = F.transform(sections, lambda part: F.concat_ws(" ", F.left(part["digest"], F.lit(SECTION_DIGITS)), part["marks"]))
        return F.concat(root, F.lit(":"), F.concat_ws("/", parts))

    return F.transform(F.array(F.transform(F.split(text, "\n"), section)), written)[0]


def root_digest(print_: Column) -> Column:
    """The root: equal for equal texts only."""
    return F.substring_index(print_, ":", 1)


def _sections(print_: Column) -> Column:
    return F.split(F.substring_index(print_, ":", -1), "/")


def differing_sections(print_: Column, other: Column) -> Column:
    """The numbers, from 0, of the sections of ``print_`` that ``other`` does not have."""
    theirs = _sections(other)
    numbered = F.transform(_sections(print_), lambda part, number: F.when(~F.array_contains(theirs, part), number))
    return F.filter(numbered, lambda number: number.isNotNull())


def likeness(print_: Column, other: Column) -> Column:
    """The share of distinct paragraphs that two fingerprints have in common, 0 to 1 (twice shared by total)."""

    def marks(value: Column) -> Column:
        joined = F.regexp_replace(F.substring_index(value, ":", -1), "(^|/)[0-9a-f]+ ", "")
        return F.array_distinct(F.regexp_extract_all(joined, F.lit(f"[0-9a-f]{{{MARK_DIGITS}}}"), F.lit(0)))

    def share(both: Column) -> Column:
        return 2 * F.size(F.array_intersect(both[0], both[1])) / (F.size(both[0]) + F.size(both[1]))

    return F.transform(F.array(F.array(marks(print_), marks(other))), share)[0]
