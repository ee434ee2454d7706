"""Stated query sets, such as benchmark items, in blocks that every task can hold."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

BLOCK_BYTES = 4 << 20


def item_blocks(items: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str]]]:
    """``(item_id as text, text)`` of the distinct items, in blocks of about ``limit`` bytes of text.

    The driver holds one partition and one block at a time. Items without text are left out.
    """
    held, size = [], 0
    wanted = items.where("text is not null").select(items["item_id"].cast("string"), items["text"].cast("string")).distinct()
    for item_id, text in wanted.toLocalIterator():
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    if held:
        yield held
