"""Words for matching texts: runs of digits, ASCII letters (lower-cased) and any character beyond ASCII."""

from __future__ import annotations

_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_PLAIN = bytes(byte if byte in _WORD else 0x20 for byte in bytes(range(256)).lower())


def plain_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8; all other characters only part them."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()
