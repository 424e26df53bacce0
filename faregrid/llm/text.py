"""Small text helpers that tasks of several operators share."""

from __future__ import annotations

from collections.abc import Iterator

#: Characters that separate words: the space and the control characters from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in lists that each cover about ``size`` bytes, so that one very
    long text never becomes one huge list.  Words are cut at ASCII white space only."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in BLANKS:
            end += 1
        if words := data[start:end].split():
            yield words
        start = end
