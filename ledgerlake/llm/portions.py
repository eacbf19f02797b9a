"""Working through a batch of texts a bounded number of characters at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

CHARS_AT_A_TIME = 4_000_000


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of a bounded number of characters or a single longer text."""
    portion, chars = [], 0
    for text in texts:
        if portion and chars + len(text) > CHARS_AT_A_TIME:
            yield portion
            portion, chars = [], 0
        portion.append(text)
        chars += len(text)
    if portion:
        yield portion
