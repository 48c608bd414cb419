"""Word shingling of UTF-8 encoded text, for use on executors."""

from collections.abc import Iterator
from itertools import islice


def shingles(text: bytes, size: int) -> Iterator[bytes]:
    """Return all space-joined shingles of ``size`` words, lowercasing ASCII letters only.

    A text with fewer than ``size`` words yields one shingle, and a blank text yields none.
    """
    words = text.lower().split()
    shifted = (islice(words, offset, None) for offset in range(min(size, len(words))))
    return map(b" ".join, zip(*shifted, strict=False))
