"""Small helpers for texts that may be missing, empty or very long."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: A word is a run of characters other than these six (space, tab, line breaks).
WORD = r"[^\x20\x09-\x0D]+"
_GAP = re.compile(r"[\x20\x09-\x0D]")


def slices(text: str, size: int = 1_000_000) -> Iterator[str]:
    """``text`` in order, in parts of about ``size`` characters, cut only at white space.

    Work that goes word by word then holds the words of one part at a time. A
    word longer than ``size`` stays whole.
    """
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if not gap:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:] if start else text
