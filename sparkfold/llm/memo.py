"""A bounded memo for values computed per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

MEMO_ENTRIES = 400_000
LONGEST_KEPT = 64


class WordMemo(dict):
    """``memo[word]`` is ``make(word)``, computed once while the word is kept.

    The memo is emptied when it holds ``entries`` words, and words longer than
    ``LONGEST_KEPT`` characters are never kept, so its memory is bounded
    whatever the texts hold.
    """

    def __init__(self, make: Callable[[str], Any], entries: int = MEMO_ENTRIES):
        super().__init__()
        self._make = make
        self._entries = entries

    def __missing__(self, word: str) -> Any:
        value = self._make(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._entries:
                self.clear()
            self[word] = value
        return value
