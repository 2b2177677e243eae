"""Tokenizer files, read once by the driver and sent to every task, and results that a task remembers."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

#: Longer pieces of text hardly come again and are not remembered.
REMEMBERED_CHARS = 48
#: What an entry takes besides its text: the headers of two objects and its place in the table.
ENTRY_BYTES = 200


class Remembered(dict):
    """Results by piece of text, worked out when first asked for, in at most about ``budget`` bytes.

    When half of that is full, it becomes the older half, from which only what is asked for again is kept.
    """

    def __init__(self, work_out: Callable[[str], object], budget: int):
        self.work_out, self.budget = work_out, budget
        self.older: dict[str, object] = {}
        self.used = 0

    def __missing__(self, piece: str) -> object:
        result = self.older.get(piece)
        if result is None:
            result = self.work_out(piece)
        if len(piece) <= REMEMBERED_CHARS:
            if self.used > self.budget / 2:
                self.older = dict(self)
                self.clear()
                self.used = 0
            self[piece] = result
            self.used += ENTRY_BYTES + 4 * len(piece)
        return result


def tokenizer_text(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file at ``path``, or the one called ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
