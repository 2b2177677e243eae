"""Count the tokens of documents of any length with a tokenizer of the tokenizers library.

A document is encoded in chunks that overlap. Where two neighbouring chunks both
begin a word-level piece at the same character, the text from there on splits
alike in both, so the left chunk's tokens before that character and the right
chunk's from it on are those of the undivided text. When an overlap holds no
such character, it is widened, up to the whole of both chunks.

Where a tokenizer drops white space, no token reaches across it. The tokens of a
chunk are then the sum over its pieces between white space, and each task
encodes a piece that comes again only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.results import add_results
from paddock.llm.vocabulary import ENTRY_BYTES, tokenizer_text

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: A boundary this close to a chunk's end may depend on what follows; longer than any special token or contraction.
MARGIN_CHARS = 32
BATCH_PIECES = 4096
#: Bytes of the pieces whose number of tokens a worker remembers.
PIECE_BYTES = 150_000_000
PIECE = re.compile(r"\S+")


class TokenCounter:
    """Counts tokens with one tokenizer, without begin, end or padding tokens."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("a b\n c")
        spaced = any(any(c.isspace() for c in t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.apart = bool(split) and "".join(p for p, _ in split) == "abc" and not spaced
        self.known: dict[str, int] = {}
        self.used = 0

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(text) > self.chunk:
            return self._spliced(text)
        if self.apart and not _has_separators(text):
            return sum(self._pieces(text.split()))
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _pieces(self, pieces: list[str]) -> map:
        """Tokens of each piece of text without white space."""
        known = self.known
        new = list({p for p in pieces if p not in known})
        if self.used > PIECE_BYTES:
            known.clear()
            self.used, new = 0, list(set(pieces))
        self.used += sum(ENTRY_BYTES + 4 * len(p) for p in new)
        for i in range(0, len(new), BATCH_PIECES):
            part = new[i:i + BATCH_PIECES]
            ends = np.cumsum([len(p) + 1 for p in part])
            offsets = self.tokenizer.encode(" ".join(part), add_special_tokens=False).offsets
            owners = np.searchsorted(ends, [at for at, _ in offsets], "right")
            known.update(zip(part, np.bincount(owners, minlength=len(part)).tolist(), strict=True))
        return map(known.__getitem__, pieces)

    def _encoded(self, text: str, begin: int, end: int) -> tuple[int, dict[int, int]]:
        """Tokens of a chunk, and the number of them before each character that begins a word-level piece."""
        chunk = text[begin:end]
        if self.apart and not _has_separators(chunk):
            found = [(m.start() + begin, m.group()) for m in PIECE.finditer(chunk)]
            before = [0, *accumulate(self._pieces([p for _, p in found]))]
            return before[-1], dict(zip((at for at, _ in found), before, strict=False))
        made = self.tokenizer.encode(chunk, add_special_tokens=False)
        starts: dict[int, int] = {}
        last = None
        for i, (word, (at, _)) in enumerate(zip(made.word_ids, made.offsets, strict=True)):
            if word is None or word != last:
                starts.setdefault(begin + at, i)
            last = word
        return len(made), starts

    def _spliced(self, text: str) -> int:
        """Tokens of a long text: those of each chunk between the boundaries that it shares with its neighbours."""
        begin, end, total, skipped = 0, self.chunk, 0, 0
        n, starts = self._encoded(text, begin, end)
        while end < len(text):
            overlap, shared = self.overlap, None
            while shared is None and overlap < end - begin:
                right_end = min(len(text), end - overlap + max(self.chunk, 2 * overlap))
                right_n, right = self._encoded(text, end - overlap, right_end)
                shared = max((c for c in right if end - overlap < c <= end - MARGIN_CHARS and starts.get(c, -1) >= skipped), default=None)
                overlap *= 2
            if shared is None:
                end = min(len(text), end + (end - begin))
                n, starts = self._encoded(text, begin, end)
                continue
            total += starts[shared] - skipped
            begin, end, n, starts, skipped = end - overlap // 2, right_end, right_n, right, right[shared]
        return total + n - skipped


def _has_separators(text: str) -> bool:
    """Whether one of the four ASCII separators is there that ``str.split`` takes for white space and tokenizers don't."""
    return any(c in text for c in "\x1c\x1d\x1e\x1f")


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for each worker process, with what it remembers from task to task."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, *, text_column: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pa.array((counter.count(t.as_py()) if t.is_valid else 0 for t in texts), pa.int64())

    return add_results(documents, F.struct(F.arrow_udf(count, "bigint")(text_column).alias("n_tokens")), ["n_tokens"])
