"""Byte-pair encoding and decoding of whole texts.

Texts are normalised and cut into words as the tokenizer file says. A word is a
doubly linked list of symbols; a priority queue holds the neighbouring pairs that
have a merge rank. The pair of the lowest rank is merged first, the leftmost of
equals; entries whose symbols have changed since are skipped. Decoding looks up
each id in the vocabulary.

No word reaches across white space. A worker remembers the ids of words, and of
the pieces of text between white space, so that most of a text is looked up.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results
from paddock.llm.vocabulary import Remembered, tokenizer_text

#: Bytes of what a worker remembers: ids of pieces of text, and of words inside them.
PIECE_BYTES, WORD_BYTES = 80_000_000, 40_000_000
#: Unicode's white space; Python's own includes four control characters that are none.
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from code 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for a tokenizer file with word ends, lower-cased text and dropped white space."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        split, to_bytes = parts["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in parts["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or to_bytes["type"] != "ByteLevel":
            raise ValueError("this encoder reads lower-casing tokenizer files that drop white space")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.word_end = model["end_of_word_suffix"]
        self.token = {i: t for t, i in (ids | self.special).items()}
        self.inner = [ids[c] for c in printable_bytes()]
        self.last = [ids[c + self.word_end] for c in printable_bytes()]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self.pieces = Remembered(self.encode_piece, PIECE_BYTES)
        self.words = Remembered(lambda w: array("I", self.encode_word(w.encode())).tobytes(), WORD_BYTES)

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, merged pair by pair."""
        symbols: list[int] = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*found, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, made, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                if found := merges.get((made, symbols[after[i]])):
                    heapq.heappush(queue, (*found, i, made, symbols[after[i]]))
            if before[i] >= 0 and (found := merges.get((symbols[before[i]], made))):
                heapq.heappush(queue, (*found, before[i], symbols[before[i]], made))
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of text without white space; special tokens inside it keep their own ids."""
        ids = self.words.__getitem__
        if not any(s in piece for s in self.special):
            return b"".join(map(ids, self.word_pattern.findall(_lower(piece))))
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special
            else b"".join(map(ids, self.word_pattern.findall(_lower(part))))
            for part in self.special_pattern.split(piece))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, each as an unsigned 32-bit little-endian integer."""
        pieces = WHITE_SPACE.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings for packed ids, with a space between them."""
        return " ".join(map(self.token.__getitem__, array("I", ids)))


def _lower(text: str) -> str:
    """Composed and lower-cased, each character on its own: a capital sigma gives the same letter everywhere."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=1)
def _pairs(definition: str) -> BytePairs:
    """One encoder for each worker process, with what it remembers from task to task."""
    return BytePairs(definition)


def encode_texts(documents: DataFrame, *, text_column: str = "text", tokenizer_path: str | None = None, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the packed ids of each whole text: four bytes each, little-endian. A null text has none.

    With ``decoded``, the text that the ids decode to is added as well, in the same pass.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))
    names = ["token_ids", "decoded"] if decoded else ["token_ids"]

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _pairs(shared.value)
        for texts in batches:
            ids = [pairs.encode(t.as_py()) if t.is_valid else b"" for t in texts]
            columns = [pa.array(ids, pa.binary()), *([pa.array(map(pairs.decode, ids), pa.string())] if decoded else [])]
            yield pa.StructArray.from_arrays(columns, names)

    kinds = "token_ids binary, decoded string" if decoded else "token_ids binary"
    return add_results(documents, F.arrow_udf(encode, kinds)(text_column), names)


def decode_ids(rows: DataFrame, *, ids_column: str = "token_ids", tokenizer_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of packed token ids. Null ids give an empty text; an id outside the vocabulary is an error."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _pairs(shared.value)
        for ids in batches:
            yield pa.array((pairs.decode(i.as_py()) if i.is_valid else "" for i in ids), pa.string())

    return add_results(rows, F.struct(F.arrow_udf(decode, "string")(ids_column).alias("decoded")), ["decoded"])
