"""Score texts for toxic language, written plainly or disguised.

A disguised word is taken as a plain one sent through a noisy channel that
swaps letters for look-alikes, repeats them or puts spaces between. Each doubtful
word becomes a lattice of the letters that its characters may stand for; the
Viterbi path under a character language model is the restored word. The model
counts letter triples over every text of the corpus.

Restored words are scored by a lexicon of words and word beginnings that
labelled toxic texts have and labelled clean ones lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.results import add_results
from paddock.llm.staging import staged
from paddock.llm.vocabulary import Remembered
from paddock.llm.words import blocks

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Log probability that the channel swaps a letter, repeats one, or sets a separator inside a word.
SWAPPED, REPEATED, PARTED = math.log(0.05), math.log(0.2), math.log(0.3)
SEPARATORS = " .-_*'·"
#: Symbols of the language model: 0 ends a word, 1 to 26 are a to z, 27 is any other letter.
SYMBOLS = 28
#: Labelled texts that the lexicon is learned from at most.
LABELLED_TEXTS = 20_000
BEGINNINGS = (4, 5, 6)
#: Lengths of the words looked for among letters that stand apart.
INNER_LETTERS = range(4, 16)
#: Bytes of the pieces whose best sign a worker remembers.
PIECE_BYTES = 150_000_000

LETTERS = np.zeros(256, np.int32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[0xC0:] = 27
EDGES = re.compile(r"^[^\w@$(|+]+|(?:[^\w$@]|[$]{2,})+$|_+$")
JOINTS = re.compile(r"[._*'·-]+")
THRICE = re.compile(r"(.)\1\1")
SPACED_OUT = re.compile(r"(?<!\S)[^\s._*-](?:[ ._*-]{1,3}[^\s._*-](?![^\W_])){3,}")
#: Digits and marks that stand for no letter, perhaps after a currency sign, a plus or a bracket.
NUMBER = re.compile(r"[$€+(]*[\d,.:;/)%#*'·-]*")


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS ** 3, np.int64)
    for batch in batches:
        for data, _ in blocks(batch.column(0)):
            s = LETTERS[data[(data & 0xC0) != 0x80]]
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])


def learn_letters(documents: DataFrame, *, text_column: str = "text") -> np.ndarray:
    """Log probability of each symbol after two others, from all texts: an array of three dimensions."""
    counted = documents.select(text_column).mapInArrow(_count_triples, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.full(SYMBOLS ** 3, 0.1)
    for row in counted.collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    latin = np.arange(1, 27)
    counts[latin, latin, latin] = 0.1  # A letter three times in a row is a disguise, not part of a word.
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Reads disguised words as the likeliest plain ones."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters.tolist()

    def _symbol(self, c: str) -> int:
        return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0

    def restore(self, text: str) -> str:
        """The likeliest plain text of a lower-cased word, or of letters set apart."""
        # A path's letters are a chain of pairs, each with the one before it, so that the work grows with the length only.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for i, c in enumerate(text):
            choices = [(c, 0.0)] if c.isalpha() else [(x, SWAPPED) for x in LOOKALIKES.get(c, "")]
            if i and c == text[i - 1] and c.isalpha():
                choices.append(("", REPEATED))
            if c in SEPARATORS:
                choices += [("", PARTED), (" ", 0.0)]
            if not choices:
                choices = [(" ", 0.0)]
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, out) in paths.items():
                for x, cost in choices:
                    if x == "" or (x == " " and b == 0):
                        state, value = (a, b), (score + cost, out)
                    else:
                        s = self._symbol(x)
                        state, value = (b, s), (score + cost + self.letters[a][b][s], (out, x))
                    if state not in new or value[0] > new[state][0]:
                        new[state] = value
            paths = new
        _, chain = max(((score + (self.letters[a][b][0] if b else 0.0), out) for (a, b), (score, out) in paths.items()), key=lambda p: p[0])
        restored = []
        while chain:
            chain, x = chain
            restored.append(x)
        return "".join(reversed(restored)).strip()

    def words(self, piece: str) -> list[str]:
        """Plain words of one piece between white space; a number has none, nor has a piece with fewer than two possible letters."""
        piece = piece.lower()
        if not piece.isalpha():
            piece = EDGES.sub("", piece)
        if piece.isalpha() and not THRICE.search(piece):
            return [piece]
        if not _doubtful(piece):
            return []
        # A separator may stand inside a word or between two, so the parts are also read one by one.
        parts = JOINTS.split(piece)
        doubtful = [piece, *(p for p in parts if len(parts) > 1 and _doubtful(p))]
        return [*re.findall(r"[^\W\d_]+", piece), *(w for p in doubtful for w in self.restore(p).split())]

    def spaced_texts(self, text: str) -> list[str]:
        """The plain text of each run of letters that stand apart."""
        return [self.restore(m.group().lower()) for m in SPACED_OUT.finditer(text)]


def _doubtful(piece: str) -> bool:
    """Whether a piece may be disguised: it has two possible letters, but is neither a plain word nor a number."""
    return (not (piece.isalpha() and not THRICE.search(piece)) and not NUMBER.fullmatch(piece)
            and sum(c.isalpha() or c in LOOKALIKES for c in piece) >= 2)


def inner_words(text: str) -> Iterator[str]:
    """Runs of letters that may be words of a text whose gaps between words are uncertain; shorter ones arise by chance."""
    letters = text.replace(" ", "")
    return (letters[i:i + n] for i in range(len(letters)) for n in INNER_LETTERS if i + n <= len(letters))


def signs(word: str) -> list[str]:
    """A word and its beginnings, each marked as what it is."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _text_signs(own: Restorer, text: str | None) -> set[str]:
    text = text or ""
    words = {w for p in set(text.split()) for w in own.words(p)} | {w for t in own.spaced_texts(text) for w in t.split()}
    return {s for w in words for s in signs(w)}


def learn_lexicon(documents: DataFrame, labels: DataFrame, letters: np.ndarray, *, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "toxic", most: int = LABELLED_TEXTS) -> dict[str, float]:
    """Signs of toxic texts with the share of the labelled texts having them that are toxic.

    Learns from all labelled texts, or from ``most`` of them, chosen by the hash
    of their ids. Signs that clean texts rarely have are taken one by one, each
    time the one found in most toxic texts that no earlier sign explains. So the
    other words of a toxic text that has many copies don't count as signs.
    The empty sign holds the share of toxic texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(letters)
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(id_column, F.col(label_column).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64(id_column), id_column).limit(most))
    texts = staged(documents.select(id_column, text_column).join(F.broadcast(chosen), id_column).select(text_column, "_toxic"), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = Restorer(shared.value), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(_text_signs(own, text))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["sign", "n"])

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(text_column).mapInArrow(count, "sign string, n bigint").groupBy("sign").agg(F.sum("n").alias(name))

    toxic, clean = texts.where("_toxic = 1"), texts.where("_toxic <> 1")
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic:
        return {}
    frequent = staged(counted(toxic, "toxic").where("toxic >= 3"), "toxic_signs")
    rates = {r["sign"]: r["toxic"] / (r["toxic"] + r["clean"]) * (1 - 0.5 / r["toxic"])
             for r in frequent.join(counted(clean, "clean"), "sign", "left").fillna(0, ["clean"]).where("toxic > 4 * clean").collect()}
    known = documents.sparkSession.sparkContext.broadcast(set(rates))

    def list_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer(shared.value)
        for batch in batches:
            rows = [sorted(_text_signs(own, text) & known.value) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["signs"])

    having: dict[str, set[int]] = {}
    for i, row in enumerate(toxic.select(text_column).mapInArrow(list_signs, "signs array<string>").toLocalIterator()):
        for sign in row["signs"]:
            having.setdefault(sign, set()).add(i)
    return explaining(having, rates) | {"": n_toxic / (n_toxic + n_clean)}


def explaining(having: dict[str, set[int]], rates: dict[str, float], least: int = 3) -> dict[str, float]:
    """The fewest signs that explain the texts having them, each at least ``least`` texts that the ones before it don't."""
    left = {s: set(texts) for s, texts in having.items()}
    out: dict[str, float] = {}
    while left:
        best = max(left, key=lambda s: (len(left[s]) * rates[s], len(s), s))
        texts = left.pop(best)
        if len(texts) < least:
            break
        out[best] = rates[best]
        left = {s: rest for s, own in left.items() if len(rest := own - texts) >= least}
    return out


class Scorer:
    """Scores texts by their signs; remembers the best sign of each piece of text."""

    def __init__(self, letters: np.ndarray, lexicon: dict[str, float]):
        self.restorer, self.lexicon = Restorer(letters), lexicon
        self.base = 0.2 * lexicon.get("", 0.0)
        self.known = Remembered(lambda piece: self._best(self.restorer.words(piece)), PIECE_BYTES)

    def _best(self, words: Iterable[str]) -> str:
        return max((s for w in words for s in signs(w) if s in self.lexicon), key=self.lexicon.__getitem__, default="")

    def score(self, text: str) -> float:
        """Chance that a text is toxic, taking its signs as independent."""
        found = set(map(self.known.__getitem__, set(text.split())))
        found.update(self._best([*t.split(), *inner_words(t)]) for t in self.restorer.spaced_texts(text))
        clean = 1 - self.base
        for sign in found - {""}:
            clean *= 1 - self.lexicon[sign]
        return 1 - clean


def score_texts(documents: DataFrame, letters: np.ndarray, lexicon: dict[str, float], *, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, for every whole text. Null and empty texts get the score of texts without signs."""
    shared = documents.sparkSession.sparkContext.broadcast((letters, lexicon))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value)
        for texts in batches:
            yield pa.array((scorer.score(t.as_py() or "") for t in texts), pa.float64())

    return add_results(documents, F.struct(F.arrow_udf(score, "double")(text_column).alias("toxicity")), ["toxicity"])
