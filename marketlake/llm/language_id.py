"""Language identification with character language models.

Each language has an interpolated Kneser-Ney trigram model over letter
classes: every letter counts in lower case and maps to one of 127 classes,
and whatever lies between words is one boundary.  A text gets the language
whose model gives the lowest cross-entropy per character.

Trigram counts come from all training texts, added up per task and then by
Spark.  A trigram fits 21 bits, so a language has at most 2 ** 21 counts
however large the corpus.  The models are stored as arrays sorted by the
trigram's code, with one log-probability per language beside each, and are
searched in bulk.

Rejection is calibrated on the training counts: they give the mean and spread
of each model's cross-entropy on its own language, and a text whose
cross-entropy is far above that for its length is marked as rejected.

Defined results: a null text or one without a letter is ``und`` with score 0;
equal cross-entropies go to the language first in the alphabet; without
training texts everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"
CLASS_BITS = 7
CLASSES = 2**CLASS_BITS
CHUNK_CHARS = 1_000_000
#: Allowed excess of a text's cross-entropy, in standard errors and in nats.
STANDARD_ERRORS = 6.0
SLACK = 0.7


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of every code point: 0 for all but letters, 1 to 26 for a to z,
    and 100 classes shared by the other letters."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    classes = np.where(letters, 27 + points % 100, 0).astype(np.uint8)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, trigram code) of every trigram of ``texts``, in order.  A
    text starts after two boundaries and ends with one."""
    lower = ["\n\n" + t.lower() for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass") + b"\n\0\0\0" * 2, np.uint32)
    starts = np.cumsum([0] + [len(t) for t in lower])
    classes = letter_classes()[codes]
    keep = classes != 0
    keep[1:] |= classes[:-1] != 0
    keep[starts] = keep[starts + 1] = True
    at = np.flatnonzero(keep)
    c = classes[at].astype(np.int32)
    grams = c[:-2] << 2 * CLASS_BITS | c[1:-1] << CLASS_BITS | c[2:]
    real = (c[1:-1] | c[2:]) > 0
    owner = np.searchsorted(starts, at[:-2], "right") - 1
    return owner[real], grams[real]


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text) + 2
    if start < len(texts):
        yield start, len(texts)


def count_trigrams(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """(language, gram, n) over all rows with a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                texts = list(texts)
                total = np.zeros(CLASSES**3, np.int64)
                for start, stop in _chunks(texts):
                    total += np.bincount(trigrams(texts[start:stop])[1], minlength=CLASSES**3)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"language": language, "gram": seen, "n": total[seen]})

    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"))
    counts = rows.where("text is not null and language is not null").mapInPandas(count, "language string, gram int, n long")
    return counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / (once + 2 * twice), 0.1, 0.9)) if once else 0.5


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the last axis given the others, and the share that each
    context leaves to ``lower``."""
    discount = _discount(counts)
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - discount, 0) / np.maximum(total, 1) + left * lower, left[..., 0]


def kneser_ney(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram and bigram probabilities and the trigram contexts' left shares,
    for one language's (CLASSES, CLASSES, CLASSES) counts.  Lower orders count
    the different letters seen before, not occurrences."""
    before_pair = (counts > 0).sum(0)
    before_one = (before_pair > 0).sum(0)
    one, _ = _interpolated(before_one, np.full(CLASSES, 1 / CLASSES))
    pair, _ = _interpolated(before_pair, one)
    triple, left = _interpolated(counts, pair)
    return triple, pair, left


@dataclass(frozen=True)
class Models:
    """Log-probabilities of all languages.  ``grams`` is sorted; the rows of
    ``triples`` belong to it.  A trigram that no language has seen is scored by
    its context's left share and its last two classes."""

    languages: list[str]
    grams: np.ndarray
    triples: np.ndarray
    pairs: np.ndarray
    left: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        out = self.triples[at]
        unseen = np.flatnonzero(self.grams[at] != grams)
        if len(unseen):
            missing = grams[unseen]
            out[unseen] = self.left[missing >> CLASS_BITS] + self.pairs[missing & (CLASSES**2 - 1)]
        return out

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """language, score, cross_entropy and rejected of each text."""
        texts = [t or "" for t in texts]
        entropy, number = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for start, stop in _chunks(texts):
            owner, grams = trigrams(texts[start:stop])
            number[start:stop] = np.bincount(owner, minlength=stop - start)
            logs = self.log_probabilities(grams)
            for i in range(len(self.languages)):
                entropy[start:stop, i] = -np.bincount(owner, logs[:, i], stop - start)
        best, some = entropy.argmin(1), np.maximum(number, 1)
        lowest = entropy.min(1)
        each = lowest / some
        limit = self.usual[best] + STANDARD_ERRORS * self.spread[best] / np.sqrt(some) + SLACK
        lettered = number > 0
        return pd.DataFrame(
            {
                "language": np.where(lettered, np.array(self.languages, object)[best], UNDETERMINED),
                "score": np.where(lettered, 1 / np.exp(lowest[:, None] - entropy).sum(1), 0.0),
                "cross_entropy": np.where(lettered, each, 0.0),
                "rejected": ~lettered | (each > limit),
            }
        )


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> Models | None:
    """Models of every language in ``docs``; None when there is none."""
    counts = count_trigrams(docs, text_column, language_column).toPandas()
    if counts.empty:
        return None
    grams = np.unique(counts["gram"].to_numpy()).astype(np.int32)
    languages, triples, pairs, left, usual, spread = [], [], [], [], [], []
    for language, own in counts.sort_values("language").groupby("language"):
        table = np.zeros(CLASSES**3)
        table[own["gram"]] = own["n"]
        triple, pair, share = kneser_ney(table.reshape(CLASSES, CLASSES, CLASSES))
        triple = np.log(triple.ravel())
        weight = own["n"].to_numpy() / own["n"].sum()
        surprise = -triple[own["gram"].to_numpy()]
        mean = float(weight @ surprise)
        languages.append(language)
        triples.append(triple[grams])
        pairs.append(np.log(pair.ravel()))
        left.append(np.log(share.ravel()))
        usual.append(mean)
        spread.append(float(np.sqrt(weight @ (surprise - mean) ** 2)))
    stack = lambda columns: np.stack(columns, axis=1).astype(np.float32)
    return Models(languages, grams, stack(triples), stack(pairs), stack(left), np.array(usual), np.array(spread))


def identified(docs: DataFrame, models: Models | None, text_column: str = "text") -> Column:
    """A struct with language, score, cross_entropy and rejected for each whole
    text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @pandas_udf("language string, score double, cross_entropy double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            nothing = {"language": UNDETERMINED, "score": 0.0, "cross_entropy": 0.0, "rejected": True}
            return pd.DataFrame([nothing] * len(texts))
        return shared.value.identify(list(texts))

    return identify(F.col(text_column))
