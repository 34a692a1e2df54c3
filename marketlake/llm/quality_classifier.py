"""A quality score for documents: logistic regression on hashed word n-grams.

Words are runs of letters and digits, or runs of other signs, so that
punctuation habits are words of their own.  Single words and pairs of
neighbours are hashed into ``2 ** hash_bits`` weights, and a pair of equal
words has one weight whatever the word.  A text's score is the sigmoid of one
sparse dot product: the weights of its n-grams, divided by the square root of
their number, plus a bias.

The weights are trained with follow-the-regularised-leader updates, whose L1
term leaves most of them at zero.  Training reads a bounded sample of labelled
rows (``max_examples``, the rows with the smallest hashed ids), in the order of
that hash, so a rerun gives the same weights.  Scoring reads whole texts where
they lie and moves none of them.

Defined results: a null or empty text is scored by the bias alone; without
usable labels every score is 0.5; labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_EXAMPLES = 20_000
#: Characters of text that are encoded and hashed at once; hashing takes some
#: sixty bytes for each.
CHUNK_SIZE = 250_000
#: Texts whose n-grams a task holds before it hands them on.
HASHED_TEXTS = 500

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SAME = np.uint64(0x94D049BB133111EB)

#: 0: white space, 1: letters, digits and all beyond ASCII, 2: other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n-1) modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts (from, to) of about ``CHUNK_SIZE``; a longer text is a run
    of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > CHUNK_SIZE:
            yield start, i
            start, size = i, 0
        size += length + 1
    if start < len(texts):
        yield start, len(texts)


def hashed_ngrams(texts: list[bytes], hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram index) of every n-gram of ``texts``.

    All words are hashed at once: with running sums of byte times power, a
    word's hash is the difference of two sums, shifted to a common power."""
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[data]
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
    starts = edge[kind[edge] > 0]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stops = edge[np.searchsorted(edge, starts, "right")]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    words = (words ^ (words >> np.uint64(31))) * _MIX
    owner = np.searchsorted(ends_of_texts, starts, "right")
    pairs = np.where(words[:-1] == words[1:], _SAME, (words[:-1] ^ (words[1:] >> np.uint64(7))) * _MIX + words[1:])
    within = owner[:-1] == owner[1:]
    shift = np.uint64(64 - hash_bits)
    grams = np.concatenate([words, pairs[within] * _SAME]) >> shift
    return np.concatenate([owner, owner[:-1][within]]), grams.astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Weights by n-gram index, and the bias."""

    weights: np.ndarray
    bias: float
    hash_bits: int

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores = np.zeros(len(texts))
        for start, stop in _chunks(texts):
            owner, grams = hashed_ngrams([_encoded(t) for t in texts[start:stop]], self.hash_bits)
            total = np.bincount(owner, self.weights[grams], stop - start)
            number = np.bincount(owner, minlength=stop - start)
            scores[start:stop] = total / np.sqrt(np.maximum(number, 1))
        return 1 / (1 + np.exp(-np.clip(scores + self.bias, -35, 35)))


@dataclass(frozen=True)
class Training:
    """Settings of the follow-the-regularised-leader updates."""

    hash_bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 1.0
    passes: int = 3


def train(examples: Iterator[tuple[np.ndarray, int]] | list, settings: Training = Training()) -> Model:
    """Fit the weights to (n-gram indices, label) examples, one at a time."""
    size = 2**settings.hash_bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * settings.l1 - z[at]
        step = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z[at]) > settings.l1, shrunk / step, 0.0)

    prepared = []
    for grams, label in examples:
        at, times = np.unique(grams, return_counts=True)
        # All examples are held at once, so in the smallest types that fit.
        times = times.astype(np.min_scalar_type(times.max(initial=0)))
        prepared.append((np.append(at, size).astype(np.int32), times, np.sqrt(max(len(grams), 1)), label))
    for _ in range(settings.passes):
        for at, times, root, label in prepared:
            values = np.append(times.astype(np.int64) / root, 1.0)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
            g = (p - label) * values
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += g * g
    every = weights(slice(None))
    return Model(every[:size].astype(np.float32), float(every[size]), settings.hash_bits)


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES, settings: Training = Training(),
) -> Model:
    """Train on the texts of ``docs`` that ``labels`` marks 0 or 1.

    The sample's ids are broadcast (at most ``max_examples``), n-grams are
    hashed where the texts lie, and one task trains on the hashed sample."""
    order = F.xxhash64(F.col(id_column).cast("string"))
    sample = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"), order.alias("place"))
        .orderBy("place", "label")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    hash_bits = settings.hash_bits

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), HASHED_TEXTS):
                part = batch.iloc[first : first + HASHED_TEXTS]
                grams = [hashed_ngrams([_encoded(t)], hash_bits)[1].astype(np.int32).tobytes() for t in part["text"]]
                yield pd.DataFrame({"place": part["place"], "label": part["label"], "grams": pd.Series(grams, part.index)})

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = train(
            ((np.frombuffer(g, np.int32), y) for batch in batches for g, y in zip(batch["grams"], batch["label"])), settings
        )
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = (
        texts.join(F.broadcast(sample), "doc_id")
        .mapInPandas(hashed, "place long, label int, grams binary")
        .repartition(1)
        .sortWithinPartitions("place", "label")
        .mapInPandas(trained, "weights binary, bias double")
        .first()
    )
    if row is None:
        return Model(np.zeros(2**hash_bits, np.float32), 0.0, hash_bits)
    return Model(np.frombuffer(row["weights"], np.float32), row["bias"], hash_bits)


def quality_score(docs: DataFrame, model: Model, text_column: str = "text") -> Column:
    """The score of each whole text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return score(F.col(text_column))
