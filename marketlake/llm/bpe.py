"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

The tokenizer's JSON file gives the vocabulary, the merges and the pattern
that splits a text into words.  A word starts as its bytes.  Two lists run
side by side: the parts between the word's remaining boundaries, and the rank
of each pair of neighbours.  The lowest rank is searched, its boundary is
deleted, and only the two ranks beside it are looked up again.  For the short
words of ordinary text such scans of a small list beat a queue; a word of more
than ``LONG_WORD`` parts uses a heap, so that one endless word stays cheap.

Words repeat, so each worker keeps the ids of up to ``KNOWN_WORDS`` words.

Token ids travel as binary: little-endian unsigned 32-bit integers.

Defined results: null counts as empty and gives no ids; the strings of special
tokens give their own ids wherever they stand in a text.  What a letter is, and
how it is lowered, depends on the Unicode version.  A text with a character that
this Python does not know is therefore normalised and split into words by the
tokenizers library itself; the ids of its words are found here as always.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from tokenizers import Regex, Tokenizer, pre_tokenizers

from marketlake.llm.packing import byte_letters

LONG_WORD = 100
KNOWN_WORDS = 400_000
TEXTS_AT_ONCE = 500
_NO_PAIR = 1 << 40
#: Combining marks whose class differs between versions of Unicode.
REORDERED_MARKS = "\u1df6\U0001e4ec\U0001e4ed"


@lru_cache(maxsize=1)
def unknown_character() -> re.Pattern:
    """Matches a character that this Python's Unicode version does not define,
    or that versions of Unicode sort differently among combining marks."""
    known = [unicodedata.category(chr(code)) != "Cn" for code in range(sys.maxunicode + 1)] + [True]
    ends = [code for code in range(1, len(known)) if known[code] != known[code - 1]]
    gaps = "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(ends[::2], ends[1::2]))
    return re.compile(f"[{REORDERED_MARKS}{gaps}]")


class Encoder(dict):
    """Maps a word to its ids, and remembers it."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        #: By pair of ids: rank of the merge, shifted, and the merged id.
        self.merges = {
            (vocabulary[a], vocabulary[b]): rank << 20 | vocabulary[a + b] for rank, (a, b) in enumerate(model["merges"])
        }
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.inner = [vocabulary[letters[byte]] for byte in range(256)]
        self.last = [vocabulary[letters[byte] + self.end] for byte in range(256)]
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.library_words = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True).pre_tokenize_str
        self.library_normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Characters seen so far that this Python knows.
        self.known: set[str] = set()

    def __missing__(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[byte] for byte in raw[:-1]]
        parts.append(self.last[raw[-1]])
        merged = self._merge_short(parts) if len(parts) <= LONG_WORD else self._merge_long(parts)
        ids = np.array(merged, "<u4").tobytes()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank = self.merges.get
        ranks = [rank(pair, _NO_PAIR) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _NO_PAIR:
                break
            at = ranks.index(lowest)
            parts[at] = lowest & 0xFFFFF
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NO_PAIR)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NO_PAIR)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order; a part that is gone is -1."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                merge = self.merges.get((parts[left], parts[after[left]]))
                if merge is not None:
                    heapq.heappush(queue, (merge, left, parts[left], parts[after[left]]))

        for left in range(size):
            offer(left)
        while queue:
            merge, left, first, second = heapq.heappop(queue)
            right = after[left]
            if parts[left] != first or right >= size or parts[right] != second:
                continue
            parts[left], parts[right] = merge & 0xFFFFF, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part >= 0]

    def _knows(self, text: str) -> bool:
        new = set(text) - self.known
        if new and unknown_character().search("".join(new)):
            return False
        self.known |= new
        return True

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if not self._knows(text):
                return b"".join(self[word] for word, _ in self.library_words(self.library_normalize(text)))
            # Letters are lowered one by one: a final sigma stays a plain one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.__getitem__, self.words(text.lower())))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        if not text:
            return b""
        if not self.specials or not self.specials.search(text):
            return self._plain(text)
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._plain(part)
            for part in self.specials.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, separated by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode(text: Column, definition: str) -> Column:
    """Token ids of a text column, as binary.  ``definition`` is the text of the
    tokenizer's JSON file.

    The column is declared non-deterministic, which keeps Spark from encoding a
    text again for every later use of its ids."""

    @pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(load_encoder(definition).encode)

    return ids.asNondeterministic()(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of a column of token ids."""

    @pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(load_encoder(definition).decode)

    return text(ids)


def round_trip(text: Column, definition: str) -> Column:
    """A struct with the ids of a text column and what they decode to.  One
    worker does both, so the ids are not sent to a second one, and it hands on
    ``TEXTS_AT_ONCE`` results at a time to keep few of them in memory."""

    @pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(definition)
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                ids = [encoder.encode(text) for text in texts.iloc[start : start + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(part) for part in ids]})

    return both(text)
