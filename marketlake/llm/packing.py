"""Packing tokenised documents into sequences of fixed length.

A document is its byte-level BPE ids followed by an end id.  Only a document
longer than a sequence is cut, into full pieces after a first one that takes
the remainder, so at most one piece of a document needs company.

Packing is hierarchical.  Every task tokenises its documents and packs the
pieces best-fit, largest first.  Nearly full sequences are done.  The others
become items themselves: they are dealt into groups of bounded size, packed
best-fit again as wholes, and so on until a round saves next to nothing.
Texts never move; only one short row per piece does, and only while its
sequence has room.

Defined results: a null text counts as empty and gives the end id alone; rows
that repeat an id, or have none, are packed each for itself; ids of any type come
back unchanged.  Texts may be of any length, endless white space included.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialise

SEQUENCE_LENGTH = 2048
END_ID = 0
#: A sequence filled to this share takes no further part.
NEARLY_FULL = 0.995
#: About how many pieces one task packs in the rounds after the first.
GROUP_PIECES = 200_000
#: Rounds go on while they save at least this share of the open sequences.
LEAST_SAVING = 0.001

#: Most token ids that a task holds at once, where they are returned: about so many
#: are packed together, and as many in a group of the rounds after.
HELD_IDS = 4_000_000
#: Pieces with their ids are handed on in batches of so many.
BATCH_PIECES = 1_000
TEXTS_AT_ONCE = 500

#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern above looks back over white space, which fails beyond a million characters.
LONG_BLANK = 500_000
#: What ``\s`` matches there.
BLANK = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANKS = re.compile(f"(?<![{BLANK}])[{BLANK}]{{{LONG_BLANK},}}")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoding:
    """The ids of a byte-level BPE whose ids rise in the order of its merges, as
    a tokenizer's JSON definition describes it."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): number
            for token, number in parts["model"]["vocab"].items()
            if token not in self.special
        }
        self._words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self._one_word = tiktoken.Encoding("one word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_BLANK or not LONG_BLANKS.search(text):
            return self._words.encode_to_numpy(text, allowed_special="all")
        special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile(r"(?!)")
        return np.concatenate([part for piece in special.split(text) for part in self._around_blanks(piece)])

    def _around_blanks(self, text: str) -> Iterator[np.ndarray]:
        """Long white space is a word by itself, but for its last character if
        something follows."""
        at = 0
        if text in self.special:
            yield np.array([self.special[text]])
            return
        for blanks in LONG_BLANKS.finditer(text):
            end = blanks.end() - (blanks.end() < len(text))
            yield self._words.encode_to_numpy(text[at : blanks.start()])
            yield self._one_word.encode_to_numpy(text[blanks.start() : end])
            at = end
        yield self._words.encode_to_numpy(text[at:])


@lru_cache(maxsize=2)
def load_encoding(definition: str) -> Encoding:
    return Encoding(definition)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every item, packed largest first into the fullest bin
    that has room.  Bins are kept by their free space, and the bits of an
    integer tell which amounts of free space exist."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    exists, count = 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = exists >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                exists ^= 1 << free
        else:
            free, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - free
        if free > size:
            by_free[free - size].append(chosen)
            exists |= 1 << (free - size)
    return bins, offsets


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``length`` ids."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def _pieces(batch: pa.RecordBatch, encoding: Encoding, capacity: int, with_ids: bool) -> pa.Table:
    """The pieces of a batch of documents, in the columns before ``offset``."""
    owner, rows, ids = [], [], []
    for number, text in enumerate(batch.column("text")):
        tokens = np.append(encoding.encode(text.as_py() or ""), END_ID).astype("<u4")
        for piece, (start, length) in enumerate(cut(len(tokens), capacity)):
            part = tokens[start : start + length].tobytes()
            owner.append(number)
            rows.append((piece, start, length, zlib.crc32(part)))
            ids.append(part)
    numbers = np.array(rows, np.int64).reshape(-1, 4)
    columns = {"doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())), "piece": numbers[:, 0].astype(np.int32)}
    columns |= {name: numbers[:, i] for i, name in enumerate(("start", "length", "ids_crc32"), 1)}
    return pa.table(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))


def _placed(pieces: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """``pieces`` packed into sequences numbered from ``first_id``."""
    lengths = pieces["length"].to_numpy()
    bins, offsets = best_fit(lengths, capacity)
    filled = np.bincount(bins, lengths).astype(np.int64)[bins]
    return pieces.append_column("offset", [offsets]).append_column("sequence_id", [first_id + bins]).append_column("filled", [filled])


def _tokenised_bins(docs: DataFrame, definition: str, capacity: int, with_ids: bool) -> DataFrame:
    """Every piece, packed with those of its task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition)
        next_id = TaskContext.get().partitionId() << 32
        held, ids = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                held.append(_pieces(batch.slice(at, TEXTS_AT_ONCE), encoding, capacity, with_ids))
                ids += pc.sum(held[-1]["length"]).as_py()
                if with_ids and ids > HELD_IDS:
                    yield from _placed(pa.concat_tables(held), capacity, next_id).to_batches(BATCH_PIECES)
                    next_id, held, ids = next_id + ids, [], 0
        if held:
            yield from _placed(pa.concat_tables(held), capacity, next_id).to_batches(BATCH_PIECES if with_ids else None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = ", ids binary" if with_ids else ""
    return docs.mapInArrow(
        pack,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{ids}, offset long, sequence_id long, filled long",
    )


def _merged(open_pieces: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    """The open sequences, packed as wholes within ``groups`` groups."""

    def merge(pieces: pa.Table) -> pa.Table:
        own, filled = pieces["sequence_id"].to_numpy(), pieces["filled"].to_numpy()
        names, first_rows, at = np.unique(own, return_index=True, return_inverse=True)
        sizes = filled[first_rows]
        bins, offsets = best_fit(sizes, capacity)
        first = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, bins, names)
        changed = {
            "offset": pieces["offset"].to_numpy() + offsets[at],
            "sequence_id": first[bins[at]],
            "filled": np.bincount(bins, sizes).astype(np.int64)[bins[at]],
        }
        return pa.table({name: changed.get(name, pieces[name]) for name in columns})

    columns = open_pieces.columns
    group = F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups))
    return open_pieces.groupBy(group.alias("group")).applyInArrow(merge, open_pieces.schema)


def pack_documents(
    docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES, with_ids: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit integers),
    sequence_id and offset (its place there).  ``definition`` is the text of
    the tokenizer's JSON file.

    With ``with_ids`` the column ``ids`` holds those integers as binary: a
    sequence is the ids of its pieces, joined in the order of their offsets."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if with_ids:
        group_pieces = min(group_pieces, max(2, 2 * HELD_IDS // capacity))
    packed = materialise(_tokenised_bins(texts, definition, capacity, with_ids))
    done, turn = [], 0
    while True:
        is_open = F.col("filled") < NEARLY_FULL * capacity
        done.append(packed.where(~is_open))
        rest = packed.where(is_open)
        pieces, before = rest.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if not pieces:
            break
        groups, turn = math.ceil(pieces / group_pieces), turn + 1
        packed = materialise(_merged(rest, groups, capacity, turn))
        after = packed.select("sequence_id").distinct().count()
        if groups == 1 or before - after < LEAST_SAVING * before:
            done.append(packed)
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("filled")
