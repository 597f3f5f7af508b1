"""Packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Pieces that fill a sequence
have it to themselves; the others are dealt at random into groups large enough
to pack well, and each group is packed on its own.

A group is first packed best fit, longest pieces first. A local search then
works on the sequences that aren't full: it moves a piece to a fuller sequence,
or exchanges one or two pieces for a longer one, whenever that raises the sum
of the squared fills. Gaps so gather in few sequences until these are empty.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents, text_slices

END_OF_TEXT = 2
PIECES_PER_GROUP = 20_000
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level tokenizer, given by its JSON definition.

    tiktoken gives the same ids several times faster, but its patterns can't
    take white space of about a million characters; such texts go through the
    tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]  # written as the characters from U+0100 on
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> ByteTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return ByteTokenizer(tokenizer_json)


def pieces(docs: DataFrame, tokenizer_json: str, length: int) -> DataFrame:
    """The pieces of all documents with their ids: key (unlike any other
    piece's), doc_id, piece, start, length, ids_crc32 and ids (as little-endian
    32-bit numbers). Only a document's first piece can be short of length."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, key = shared_tokenizer(shipped.value), TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            ids = [np.append(tokenizer.ids(text or ""), END_OF_TEXT) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) for x in ids])
            counts = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), counts)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            end = sizes[doc] - (counts[doc] - 1 - nth) * length
            start = np.maximum(end - length, 0)
            raw = np.concatenate(ids).astype("<u4").tobytes()
            at = np.concatenate([[0], 4 * np.cumsum(end - start)])
            view = memoryview(raw)
            checks = [zlib.crc32(view[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(key + np.arange(len(doc))), batch.column("doc_id").take(pa.array(doc)), pa.array(nth, pa.int32()),
                pa.array(start), pa.array(end - start), pa.array(checks, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw)]),
            ], names=["key", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            key += len(doc)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "key long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(sizes: Counter, room: int) -> list[list[int]]:
    """Sizes in bins, the largest first, each where it leaves least room."""
    bins: list[list[int]] = []
    by_gap, gaps = defaultdict(list), 0  # bit g of gaps is set if a bin has g left
    for size in sorted(sizes.elements(), reverse=True):
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = room, len(bins)
            bins.append([])
        bins[b].append(size)
        by_gap[gap - size].append(b)
        gaps |= 1 << (gap - size)
    return bins


class Underfull:
    """Bins with room left, and where each size stands in them."""

    def __init__(self, bins: list[list[int]], room: int):
        self.bins, self.room = bins, room
        self.fill = [sum(b) for b in bins]
        self.places: dict[int, Counter] = defaultdict(Counter)
        self.sizes = 0  # bit s is set if a bin holds a piece of size s
        for b, held in enumerate(bins):
            if self.fill[b] < room:
                for size in held:
                    self.note(b, size, 1)

    def note(self, b: int, size: int, change: int) -> None:
        places = self.places[size]
        places[b] += change
        if not places[b]:
            del places[b]
        self.sizes = self.sizes | 1 << size if places else self.sizes & ~(1 << size)

    def giver(self, b: int, given: int) -> tuple[int, int, int] | None:
        """The best piece for bin b in exchange for pieces of size given: how
        much it adds, its size and its bin. Another bin gives it only if it is
        then less full than b was to become."""
        most = given + self.room - self.fill[b]
        sizes = (self.sizes & ((2 << most) - 1)) >> (given + 1)
        while sizes:
            size = given + sizes.bit_length()
            gain = size - given
            for other in self.places[size]:
                if other != b and self.fill[other] < self.fill[b] + gain:
                    return gain, size, other
            sizes ^= 1 << (sizes.bit_length() - 1)
        return None

    def improve(self, b: int) -> int | None:
        """Make the change that fills bin b most; returns the other bin."""
        held = sorted(set(self.bins[b]))
        pairs = {x + y: (x, y) for x, y in combinations(sorted(self.bins[b]), 2)}
        best, out = None, ()
        for given in chain([()], ((x,) for x in held), pairs.values()):
            found = self.giver(b, sum(given))
            if found and (best is None or found[0] > best[0]):
                best, out = found, given
            if best and best[0] == self.room - self.fill[b]:
                break
        if best is None:
            return None
        gain, size, other = best
        for source, target, moved in ((other, b, (size,)), (b, other, out)):
            for x in moved:
                self.bins[source].remove(x)
                self.bins[target].append(x)
                self.note(source, x, -1)
                self.note(target, x, 1)
        self.fill[b] += gain
        self.fill[other] -= gain
        if self.fill[b] == self.room:
            for x in self.bins[b]:
                self.note(b, x, -1)
        return other


def packed(sizes: Counter, room: int) -> list[list[int]]:
    """Sizes in as few bins as the search finds."""
    search = Underfull(best_fit(sizes, room), room)
    waiting = deque(sorted((b for b, f in enumerate(search.fill) if f < room), key=lambda b: -search.fill[b]))
    queued = set(waiting)
    while waiting:
        b = waiting.popleft()
        queued.discard(b)
        while search.fill[b] and search.fill[b] < room and (other := search.improve(b)) is not None:
            if other not in queued:
                queued.add(other)
                waiting.append(other)
    return [b for b in search.bins if b]


def places(lengths: DataFrame, room: int, per_group: int) -> DataFrame:
    """key, sequence_id and offset of each piece; a sequence is named by the
    key of its first piece."""
    groups = max(1, lengths.count() // per_group)

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "key"])
        keys = {size: k.tolist() for size, k in group.groupby("length")["key"]}
        rows = []
        for held in packed(Counter(group["length"].tolist()), room):
            own = [keys[size].pop() for size in held]
            rows += zip(own, [own[0]] * len(own), np.cumsum([0, *held[:-1]]).tolist(), strict=True)
        return pd.DataFrame(rows, columns=["key", "sequence_id", "offset"])

    group = F.pmod(F.xxhash64("key"), F.lit(groups))
    return lengths.select("key", "length").groupBy(group.alias("group")).applyInPandas(pack_group, "key long, sequence_id long, offset long")


def pack_whole(docs: DataFrame, tokenizer_json: str, length: int = 1024, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Pack every row of docs, which needs the columns doc_id and text, into
    few sequences of at most length ids.

    tokenizer_json defines a byte-level tokenizer. Returns the pieces: doc_id,
    piece (from 0), start (the document's ids before it), length, ids_crc32
    (checksum of the ids as little-endian 32-bit numbers), sequence_id, offset
    (place in the sequence) and ids. Every document ends with the id
    END_OF_TEXT.

    A null text counts as empty and gives that one id. Repeated rows are packed
    each on their own, rows without doc_id too; an empty table has no pieces.
    Further columns are ignored.
    """
    cut = stored(pieces(docs, tokenizer_json, length), "pieces")
    placed = places(cut.where(F.col("length") < length), length, per_group)
    return cut.join(placed, "key", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence_id", "key").alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"), "ids")


def byte_tokenizer(folder: str | None = None) -> str:
    """The definition of the byte-level tokenizer in a folder of tokenizers, by
    default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def run_bin_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 ids, without the ids."""
    return pack_whole(documents(spark, folder), byte_tokenizer()).drop("ids")
