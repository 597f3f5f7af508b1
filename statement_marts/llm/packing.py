"""Packing of documents into training sequences by concatenating and cutting.

All documents form one long stream of token ids. A first pass tokenizes them
and notes how many ids each partition holds; prefix sums over these totals
give every document its place in the stream. A second pass cuts the stream
into windows of equal length. A document that crosses a cut continues in the
next window, so only the last window of all is not full.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents

END_OF_TEXT = 2
ROWS_AT_ONCE = 1000
WORDS_AT_ONCE = 100
# Letters that end in a mark once normalized, such as 'İ'. A full stop joins with marks.
MARKED = "".join(c for c in map(chr, range(0x10000)) if c.isalpha() and not unicodedata.normalize("NFC", c).lower()[-1].isalpha())


class WordTokenizer:
    """Tokenizes word by word and remembers words, most of which recur.

    This equals tokenizing whole texts if the tokenizer drops white space and
    joins neither what stands on both sides of it nor a letter with a full
    stop or comma.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 600_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.remembered, self.ids = remembered, {}  # ids as bytes, which take a third of a list's memory

    def ids_of(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word.

        Words of letters alone go through the tokenizer many at a time, which
        takes half as long, and are told apart by the ids that end a word. If
        a group has more such ids than words, its words go one by one.
        """
        letters, single, found = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()], {}
        groups = [letters[at : at + WORDS_AT_ONCE] for at in range(0, len(letters), WORDS_AT_ONCE)]
        encodings = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encodings, strict=True):
            ids = np.array(encoding.ids, np.int32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                raw = ids.tobytes()
                found.update((w, raw[a:b]) for w, a, b in zip(group, [0, *ends], ends))
            else:
                single += group
        encodings = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        found.update((w, array("i", e.ids).tobytes()) for w, e in zip(single, encodings, strict=True))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), rf"([^\PL{MARKED}])([.,]+)(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.ids.get, vocabulary))
        fresh = self.ids_of([w for w, ids in zip(vocabulary, known, strict=True) if ids is None])
        known = [fresh[w] if ids is None else ids for w, ids in zip(vocabulary, known, strict=True)]
        # The words that come first are the frequent ones, so they stay.
        self.ids.update(islice(fresh.items(), max(0, self.remembered - len(self.ids))))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), np.int32)
        index = coded.indices.to_numpy(zero_copy_only=False)
        sizes = lengths[index]
        ends = np.cumsum(sizes)
        starts = np.cumsum(lengths) - lengths
        ids = flat[np.repeat(starts[index] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        text_ends = np.concatenate([[0], ends])[word_ends]
        return ids, np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(tokenizer_json)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces small enough to hold several arrays of their ids."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def tokenized(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row a document with its ids, the partition that tokenized it and
    its place among that partition's ids."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = shared_tokenizer(shipped.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, sizes = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), END_OF_TEXT)
            ends = np.cumsum(sizes + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(np.full(len(sizes), part, np.int64)),
                pa.array(start + ends - sizes - 1),
                pa.array(sizes + 1),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids)),
            ], names=["doc_id", "part", "part_start", "doc_tokens", "ids"])
            start += int((sizes + 1).sum())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tokenize, "doc_id long, part long, part_start long, doc_tokens long, ids array<int>")


def pack(docs: DataFrame, tokenizer_json: str, length: int = 4096) -> DataFrame:
    """Pack every row of docs, which needs the columns doc_id and text, into
    sequences of length ids.

    Returns the pieces that the documents were cut into: doc_id, start (the
    document's ids before the piece), length, ids_crc32 (checksum of the ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id, offset (place
    in the sequence) and ids. Every document ends with the id END_OF_TEXT.

    A null text counts as empty and gives that one id. Repeated rows are
    packed each on their own, rows without doc_id too; an empty table has no
    pieces. Further columns are ignored.
    """
    tokens = stored(tokenized(docs, tokenizer_json), "tokens")
    # One row for each task of the first pass.
    totals = dict(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    parts = sorted(totals)
    before = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))
    shipped = docs.sparkSession.sparkContext.broadcast(before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part, sizes = (batch.column(c).to_numpy() for c in ("part", "doc_tokens"))
            begins = np.array([shipped.value[p] for p in part.tolist()], np.int64) + batch.column("part_start").to_numpy()
            pieces = (begins + sizes - 1) // length - begins // length + 1
            doc = np.repeat(np.arange(len(sizes)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begins[doc] // length + nth
            first = np.maximum(sequence * length, begins[doc])
            last = np.minimum((sequence + 1) * length, (begins + sizes)[doc])
            ends = np.concatenate([[0], np.cumsum(last - first)])
            ids = batch.column("ids").flatten()
            raw = ids.to_numpy().astype("<u4", copy=False)
            checks = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)),
                pa.array(first - begins[doc]), pa.array(last - first), pa.array(checks, pa.int64()), pa.array(sizes[doc]),
                pa.array(sequence), pa.array(first - sequence * length),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids),
            ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the lower-case word tokenizer in a folder of
    tokenizers, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, without the ids."""
    return pack(documents(spark, folder), word_tokenizer()).drop("ids")
