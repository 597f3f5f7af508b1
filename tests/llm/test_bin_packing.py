"""Packing of whole documents: every id once, in few sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from statement_marts.llm.bin_packing import ByteTokenizer, best_fit, byte_tokenizer, pack_whole, packed

SCHEMA = "doc_id long, text string, key string, length int"
WORDS = ["the", " River", "\n\n", "it's", " 1234", "über", "<|endoftext|>", "  ", "日本", " ", "!?", " "]


def plain_pieces(text: str | None, tokenizer: Tokenizer, length: int) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    first = len(ids) % length or length
    cuts = [0, *range(first, len(ids) + 1, length)]
    return [(i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@pytest.mark.parametrize("per_group", [20_000, 40])
def test_every_id_has_one_place(spark, per_group):
    rng, tokenizer = random.Random(2), Tokenizer.from_str(byte_tokenizer())
    texts = ["".join(rng.choice(WORDS) for _ in range(rng.choice([3, 30, 90, 400]))) for _ in range(200)] + [None, "", " ", "x"]
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)] + [(None, "no number", "clash", -1), (5, texts[5], "clash", -1)]
    found = pack_whole(spark.createDataFrame(rows, SCHEMA).repartition(3), byte_tokenizer(), 64, per_group).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found)
    assert pieces == Counter((r[0], *piece) for r in rows for piece in plain_pieces(r[1], tokenizer, 64))
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    if per_group > len(found):
        assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 2


def test_no_documents(spark):
    assert pack_whole(spark.createDataFrame([], SCHEMA), byte_tokenizer()).collect() == []


def test_search_saves_bins():
    rng = random.Random(1)
    saved = 0
    for _ in range(200):
        sizes = Counter(rng.randint(15, 50) for _ in range(60))
        before, after = best_fit(sizes, 100), packed(sizes, 100)
        assert Counter(s for b in after for s in b) == sizes and max(map(sum, after)) <= 100
        assert len(after) <= len(before)
        saved += len(before) - len(after)
    assert saved > 0


def test_very_long_white_space():
    text = " " * 1_200_000
    assert ByteTokenizer(byte_tokenizer()).ids(text).tolist() == Tokenizer.from_str(byte_tokenizer()).encode(text, add_special_tokens=False).ids
