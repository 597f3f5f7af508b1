"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from statement_marts.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def plain_collocations(rows: list[tuple[str | None, str | None]], support: int) -> set[tuple]:
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 80 * a for b in around):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, count[p[:k]], count[p[k:]], words[lang], score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts with common phrases, odd separators and nulls."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "river", "stone", "über", "İstanbul", "x\x1fy", "12", "a b", "light", "-"]
    texts = [rng.choice([" ", "\t", "  "]).join(
        rng.choice(["river stone walk", "New York City hall.", *vocabulary]) + rng.choice(["", "", "", ",", "!\n", "\x0b"]) for _ in range(rng.randint(0, 80))) for _ in range(120)]
    texts += [None, "", " \n ", ".,;", "one", " ".join(["again"] * 500), texts[0], texts[0]]
    return [(i, t, rng.choice(["en", "de", None, "und"]), "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("support", "shards", "filter_bits"), [(5, 2, 20), (7, 6, 8), (3, 1, 12)])
def test_every_phrase_is_counted(spark, rows, support, shards, filter_bits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = collocations(docs, support=support, shards=shards, filter_bits=filter_bits).collect()
    want = plain_collocations([(r[2], r[1]) for r in rows], support)
    assert len(found) == len(want) > 50
    assert set(map(tuple, found)) == want


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
