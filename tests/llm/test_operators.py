"""Corpus operators against brute-force versions on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from statement_marts.llm import (
    decontamination,
    hidden_markov,
    licenses,
    line_templates,
    packing,
    personal_data,
    quality,
    simhash,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words int"
WORDS = "the of and river Stone walk über señor light paper 12 table window garden letter answer".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.choice(["", "s", "ing", "ed", "."])) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, repetition, blanks, odd spaces."""
    rng = random.Random(5)
    out = {i: "\n".join(prose(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 6))) for i in range(40)}
    out |= {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "a b a b a b a b a b a b", 55: out[3], 56: out[3] + " end", 57: "x\x0by\x1fz  q " * 30}
    out[58] = prose(rng, 9000)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a repeated row and columns named like internal ones."""
    rows = [(k, t, "en", None, len(t or ""), "extra", 7) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_quality_measures(docs, texts, empty):
    for r in quality.judge_documents(docs).collect():
        text = texts[r.row.doc_id] or ""
        w = words_of(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality.clean_documents(docs).columns == docs.columns
    assert quality.clean_documents(empty).count() == 0


def test_line_rules(spark):
    cases = {"A plain sentence of text.": True, "THIS!! IS!! LOUD!!": False, "Home | News | Sport | More": False, "All rights reserved.": False}
    rows = spark.createDataFrame(list(cases.items()), "line string, expected boolean")
    assert rows.where(quality.line_passes(F.col("line")) != F.col("expected")).count() == 0


def test_recurring_lines_stay_in_the_first_document(spark, empty):
    shared = "this notice number {} stands below every article of the site"
    rows = [(1, "own words of the first text\n" + shared.format(17)), (2, shared.format(99) + "\nshort"), (3, "nothing in common with any other text here at all"), (4, None), (None, shared.format(3))]
    found = {r.row.doc_id: (r.n_dropped, r.clean_text) for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (0, rows[0][1]), 2: (1, "short"), 3: (0, rows[2][1]), 4: (0, None), None: (0, rows[4][1])}
    assert line_templates.without_recurring_lines(empty).count() == 0


def test_short_lines_go_if_repeated_exactly(spark):
    rows = [(1, "Read more\n\nTable 4"), (2, "own text\n\nRead  more\nTable 5"), (3, "Table 4\nlast")]
    found = {r.row.doc_id: r.clean_text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "own text\n\nTable 5", 3: "last"}


@pytest.mark.parametrize("n", [10, 17, 57])
def test_lines_recur_with_variable_words_anywhere(spark, n):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n)]
    changed = lambda places: " ".join("other" if i in places else w for i, w in enumerate(words))
    few, many = {n // 3, n - 1, *([n // 2 + 1] if n > 14 else [])}, set(range(n // 2, n))
    rows = [(1, changed(())), (2, changed(few)), (3, changed(many))]
    found = {r.row.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 0, 2: 1, 3: 0}


def test_recurring_lines_match_all_pairs(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(n)) for n in (9, 12, 20, 20, 26, 61)]

    def varied(line: str) -> str:
        words = line.split(" ")
        for _ in range(rng.randint(0, len(words) // 2)):
            words[rng.randrange(2, len(words))] = rng.choice(["new", "7", "x9", "other"])
        return rng.choice([" ", "  ", "\t"]).join(words)

    rows = [(rng.randint(0, 60), "\n".join(varied(rng.choice(base)) for _ in range(rng.randint(1, 4)))) for _ in range(120)]
    rows = list({doc_id: (doc_id, text) for doc_id, text in rows}.values())
    lines = [(d, i, [re.sub(".*[0-9].*", "0", w) for w in line.split()]) for d, text in rows for i, line in enumerate(text.split("\n"))]

    def match(a: list[str], b: list[str]) -> bool:
        return len(a) == len(b) and a[:2] == b[:2] and sum(x == y for x, y in zip(a, b)) >= int(len(a) * 0.75)

    want = {(d, i) for d, i, words in lines if any(e < d and match(words, other) for e, _, other in lines)}
    found = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, i) for r in found for i in r.lines} == want
    assert 20 < len(want) < len(lines) - 20


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    prints = {k: simhash.fingerprint(t) & (1 << 64) - 1 for k, t in texts.items()}
    component = {k: k for k in texts}
    for _ in texts:
        component = {a: min(component[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2) for a in texts}
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", component[k]) for k in texts}
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_tree_loses_no_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    noisy = centres[rng.integers(0, 300, 6000)] ^ (np.uint64(1) << rng.integers(0, 64, 6000).astype(np.uint64))
    points = np.unique(np.concatenate([centres, noisy]))
    tree = simhash.VantageTree(points[::20], 16, 2)
    cells: dict[int, set] = {}
    for places, cell in tree.cells_of(points):
        for p, c in zip(places.tolist(), np.broadcast_to(cell, len(places)).tolist()):
            cells.setdefault(p, set()).add(c)
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    assert len(cells) == len(points) and all(cells[x] & cells[y] for x, y in zip(a.tolist(), b.tolist()))
    root = simhash.link(points, 2)
    assert (root[a] == root[b]).all() and len(set(root.tolist())) > 100


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(100, 90)], "node long, root long")
    assert {tuple(r) for r in simhash.components(links).collect()} == {(i, 0) for i in range(1, 31)} | {(100, 90)}


def test_packing_gives_every_token_once(docs, texts, empty):
    definition = packing.word_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    pieces = sorted(packing.pack(docs, definition, 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    place, by_doc = 0, {}
    for p in pieces:
        assert (p.sequence_id * 256 + p.offset, p.length) == (place, len(p.ids)) and p.offset + p.length <= 256
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        place += p.length
        by_doc.setdefault(p.doc_id, set()).add((p.start, tuple(p.ids)))
    for k, text in texts.items():
        if k != 3:  # the repeated row is cut twice, at different places
            ids = [i for _, part in sorted(by_doc[k]) for i in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack(empty, definition).count() == 0


def test_benchmark_hits_match_a_plain_scan(spark, docs, texts, empty):
    normal = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long_words = texts[58].split()
    items = [(1, " ".join(long_words[100:130])), (2, "ONE"), (3, " ".join(long_words[500:504]) + "!"), (4, None), (5, "..."), (None, " ".join(long_words[700:715])), (20, texts[5])]
    table = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.judge_contamination(docs, table).collect():
        words, hit, found = normal(texts[r.row.doc_id]), set(), set()
        for item, text in items:
            own = normal(text)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if n and tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(words), len(hit), found - {None})
    left = {r.doc_id: r.text for r in decontamination.without_benchmark_passages(docs, table).collect()}
    assert 53 not in left and left[51] == "" and left[50] is None and " ".join(long_words[105:115]) not in left[58]
    assert decontamination.without_benchmark_passages(docs, table.limit(0)).count() == len(texts) + 1
    assert decontamination.judge_contamination(empty, table).count() == 0


def test_url_rules_and_exact_list(spark):
    urls = ["http://A.net/x?q", "https://b.example.net/en/1", "http://www.example.com/de/1#a", "x.org", None, "http://w.org/fr/", "http://ads.site.io/p", "http://site.io", "http://net"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"), ("www.example.com", "/de/1", "example.com/de/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("w.org", "/fr/", "org/fr/", "allow"), ("ads.site.io", "/p", None, "block"), ("site.io", "", None, "allow"), ("net", "", None, "allow")]
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    judged = url_filter.with_listed(keys.select("key"), keys, shard_keys=3000)
    assert judged.where(F.col("listed") != (F.col("key").cast("long") % 7 == 0)).count() == 0


def test_archives_round_trip(spark):
    long_page, copy = "é<p>" * 60000, "c" * 150
    pages = [(1, "http://a/1", long_page), (2, "http://a/2\r\n", copy), (3, None, copy), (4, "u", None), (5, "u", "tiny"), (6, "u", "tiny"), (1, "http://a/1", long_page), (None, "u", copy)]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = [(i, len((t or "").encode()), sha(t), "revisit" if i == 3 else "response", 2 if i == 3 else None, True) for i, _, t in pages]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))


# Made-up addresses and numbers.
@pytest.mark.parametrize(("text", "plain", "more"), [
    ("mail a.b@mail.example.com, now", "email:5:25", []),
    ("john [at] example [dot] com", "", ["john [at] example [dot] com"]),
    ("Write john dot smith at example dot com today", "", ["john dot smith at example dot com"]),
    ("ip 10.0.0.1 and 999.1.1.1", "ip:3:11", []),
    ("four one one one one one one one one one one one one one one one", "", ["four" + " one" * 15]),
    ("call plus 44 20 7946 0958", "", ["plus 44 20 7946 0958"]),
    ("call plus 1 415 555 2671", "", ["plus 1 415 555 2671"]),
    ("call plus one 415 555 2671", "", ["plus one 415 555 2671"]),
    ("card 4111 1111 1111 111 one", "", ["4111 1111 1111 111 one"]),
    ("host 10.0.0.one", "", ["10.0.0.one"]),
    ("meet at noon dot the rest is fine", "", []),
    ("\U0001d423\U0001d428\U0001d421\U0001d427@example.com", "", ["\U0001d423\U0001d428\U0001d421\U0001d427@example.com"]),
    ("look at example.com for one or two dots", "", []),
])
def test_personal_data(text, plain, more):
    base = personal_data.plain(text)
    found = personal_data.disguised(text, base)
    assert personal_data.listing(base) == plain and [text[a:b] for spans in found.values() for a, b in spans] == more


def test_licences(spark, docs):
    notices = spark.createDataFrame([(900, "First line.\nReleased under the MIT License."), (901, "Licensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    found = licenses.find_licenses(docs.select("doc_id", "text").union(notices)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(900, 1, "MIT"), (901, 0, "Apache")}


def test_licence_classifier_learns_from_every_paragraph(spark, monkeypatch):
    # Made-up lines, more than a small sample would hold.
    rows = spark.range(6000).selectExpr("id AS doc_id", "concat('of the ', repeat('work ', int(id % 7)), 'is free\\n\\nline ', id) AS text")
    seen = []
    train = licenses.train
    monkeypatch.setattr(licenses, "train", lambda notices, plain, share: seen.append(plain.agg({"n": "sum"}).first()[0]) or train(notices, plain, share))
    assert licenses.find_licenses(rows).count() == 0
    assert seen == [12000]


def test_wrapped_licences(spark, docs):
    mit, gpl = licenses.TEMPLATES["MIT"][2], licenses.TEMPLATES["GPL"][1]
    rows = [
        (900, "Own words.\nMore of them\n" + textwrap.fill(mit, 60) + "\n\n" + textwrap.fill(gpl, 70)),
        (901, "Released under the\n\nMIT License."),
        (902, "Released under the MIT License.\nReleased under the MIT License.\nand more"),
    ]
    notices = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    found = licenses.find_licenses(docs.select("doc_id", "text").union(notices)).collect()
    first = rows[0][1].split("\n").index("") + 1
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (900, 2, "MIT"), (900, 2, "MIT"), (900, first, "GPL"), (900, first, "GPL"), (902, 0, "MIT"), (902, 1, "MIT")]


def test_text_likelihood(docs, empty):
    got = hidden_markov.text_likelihood(docs, rounds=3, n_frequent=20).toPandas()
    assert (got["score"] <= 0).all() and got["score"].sum() > 1.2 * got["base_score"].sum()
    model = hidden_markov.Model(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.5, 0.9]]))
    symbols = np.array([0, 1, 1])
    paths = sum(
        model.start[a] * model.emit[0, a] * model.move[a, b] * model.emit[1, b] * model.move[b, c] * model.emit[1, c]
        for a in range(2) for b in range(2) for c in range(2))
    assert np.isclose(hidden_markov.forward(model, symbols, np.array([0]), np.array([3]))[0][0], np.log10(paths))
    assert hidden_markov.text_likelihood(empty).count() == 0


def test_pipeline(spark):
    pieces = corpus_pipeline.run(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))
    assert pieces.where("length > 0").count() > 0 and pieces.where("offset + length > 4096").count() == 0


def test_expected_counts_add_up_over_slices():
    rng = np.random.default_rng(3)
    model = hidden_markov.Model(*(p / p.sum(axis=axis, keepdims=True) for p, axis in ((rng.random(3), 0), (rng.random((3, 3)), 1), (rng.random((7, 3)), 0))))
    lengths = np.sort(rng.integers(1, 20, 30))[::-1]
    symbols, starts, opens = rng.integers(0, 7, lengths.sum()), np.cumsum(lengths) - lengths, np.arange(30) % 3 == 0
    whole, sliced = (hidden_markov.Model(*(np.zeros_like(p) for p in model)) for _ in range(2))
    hidden_markov.expected_counts(model, symbols, starts, lengths, opens, whole)
    for a in range(0, 30, 7):
        hidden_markov.expected_counts(model, symbols, starts[a : a + 7], lengths[a : a + 7], opens[a : a + 7], sliced)
    assert all(np.allclose(x, y) for x, y in zip(whole, sliced))
    assert np.isclose(whole.start.sum(), opens.sum()) and np.isclose(whole.emit.sum(), lengths.sum()) and np.isclose(whole.move.sum(), (lengths - 1).sum())


def test_word_counts_and_base_score(docs, texts):
    rows = [(k, t) for k, t in texts.items()] + [(3, texts[3])]
    tokens = {k: [*words_of((t or "").lower()), None] for k, t in rows}
    learnt = Counter(w for k, _ in rows if zlib.crc32(str(k).encode()) % 5 != 1 for w in tokens[k])
    total = sum(learnt.values())
    for r in hidden_markov.text_likelihood(docs, rounds=1, n_frequent=20).collect():
        own = tokens[r.doc_id]
        base = sum(np.log10((learnt[w] + 0.5) / (total + 0.5 * (len(learnt) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(learnt[w] > 0 for w in own), total)
        assert np.isclose(r.base_score, base)


def test_address_with_thousands_of_zeros():
    text = "at 10.0." + "0" * 5000 + ".7 and 10.0.0.256"
    assert personal_data.plain(text)["ip"] == [(3, text.index(" and"))]


def test_personal_data_of_a_table(spark, empty):
    """Made-up runs of digits, separators and letters against plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else int("0246813579"[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0

    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(4)
    pieces = [["1", "4", "07", "25", ".", "-", " ", "+", "@", "a", "x.y", "(", "4111 1111 1111 1111"], ["1.", "07.", "25.", "256.", "4", " "]]
    texts = [None, "", *["".join(rng.choice(pieces[i % 2]) for _ in range(40)) for i in range(400)]]
    texts.append(texts[5])
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts) and sum(r.n_card for r in found) > 20 and sum(r.n_ip for r in found) > 20
    for r in found:
        base = sorted((m.start(), i, m.end()) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, texts[r.doc_id] or "") if holds(kind, m[0]))
        listing = ",".join(f"{list(patterns)[i]}:{a}:{b}" for a, i, b in base)
        assert r.base_sha256 == hashlib.sha256(listing.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(i == k for _, i, _ in base) for k in range(4)]
        assert set(listing.split(",")) - {""} <= set(r.spans.split(","))
    assert personal_data.find_personal_data(empty).count() == 0


def test_every_letter_before_a_full_stop():
    definition = packing.word_tokenizer()
    whole = Tokenizer.from_str(definition)
    texts = [f"ab{c}. {c}, x" for c in map(chr, [*range(0x3400), *range(0xF900, 0x10000)]) if c.isalpha()] + ["BELEDİYESİ. BELEDİYESİ, İ..."]
    ids, sizes = packing.WordTokenizer(definition).encode(pa.array(texts))
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    ends = np.cumsum(sizes)
    assert [t for t, a, b, w in zip(texts, ends - sizes, ends, want, strict=True) if ids[a:b].tolist() != w] == []
