"""Personal data in texts, plain and disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as
they stand. For disguised ones a transducer rewrites the text: letters and
digits of other scripts that look like ASCII, spelled digits, and 'at' and
'dot' in words or brackets. It notes where each piece came from, so what is
found in the rewritten text maps back to places in the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.text import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their '@' so that long runs of letters
    are read once."""
    free = seen = 0
    while (at := text.find("@", seen)) >= 0:
        name = text[max(free, seen) : at]
        start = at - len(name) + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        seen = at + 1
        if domain:
            yield start, domain.end()
            free = seen = domain.end()


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as the text stands."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11 and 12 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found["card"].append(m.span())
    if "." in text:
        found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


# Letters of other scripts and the ASCII letters that they look like.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХУЅІЈаеорсухѕіјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧορνι٫。․‐‑‒–−    ",
    "ABEKMHOPCTXYSIJaeopcyxsijdhqwABEZHIKMNOPTYXopvi...-----    ",
) | {0xFEE0 + c: c for c in range(0x21, 0x7F)} | {zero + d: 48 + d for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
# Mathematical and circled letters and digits, which Unicode itself equates.
LOOKALIKES |= {c: ord(letter) for c in [*range(0x2460, 0x24EB), *range(0x1D400, 0x1D800)]
               for letter in [unicodedata.normalize("NFKC", chr(c))] if len(letter) == 1 and letter.isascii()}
LOOKALIKE = re.compile("[" + re.escape("".join(map(chr, LOOKALIKES))) + "­​-‍⁠﻿]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "|".join(DIGITS)
# Each named group stands for one character, 'digit' for the number it spells,
# and 'nothing' for characters without width.
REWRITES = re.compile(rf"""(?ix)
    (?P<at> \s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s* | (?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({{<]\s*(?:dot|\.)\s*[\])}}>])))
  | (?P<dot> \s*[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s* | (?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))
  | (?P<plus> \bplus\s+(?=(?:{DIGIT}|[0-9]+)\b))
  | \b(?P<digit> {DIGIT})\b (?:[\s,-]+(?=(?:{DIGIT}|[0-9])\b))?
  | (?P<nothing> [­​-‍⁠﻿]+)
""")
# 'at' and 'dot' are also words of a sentence, so an address spelled with them
# counts only if it ends as addresses do.
SPELLED = re.compile(r"\s(?:at|dot)\s", re.IGNORECASE)
ENDING = re.compile(r"\.(?:com|org|net|edu|gov|mil|int|info|biz|name|app|dev|[a-z]{2})$", re.IGNORECASE)
STANDS_FOR = {"at": "@", "dot": ".", "plus": "+", "nothing": ""}


def disguised(text: str, known: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that only show in the rewritten text and aren't inside known ones."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    strange = not text.isascii() and LOOKALIKE.search(text)
    alike = text.translate(LOOKALIKES) if strange else text
    # Pieces of the new text: where each begins there, and its place in the old text.
    pieces, begins, sources, new, old = [], [], [], 0, 0

    def add(piece: str, start: int, end: int, copied: bool) -> None:
        nonlocal new
        if piece:
            pieces.append(piece)
            begins.append(new)
            sources.append((start, end, copied))
            new += len(piece)

    for m in REWRITES.finditer(alike):
        add(alike[old : m.start()], old, m.start(), True)
        add(DIGITS[m["digit"].lower()] if m["digit"] else STANDS_FOR[m.lastgroup], m.start(), m.end("digit") if m["digit"] else m.end(), False)
        old = m.end()
    if not strange and not old:
        return found
    add(alike[old:], old, len(alike), True)
    rewritten = "".join(pieces)

    def source(at: int) -> Span:
        piece = bisect_right(begins, at) - 1
        start, end, copied = sources[piece]
        return (start + at - begins[piece], start + at - begins[piece] + 1) if copied else (start, end)

    for kind, spans in plain(rewritten).items():
        for a, b in spans:
            start, end = source(a)[0], source(b - 1)[1]
            if kind == "email" and SPELLED.search(text, start, end) and not ENDING.search(rewritten[a:b]):
                continue
            if text[start:end] != rewritten[a:b] and not any(s <= start and end <= e for s, e in known[kind]):
                found[kind].append((start, end))
    return found


def listing(found: dict[str, list[Span]]) -> str:
    """kind:start:end of all spans by start, then kind, joined by commas."""
    spans = sorted((start, order, end) for order, kind in enumerate(KINDS) for start, end in found[kind])
    return ",".join(f"{KINDS[order]}:{start}:{end}" for start, order, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of docs, which needs doc_id and text.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the plain finds;
    base_sha256, a digest of their listing; spans, the listing of plain and
    disguised finds as kind:start:end in characters; and n_disguised.

    A null text counts as empty and has none. Repeated rows give repeated
    results, and further columns are ignored.
    """
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                base = plain(text)
                more = disguised(text, base)
                every = {k: base[k] + more[k] for k in KINDS}
                rows.append((*(len(base[k]) for k in KINDS), hashlib.sha256(listing(base).encode()).hexdigest(), listing(every), sum(map(len, more.values()))))
            found = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised"])
            found.insert(0, "doc_id", frame["doc_id"])
            yield found

    return docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        search, "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long",
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(documents(spark, folder))
