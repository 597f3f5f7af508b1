"""Hand-traced cases on small rows built here (all names and amounts are
made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from statement_marts.functions.text import (
    bank_from_file_name,
    is_amount_token,
    normalize_label,
    parse_amount,
    rule_key,
)
from statement_marts.plans import extraction as X
from statement_marts.sources.tables import REPORT_FILES_SCHEMA, RULE_ENTRIES_SCHEMA, SHEET_CELLS_SCHEMA

RULES = {
    "rows to extract": ["Total", "Loans to customers", "Net income", "Net income group share",
                        "Dettes envers les établissements", "2024 reserve", "Capital"],
    "standardization": {"Total": "TA", "Loans to customers": "CL", "Net income": "NI",
                        "Net income group share": "G", "Dettes envers les établissements": "IC",
                        "2024 reserve": "R"},
}

# Body tokens of one sheet each, and the (indicator, v1, v2) triples expected.
SCAN_CASES = [
    (["Total", "10", "20"], [("TA", "10", "20")]),
    (["Loans to", "customers", "1 000", "900"], [("CL", "1 000", "900")]),
    (["Net income", "group share", "5", "4"], [("NI", "5", "4")]),
    (["Loans to customers", "7", "-", "Total", "30", "40"], [("CL", "7", "30")]),
    (["Total", "10"], [("TA", "10", "0")]),
    (["Total"], [("TA", "0", "0")]),
    (["Loans to", "3", "customers", "1", "2"], []),
    (["Total", "1", "2", "Total", "3", "4"], [("TA", "1", "2"), ("TA", "3", "4")]),
    (["Dettes envers les", "établissements", "1", "2"], []),
    (["Loans to", "-", "customers", "1", "2"], []),
    (["Total", "12", "500", "400"], [("TA", "12", "500")]),
    (["Total", "4.1", "500", "400"], [("TA", "500", "400")]),
    (["2024", "reserve", "1", "2"], [("R", "1", "2")]),
    (["Total", "1", "Capital", "2", "Net income", "3", "4"], [("TA", "1", "2"), ("NI", "3", "4")]),
    (["- CAPITAL.", "(5)", "1,200"], [("Capital", "(5)", "1,200")]),
    (["Total assets", "1", "2"], []),
]


def test_scan_cases(spark):
    name = "NordQ12025.xlsx"
    sheets = [f"S{i}" for i in range(len(SCAN_CASES))]
    files = spark.createDataFrame(
        [(1, 1, f"/inbox/{name}", name, dt.datetime(2025, 4, 20), 1, sheets)], REPORT_FILES_SCHEMA)
    entries = spark.createDataFrame([(1, "Nor", name, json.dumps({s: RULES for s in sheets}))], RULE_ENTRIES_SCHEMA)
    cells = []
    for sheet, (body, _) in zip(sheets, SCAN_CASES):
        for i, text in enumerate(["ASSETS", "31/03/2025", "31/12/2024", *body]):
            cells.append((1, sheet, i, 0, "s", text))
    cells.append((1, "S0", 1, 0, "s", "31/03/2025"))  # an exact repeat of a cell counts once
    extracted = X.extract(files, spark.createDataFrame(cells, SHEET_CELLS_SCHEMA), entries).extracted
    got = {}
    for r in extracted.collect():
        got.setdefault(r.sheet, []).append((r.seq, r.indicator, r.v1, r.v2, r.date1, r.date2))
    for sheet, (_, expected) in zip(sheets, SCAN_CASES):
        rows = sorted(got.get(sheet, []))
        assert [r[1:4] for r in rows] == expected, sheet
        assert [r[0] for r in rows] == list(range(len(expected)))
        assert all(r[4:] == ("31/03/2025", "31/12/2024") for r in rows)


@pytest.mark.parametrize("text,expected", [
    ("- Frais  Généraux", "frais généraux"), ("II.MARGE BRUTE", "iimarge brute"),
    ("Gains +/- pertes", "gains pertes"), ("± Écarts", "carts"), ("L’ACTIF", "l’actif"),
    ("L'ACTIF", "l'actif"), ("---", ""), (None, ""), (" Total  assets ", "total assets"),
])
def test_normalisation(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(normalize_label("t").alias("n")).first()
    assert row.n == expected


@pytest.mark.parametrize("text,is_amount,value", [
    ("1 234", True, 1234.0), ("- 1 234", True, -1234.0), ("1,234", True, 0.0), ("(12)", True, 0.0),
    ("-(12)", True, 0.0), ("(-12)", False, 0.0), ("12.5", False, 12.5), ("+5", False, 5.0),
    ("1e3", False, 1000.0), ("1 234", False, 1234.0), ("-", False, 0.0), ("nan", False, 0.0),
    ("12d", False, 0.0), ("", False, 0.0),
])
def test_amount_grammars(spark, text, is_amount, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        is_amount_token("t").alias("a"), parse_amount("t").alias("v")).first()
    assert (row.a, row.v) == (is_amount, value)


def test_file_name_keys(spark):
    df = spark.createDataFrame([("NordQ12025.xlsx",), ("AQBQ12025.xlsx",), ("annual.xlsx",)], "f string")
    rows = df.select(rule_key("f").alias("k"), bank_from_file_name("f").alias("b")).collect()
    assert [tuple(r) for r in rows] == [("Nor", "Nord"), ("AQB", "A"), ("ann", "annual.xlsx")]


def _metrics(spark, rows):
    data = [Row(Bank="B", Date=d, Year=d.year, Quarter=(d.month - 1) // 3 + 1, PNB=p, NetResults=p,
                OperatingExpenses=0.0, TotalAssets=0.0, TotalLiabilities=0.0, Equity=0.0, Loans=0.0,
                Deposits=0.0, Account=a) for d, a, p in rows]
    return spark.createDataFrame(data)


def test_header_dates_use_the_first_dates_format(spark):
    from statement_marts.functions.dates import with_period_dates
    df = spark.createDataFrame([("31/03/2025", "31/12/2024"), ("01/02/2025", "31/03/2025"),
                                ("2025-03-31 00:00:00", "2024-12-31 00:00:00"), ("Notes", "x")], "a string, b string")
    got = [(r.date1, r.date2) for r in with_period_dates(df, "a", "b").collect()]
    assert got == [(dt.date(2025, 3, 31), dt.date(2024, 12, 31)), (dt.date(2025, 1, 2), None),
                   (dt.date(2025, 3, 31), dt.date(2024, 12, 31)), (None, None)]
