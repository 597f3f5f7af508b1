"""Loading folders of workbooks and rule files into lasting tables. Banks,
labels and amounts are made up for the test."""

from __future__ import annotations

import json
import uuid
import zipfile

from pyspark.sql import functions as F

from statement_marts.operators.matching import select_matches

RULES = {"Assets": {"rows to extract": ["Total assets"], "standardization": {"Total assets": "TotalAssets"}}}


def sheet(*texts: str) -> str:
    cells = "".join(f'<row><c t="inlineStr"><is><t>{t}</t></is></c></row>' for t in texts[:-2])
    return cells + "".join(f"<row><c><v>{t}</v></c></row>" for t in texts[-2:])


def damage_data(source, target) -> None:
    """A copy whose archive is valid but whose first sheet doesn't unpack."""
    with zipfile.ZipFile(source) as good, zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as bad:
        for name in good.namelist():
            bad.writestr(name, good.read(name))
        start = next(i for i in bad.infolist() if i.filename.startswith("xl/worksheets"))
        at = start.header_offset + 30 + len(start.filename)
    data = bytearray(target.read_bytes())
    data[at : at + 4] = b"\xff" * 4
    target.write_bytes(data)


def test_scan_of_one_sheet_with_many_matches(spark):
    at = (F.col("id") * 2).cast("int")
    text = F.lit("x")
    candidates = spark.range(200_000).select(
        F.lit(1).alias("file_id"), text.alias("file_name"), text.alias("sheet"), at.alias("start"), at.alias("end"),
        (at + 3).cast("long").alias("resume"), text.alias("label_norm"), text.alias("indicator"), text.alias("v1"), text.alias("v2"))
    got = select_matches(candidates).agg(F.count("*"), F.max("seq"), F.max(F.abs(F.col("start") - 4 * F.col("seq")))).first()
    assert tuple(got) == (100_000, 99_999, 0)
