"""Web archives: writing pages as WARC records and putting them back together.

A long response is written in segments: the first as a response record, the
others as continuation records that name it. Reading groups segments by the
record they continue, orders them by number, checks their total length and
takes the chunked framing off the payload. Segments also bound the size of
an archive file: it holds a fixed number of records of limited length.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.sources.tables import new_run_folder

SEGMENT = 64 << 10
CHUNK = 8 << 10
RECORDS_PER_FILE = 1024
RECORD_ID = "<urn:x-page:{}:{}>"


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing, as servers send it."""
    chunks = (payload[at : at + CHUNK] for at in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def record(headers: dict, block: bytes) -> bytes:
    """One record, without its last line feed, which the writer adds."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r" % (head.encode(), len(block), block)


def page_records(page_id: int | None, url: str | None, html: str | None, digest: str, first: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit of the page first, if there is one,
    else a response in as many segments as it needs."""
    own = RECORD_ID.format("" if page_id is None else page_id, digest)
    shared = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha256:{digest}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if first is not None:
        yield record({"WARC-Type": "revisit", **shared, "WARC-Refers-To": RECORD_ID.format(first, digest)}, http)
        return
    block = http + chunked((html or "").encode())
    parts = [block[at : at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    yield record({"WARC-Type": "response", **shared, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{n}>", "WARC-Date": date, "WARC-Segment-Origin-ID": own,
            "WARC-Segment-Number": n, "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> None:
    """Write every row of pages (page_id, url, html) to gzipped archives.

    Of pages with equal payloads of at least min_revisit_bytes, the one with
    the smallest page_id is a response and the others revisit it. A null html
    is an empty payload. Pages without page_id are always responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    first = (
        pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("digest", "first")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for page_id, url, html, digest, original in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                for one in page_records(page_id, url, html, digest, original, date):
                    yield pd.DataFrame({"record": [one]})

    joined = hashed.join(first, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first").cast("string")).alias("first"))
    records = joined.mapInPandas(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (head := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = head + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


def payload_of(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The response and revisit records of all archives under path.

    Returns record_id, record_type, refers_to, stated_digest, payload (null
    unless kept), payload_bytes, payload_digest and complete: false if a
    segment is missing or the length differs from the stated total, in which
    case there is no payload. Records written twice come back twice.
    """
    fields = ["record_id", "record_type", "refers_to", "stated_digest", "number", "total", "block", "payload", "payload_bytes", "payload_digest"]

    def done(block: bytes) -> tuple:
        payload = payload_of(block)
        return payload if keep_payload else None, len(payload), hashlib.sha256(payload).hexdigest()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["content"]:
                rows = []
                for h, block in parse(archive):
                    number, kind = h.get("warc-segment-number"), h["warc-type"]
                    rest = (None, None, None) if number or kind != "response" else done(block)
                    rows.append((
                        h.get("warc-segment-origin-id", h["warc-record-id"]), None if kind == "continuation" else kind, h.get("warc-refers-to"),
                        h.get("warc-payload-digest"), int(number or 1), int(h.get("warc-segment-total-length", 0)), block if number else None, *rest))
                yield pd.DataFrame(rows, columns=fields).astype({"payload_bytes": "Int64"})

    def assemble(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, segments in enumerate(frame["segments"]):
                if segments is None or not len(segments):
                    continue
                by_number = {s["number"]: s for s in segments}
                block = b"".join(by_number[n]["block"] for n in sorted(by_number))
                whole = sorted(by_number) == list(range(1, len(by_number) + 1)) and len(block) == max(s["total"] for s in segments)
                values = done(block) if whole else (None, None, None)
                for name, value in zip(("payload", "payload_bytes", "payload_digest"), values, strict=True):
                    frame.at[at, name] = value
                frame.at[at, "complete"] = whole
            yield frame.drop(columns="segments")

    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    schema = "record_id string, record_type string, refers_to string, stated_digest string, number int, total long, block binary, payload binary, payload_bytes long, payload_digest string"
    segment = F.when(F.col("block").isNotNull(), F.struct("number", "total", "block"))
    grouped = raw.mapInPandas(read, schema).groupBy("record_id").agg(
        *[F.max(c).alias(c) for c in ("record_type", "refers_to", "stated_digest", "payload", "payload_bytes", "payload_digest")],
        F.lit(True).alias("complete"), F.count("record_type").alias("copies"), F.collect_list(segment).alias("segments"))
    out = grouped.mapInPandas(
        assemble, "record_id string, record_type string, refers_to string, stated_digest string, payload binary, payload_bytes long, payload_digest string, complete boolean, copies long")
    return out.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).drop("copy", "copies")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to archives in the shared folder and
    read them back: page_id, payload_bytes, payload_digest, record_type,
    refers_to (the page that a revisit repeats) and intact, whether the
    payload has the digest that its record states.

    Null pages, urls and html count as empty; repeated rows come back as
    often as they went in; further columns are ignored.
    """
    path = new_run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    records = stored(read_archives(pages.sparkSession, path, keep_payload=False).drop("payload"), "archive-records")
    originals = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("original_bytes"), F.max("payload_digest").alias("original_digest"))

    def page(record_id: str):
        return F.expr(f"try_cast(regexp_extract({record_id}, 'page:([^:]*):', 1) AS BIGINT)")

    digest = F.coalesce("payload_digest", "original_digest")
    # Responses refer to nothing; in the join they would all meet in one task.
    revisits = records.where("refers_to IS NOT NULL").join(originals, "refers_to", "left")
    return revisits.unionByName(records.where("refers_to IS NULL"), allowMissingColumns=True).select(
        page("record_id").alias("page_id"), F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), digest.alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
        F.coalesce(F.concat(F.lit("sha256:"), digest) == F.col("stated_digest"), F.lit(False)).alias("intact"))


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages through web archives and back."""
    return archive_pages(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
