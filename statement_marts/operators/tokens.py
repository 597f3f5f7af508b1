"""Cell-level operators: the token stream of each sheet and what is read
from it (headers, distinct texts, label frequencies, content fingerprints).

A sheet is read row by row, left to right, as a stream of trimmed texts:
its tokens. Order carries the meaning (a label, then its amounts), so each
token gets pos, its 0-based rank by (row, col) within its (file_id, sheet).
Cells are hash-partitioned by (file_id, sheet, row block) and sorted by
(row, col) once; later windows over the tokens reuse that layout, and what
must cross a block boundary travels through small per-block summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.functions.dates import with_period_dates
from statement_marts.functions.text import (
    is_amount_token,
    normalize_label,
    parse_amount,
    quarter_end,
    report_name_parts,
    trim_ws,
)

SHEET_KEY = ["file_id", "sheet"]

# Rows of a sheet handled together; a sheet is split into blocks of this
# many rows so that one huge sheet does not run in a single task.
ROWS_PER_BLOCK = 4096

# Statement types recognised from sheet names, after spaces are removed and
# case is ignored; an optional 'Consolidated' prefix is allowed.
STATEMENT_TYPES = ("Assets", "Liabilities", "IncomeStatement")


def sheet_window() -> Window:
    return Window.partitionBy(*SHEET_KEY).orderBy("row", "col")


def _in_blocks(cells: DataFrame, rows_per_block: int) -> DataFrame:
    """The non-NULL cells with the row block each one sits in."""
    return cells.where(F.col("text").isNotNull()).withColumn("block", (F.col("row") / F.lit(rows_per_block)).cast("int"))


def sheet_blocks(cells: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, sheets: DataFrame | None = None) -> DataFrame:
    """(file_id, sheet, block, _off): the row blocks of each sheet and how many
    distinct cells its earlier blocks hold; a small table.

    With sheets (file_id, sheet and columns to add, one row each), only their
    blocks are returned. Cells are counted only in blocks that another one
    follows, which most sheets don't have.
    """
    kept = _in_blocks(cells, rows_per_block)
    ordered = Window.partitionBy(*SHEET_KEY).orderBy("block")
    blocks = kept.select(*SHEET_KEY, "block").distinct().withColumn("_followed", F.lead("block").over(ordered).isNotNull())
    if sheets is not None:
        blocks = blocks.join(sheets, SHEET_KEY)
    followed = blocks.where("_followed").select(*SHEET_KEY, "block")
    sizes = (kept.select(*SHEET_KEY, "block", "row", "col").join(followed, [*SHEET_KEY, "block"], "left_semi").distinct()
             .groupBy(*SHEET_KEY, "block").agg(F.count("*").alias("_n")))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.join(sizes, [*SHEET_KEY, "block"], "left")
            .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n", "_followed"))


def flatten_cells(cells: DataFrame, carry: tuple[str, ...] = (), rows_per_block: int = ROWS_PER_BLOCK,
                  sheets: DataFrame | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """(file_id, sheet, pos, token) for every distinct non-NULL cell, with
    the row block the cell sits in.

    token is the text with outer Unicode whitespace removed; a blank-only
    cell stays as an empty token. Columns named in carry (constant per
    sheet, such as file_name) are passed through. Exact repeats of a cell
    count once: they sit next to each other in the sorted block and are
    dropped by comparing each cell with the previous one. With sheets
    (file_id, sheet and columns to add, one row each), only their tokens are
    returned. blocks may be given when sheet_blocks has been kept for them.

    A sheet is cut into blocks of rows_per_block rows, so even a sheet that
    holds a large share of all cells is spread over many tasks: pos is the
    cell's dense rank within its block plus the number of distinct cells in
    the sheet's earlier blocks (a prefix sum over a small per-block table).
    The sheets to keep are joined to that table, so no cell is moved for them.
    """
    kept = _in_blocks(cells, rows_per_block).select(*SHEET_KEY, *carry, "row", "col", "text", "block")
    w = Window.partitionBy(*SHEET_KEY, "block").orderBy("row", "col")
    repeat = (F.lag("row").over(w) == F.col("row")) & (F.lag("col").over(w) == F.col("col"))
    # Copies of a cell share its dense rank, so the rank is the position
    # among distinct cells of the block; both come out of one pass.
    ranked = kept.withColumns({"_repeat": F.coalesce(repeat, F.lit(False)),
                               "_rank": F.dense_rank().over(w)}).where(~F.col("_repeat"))
    if blocks is None:
        blocks = sheet_blocks(cells, rows_per_block, sheets)
    added = [c for c in blocks.columns if c not in (*SHEET_KEY, "block", "_off")]
    return ranked.join(blocks, [*SHEET_KEY, "block"]).select(
        *SHEET_KEY, *carry, *added, "block",
        (F.col("_off") + F.col("_rank") - 1).cast("int").alias("pos"),
        trim_ws("text").alias("token"),
        "row", "col",
    )


def first_tokens(cells: DataFrame, n: int = 3) -> DataFrame:
    """The first n tokens of each sheet, as flatten_cells gives them.

    Spark applies the rank limit in each task before the shuffle, so only a
    few cells a sheet and task move.
    """
    rank = F.dense_rank().over(sheet_window())
    return (
        cells.where(F.col("text").isNotNull()).select(*SHEET_KEY, "row", "col", "text")
        .withColumn("_rank", rank).where(F.col("_rank") <= n)
        .groupBy(*SHEET_KEY, "_rank").agg(F.first("text").alias("text"), F.first("col").alias("col"))
        .select(*SHEET_KEY, (F.col("_rank") - 1).alias("pos"), trim_ws("text").alias("token"), "col")
    )


def tokens(cells: DataFrame) -> DataFrame:
    """flatten_cells without the cell coordinates and blocks."""
    return flatten_cells(cells).select(*SHEET_KEY, "pos", "token")


def sheet_headers(token_stream: DataFrame, with_columns: bool = False) -> DataFrame:
    """Title and the two column dates of each sheet with at least one token;
    with_columns adds date1_col and date2_col, the columns the dates stand in.

    The first three tokens are read with lead() in the sheet's own sorted
    partition, so no new shuffle is needed. The first date decides the date
    format (see functions.dates); status is 'short' below three tokens, 'bad
    date' when a date does not parse, else 'ok'; date1 and date2 are set only
    when status is 'ok'.
    """
    w = Window.partitionBy(*SHEET_KEY).orderBy("pos")
    head = (
        token_stream.where(F.col("pos") < 3)
        .select(*SHEET_KEY, "pos", F.col("token").alias("title"),
                F.lead("token", 1).over(w).alias("date1_text"),
                F.lead("token", 2).over(w).alias("date2_text"),
                *[F.lead("col", i).over(w).alias(f"date{i}_col") for i in (1, 2) if with_columns])
        .where(F.col("pos") == 0)
    )
    head = with_period_dates(head, "date1_text", "date2_text", "_d1", "_d2")
    status = (F.when(F.col("date2_text").isNull(), F.lit("short"))
              .when(F.col("_d1").isNull() | F.col("_d2").isNull(), F.lit("bad date"))
              .otherwise(F.lit("ok")))
    head = head.withColumn("status", status)
    ok = F.col("status") == "ok"
    return head.select(
        *SHEET_KEY, "title", "date1_text", "date2_text",
        F.when(ok, F.col("_d1")).alias("date1"), F.when(ok, F.col("_d2")).alias("date2"),
        "status", *[f"date{i}_col" for i in (1, 2) if with_columns],
    )


def normalize_labels(cells: DataFrame) -> DataFrame:
    """The matching form of every distinct non-NULL cell text."""
    texts = cells.select("text").where(F.col("text").isNotNull()).distinct()
    return texts.select("text", normalize_label("text").alias("label_norm"))


def amount_tokens(cells: DataFrame) -> DataFrame:
    """Every distinct token with the scan's verdict (is_amount) and the
    number it loads as (amount); the two grammars disagree on purpose."""
    toks = cells.where(F.col("text").isNotNull()).select(trim_ws("text").alias("token")).distinct()
    return toks.select("token", is_amount_token("token").alias("is_amount"),
                       parse_amount("token").alias("amount"))


def statement_type(sheet: str = "sheet") -> F.Column:
    """'Assets', 'Liabilities' or 'IncomeStatement' for statement sheets,
    whatever the spacing and case and with or without 'Consolidated'."""
    squeezed = F.upper(F.replace(F.col(sheet), F.lit(" "), F.lit("")))
    base = F.regexp_replace(squeezed, "^CONSOLIDATED", "")
    out = None
    for name in STATEMENT_TYPES:
        out = (F.when(base == name.upper(), F.lit(name)) if out is None
               else out.when(base == name.upper(), F.lit(name)))
    return out


def row_labels(token_stream: DataFrame) -> DataFrame:
    """Body tokens of statement sheets that can be labels: not amounts and
    with a non-empty normal form. Columns stype, label_norm."""
    return (
        token_stream.where(F.col("pos") >= 3)
        .select(statement_type().alias("stype"), "token")
        .where(F.col("stype").isNotNull() & ~is_amount_token("token"))
        .select("stype", normalize_label("token").alias("label_norm"))
        .where(F.col("label_norm") != "")
    )


def frequent_row_labels(token_stream: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent row labels per statement type, ties by label.

    Counting aggregates partially before its shuffle; the rank filter keeps
    k rows per type on each task before the final ranking.
    """
    counts = row_labels(token_stream).groupBy("stype", "label_norm").agg(F.count("*").alias("occurrences"))
    w = Window.partitionBy("stype").orderBy(F.desc("occurrences"), F.asc("label_norm"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("stype", "rank", "label_norm", "occurrences")
    )


def frequent_row_labels_approx(token_stream: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Estimates of the k most frequent row labels per statement type, from
    a summary of at most `tracked` labels a type."""
    top = F.expr(f"approx_top_k(label_norm, {k}, {tracked})")
    return (
        row_labels(token_stream).groupBy("stype").agg(top.alias("top")).select("stype", F.inline("top"))
        .select("stype", F.col("item").alias("label_norm"), F.col("count").alias("occurrences"))
    )


def row_block() -> F.Column:
    """place: the sheet and the block of rows a cell stands in."""
    return F.struct("sheet", (F.col("row") / F.lit(ROWS_PER_BLOCK)).cast("int").alias("block")).alias("place")


def content_blocks(cells: DataFrame) -> DataFrame:
    """(file_id, place, content): the distinct cells of each block of rows,
    sorted, in one row."""
    blocks = cells.where(F.col("file_id").isNotNull()).groupBy("file_id", row_block()).agg(
        F.sort_array(F.collect_list(F.struct("row", "col", "kind", "text"))).alias("_all"))

    def distinct(every: F.Column) -> F.Column:
        return F.filter(every, lambda cell, i: (i == 0) | ~cell.eqNullSafe(F.get(every, i - 1)))

    return blocks.select("file_id", "place", let(F.col("_all"), distinct).alias("content"))


def content_fingerprints(blocks: DataFrame) -> DataFrame:
    """(file_id, cells, h1, h2): an order-free fingerprint of the content
    blocks of each file.

    h1 and h2 are sums of two independent 64-bit hashes over the blocks, kept
    as exact decimals, so equal contents give equal fingerprints and
    different ones collide with negligible probability. Each part is an
    ordinary partial aggregate: no file's cells are gathered in one place.
    """
    # A hash skips NULLs, so where they stand counts too.
    cols = ["place", "content", F.transform("content", lambda c: c["text"].isNull())]
    hashed = blocks.select("file_id", F.size("content").alias("n"), F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("second"), *cols).alias("h2"))
    return hashed.groupBy("file_id").agg(
        F.sum("n").alias("cells"), *[F.sum(F.col(h).cast("decimal(20,0)")).alias(h) for h in ("h1", "h2")])


def identical_workbooks(report_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Files whose cell content repeats another file's exactly.

    Files with equal fingerprints are candidates; the first received (then
    the smallest file_id) is the original, and the others count as copies
    once every block of cells has been found in it. The cells are shuffled
    once; after that, only those of candidates move.
    """
    blocks = content_blocks(cells)
    fp = content_fingerprints(blocks).join(
        report_files.select("file_id", "file_name", "received_at"), "file_id")
    key = ["cells", "h1", "h2"]
    groups = fp.groupBy(*key).agg(
        F.count("*").alias("_n"),
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("original"))
    alike = fp.join(groups.where(F.col("_n") > 1), key)

    # Joined to the blocks' keys first, the candidates meet each block where it is.
    places = cells.select("file_id", row_block()).distinct()
    content = blocks.join(places.join(alike.select("file_id", "original", "cells"), "file_id"), ["file_id", "place"])
    source = content.where("file_id = original").select("original", "place", F.col("content").alias("source"))
    copies = (
        content.where("file_id <> original").join(source, ["original", "place"]).where(F.col("content") == F.col("source"))
        .groupBy("file_id", "original", "cells").agg(F.sum(F.size("content")).alias("_same")).where("_same = cells")
    )
    confirmed = copies.select("file_id").union(copies.select("original")).distinct()
    return alike.join(confirmed, "file_id", "left_semi").select(
        "file_id", "file_name", "received_at", "original", (F.col("file_id") == F.col("original")).alias("is_original"))


def header_period_mismatch(report_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Sheets whose first header date is not the end of the quarter named
    in the file name: a stale template or a wrong file name."""
    parts = report_name_parts("file_name")
    named = report_files.where(parts["matches"]).select(
        "file_id", "file_name", quarter_end(parts["year"], parts["quarter"]).alias("expected"))
    return (
        headers.where(F.col("status") == "ok")
        .join(named, "file_id")
        .where(F.col("date1") != F.col("expected"))
        .select("file_id", "file_name", "sheet", "expected", "date1")
    )
