"""Header date parsing and calendar parts.

Statement headers carry two dates as text in one of several styles. The style
is not declared anywhere, so it is inferred per sheet from the first date:
the first format in DATE_FORMATS that parses it completely is applied to
both dates. yyyy is exactly four digits, yy means 20yy, and day and month
may have one or two digits. The parser is strict, so an impossible date
(31 June) does not parse.

Each text is classified by its shape (digits written as 9, letters as a),
which a fixed table maps to the formats that shape allows; the text is then
read strictly. This keeps the expression to a handful of calls
per text, however many formats there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.functions.text import trim_ws

# Formats in the order they are tried on the first header date.
DATE_FORMATS = [
    "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy", "d/M/yyyy", "M.d.yyyy", "d.M.yyyy", "M-d-yyyy", "d-M-yyyy",
    "M/d/yy", "d/M/yy", "M.d.yy", "d.M.yy", "M-d-yy", "d-M-yy",
    "d MMM yyyy",
]

def _signatures() -> dict[str, tuple[str, str | None]]:
    """Shape signature (digits as 9, letters as a) -> (first format, second
    format). Numeric day/month shapes read month first, then day first,
    as in DATE_FORMATS; other shapes have one format."""
    one_or_two = ("9", "99")
    table: dict[str, tuple[str, str | None]] = {}
    for m in one_or_two:
        for d in one_or_two:
            table[f"9999-{m}-{d}"] = ("yyyy-M-d", None)
            for hh in one_or_two:
                for mi in one_or_two:
                    for ss in one_or_two:
                        table[f"9999-{m}-{d} {hh}:{mi}:{ss}"] = ("yyyy-M-d H:m:s", None)
            for sep in "/.-":
                for year, pattern in (("9999", "yyyy"), ("99", "yy")):
                    table[f"{m}{sep}{d}{sep}{year}"] = (f"M{sep}d{sep}{pattern}", f"d{sep}M{sep}{pattern}")
    for d in one_or_two:
        table[f"{d} aaa 9999"] = ("d MMM yyyy", None)
    return table


_FORMATS_BY_SIGNATURE = _signatures()


def _formats(text: Column) -> Column:
    """struct(first, second): the formats a text's shape allows, or NULL."""
    signature = F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "a")
    table = F.create_map(*[
        item for sig, (p1, p2) in _FORMATS_BY_SIGNATURE.items()
        for item in (F.lit(sig), F.struct(F.lit(p1).alias("first"), F.lit(p2).cast("string").alias("second")))
    ])
    return F.try_element_at(table, signature)


def _parse(text: Column, pattern: Column) -> Column:
    """The date of a text whose shape allows the pattern; NULL if there is no such day.

    Numeric dates are put in the order of ISO dates and cast. Spark builds a
    parser anew for each row whose pattern is not a constant.
    """
    def read(x: Column) -> Column:
        text, pattern = x["text"], x["pattern"]
        part = F.split(text, "[/.-]")
        year = F.when(F.length(part[2]) == 2, F.concat(F.lit("20"), part[2])).otherwise(part[2])
        month_first = F.startswith(pattern, F.lit("M"))
        iso = F.concat_ws("-", year, F.when(month_first, part[0]).otherwise(part[1]), F.when(month_first, part[1]).otherwise(part[0]))
        return (F.when(pattern == "d MMM yyyy", F.call_function("try_to_date", text, F.lit("d MMM yyyy")))
                .when(F.startswith(pattern, F.lit("y")), text.try_cast("timestamp_ntz").cast("date"))
                .when(pattern.isNotNull(), iso.try_cast("date")))

    return let(F.struct(text.alias("text"), pattern.alias("pattern")), read)


def with_period_dates(df: DataFrame, date1_text: str, date2_text: str,
                      date1: str = "date1", date2: str = "date2") -> DataFrame:
    """Add both header dates of each row: date1 under the first format that
    parses it, date2 under that same format (NULL when it does not parse).

    A text's shape (its characters with digits as 9 and letters as a) picks
    its candidate formats from a fixed table; the strict parser then checks
    the values, so 31/06/2025 does not parse.
    """
    t1, t2 = trim_ws(F.col(date1_text)), trim_ws(F.col(date2_text))
    df = df.withColumns({"__t1": t1, "__t2": t2})
    df = df.withColumns({"__f1": _formats(F.col("__t1")), "__f2": _formats(F.col("__t2"))})
    df = df.withColumn("__m1", _parse(F.col("__t1"), F.col("__f1.first")))
    chosen = F.when(F.col("__m1").isNotNull(), F.col("__f1.first")).otherwise(F.col("__f1.second"))
    df = df.withColumn("__p", chosen)
    df = df.withColumn(date1, F.coalesce(F.col("__m1"), _parse(F.col("__t1"), F.col("__f1.second"))))
    same_shape = F.col("__f2.first") == F.col("__f1.first")
    df = df.withColumn(date2, F.when(F.col(date1).isNotNull() & same_shape, _parse(F.col("__t2"), F.col("__p"))))
    return df.drop("__t1", "__t2", "__f1", "__f2", "__m1", "__p")


def year_month(date: Column | str) -> Column:
    """The yyyymm integer used to partition stored facts by month."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 100 + F.month(d)
