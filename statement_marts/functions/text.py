"""Column functions for the text found in statement sheets and file names.

Everything here is a plain Spark Column expression, so it runs inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters Python's str.strip() and str.split() treat as
# whitespace: ASCII controls, the separators U+001C..U+001F, NEL, no-break
# space and the Unicode space separators. WS_CLASS is the same set as a
# regular expression class with \x{..} escapes, which both Java regular
# expressions and RE2 (DuckDB) accept.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WS_CLASS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# Unicode White_Space lacks U+001C..U+001F, which Python also splits on; they
# are mapped to spaces before (?U)\s is used.
_SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"

# An amount token, with ASCII spaces and commas anywhere: an optional leading
# minus, then digits, optionally inside one pair of parentheses.
AMOUNT_TOKEN_RE = r"^[ ,]*+(-[ ,]*+)?([0-9][0-9 ,]*+|\([ ,]*+[0-9][0-9 ,]*+\)[ ,]*+)$"

# The plain decimal number grammar accepted when an amount text is loaded.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A report file name: bank, quarter digit, four-digit year, ".xlsx". The lazy
# first group keeps a bank name that itself holds a capital Q whole.
REPORT_NAME_RE = r"^(.+?)Q([1-4])([0-9]{4})[.]xlsx$"

# The ten standard indicator names the marts know.
STANDARD_INDICATORS = (
    "InstitutionsLoans",
    "CustomersLoans",
    "TotalAssets",
    "InstitutionsCredit",
    "CustomersCredit",
    "PrivateEquity",
    "TotalLiabilities",
    "NetBankingIncome",
    "OperatingExpenses",
    "NetIncome",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (no-break spaces too)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of Unicode whitespace by one space."""
    unified = F.translate(_col(c), _SEPARATOR_CONTROLS, " " * len(_SEPARATOR_CONTROLS))
    return F.regexp_replace(unified, r"(?U)\s+", " ")


def normalize_label(c: Column | str) -> Column:
    """The matching form of a label or cell text.

    Steps, in order: a NULL becomes ''; strip whitespace and lower-case;
    drop every leading character that is not an ASCII letter or digit (an
    accented initial goes too); delete every '.', then every '+/-', then
    every '±'; collapse whitespace runs to one space; strip again. Inner
    accents, commas and both apostrophe styles stay significant.
    """
    s = F.lower(trim_ws(c))
    s = F.regexp_replace(s, r"^[^a-zA-Z0-9]+", "")
    s = F.replace(s, F.lit("."), F.lit(""))
    s = F.replace(s, F.lit("+/-"), F.lit(""))
    s = F.replace(s, F.lit("±"), F.lit(""))
    return F.coalesce(F.trim(collapse_ws(s)), F.lit(""))


def is_amount_token(c: Column | str) -> Column:
    """Whether a trimmed token reads as an amount when scanning a sheet.

    ASCII spaces and commas are removed, then one leading '-', then one pair
    of enclosing parentheses; what is left must be ASCII digits. So '1 234',
    '- 1 234', '1,234', '(12)' and '-(12)' are amounts, while '(-12)',
    '12.5', '+5', '-' and texts holding no-break spaces are not.
    """
    return F.coalesce(_col(c).rlike(AMOUNT_TOKEN_RE), F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """The number an amount text loads as.

    All whitespace is removed; a plain decimal number (optional sign,
    optional fraction and exponent) is cast to double and anything else,
    NULL included, loads as 0.0. The scan and the load use different
    grammars on purpose: '1,200' and '(5)' are taken as amounts by the scan
    but load as 0; loaded facts keep that behaviour.
    """
    squeezed = F.regexp_replace(_col(c), f"{WS_CLASS}+", "")
    number = squeezed.try_cast("double")
    return F.when(squeezed.rlike(NUMBER_RE), number).otherwise(F.lit(0.0))


def rule_key(file_name: Column | str) -> Column:
    """The rule file key of a report: its first three characters."""
    return F.substring(_col(file_name), 1, 3)


def bank_from_file_name(file_name: Column | str) -> Column:
    """The bank name as the loader derives it: text before the first capital
    'Q', or the whole name when there is none ('AbQcdQ12020.xlsx' -> 'Ab')."""
    return F.substring_index(_col(file_name), "Q", 1)


def report_name_parts(file_name: Column | str) -> dict[str, Column]:
    """Bank, quarter and year parsed from '<Bank>Q<n><yyyy>.xlsx'.

    'matches' is false for other names; the other parts are then NULL.
    """
    fn = _col(file_name)
    ok = F.coalesce(fn.rlike(REPORT_NAME_RE), F.lit(False))
    return {
        "matches": ok,
        "bank": F.when(ok, F.regexp_extract(fn, REPORT_NAME_RE, 1)),
        "quarter": F.when(ok, F.regexp_extract(fn, REPORT_NAME_RE, 2).cast("int")),
        "year": F.when(ok, F.regexp_extract(fn, REPORT_NAME_RE, 3).cast("int")),
    }


def entity_folder(path: Column | str) -> Column:
    """The entity that a delivery folder 'entity=<code>' names, else NULL."""
    return F.when(_col(path).contains("/entity="), F.regexp_extract(_col(path), "/entity=([^/]*)/", 1))


def quarter_end(year: Column, quarter: Column) -> Column:
    """Last day of a calendar quarter."""
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
