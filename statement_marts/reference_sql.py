"""Reference SQL (DuckDB dialect) that states what some queries return.

Each query with such a statement has a '<name>.sql' file beside its code.
A file may start with a '-- needs: a, b' line naming other statements it
reads as relations; they are put in front of it as common table
expressions. The statements read the input tables under their own names
(staging_facts, report_files, ...), and the tests compare each Spark query
with its statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(_files())


def _parts(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    m = re.match(r"--\s*needs:\s*(.*)\n", text)
    needs = [n.strip() for n in m.group(1).split(",")] if m else []
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return needs, body.strip().rstrip(";")


def statement(name: str) -> str:
    """The self-contained statement for one query."""
    needs, body = _parts(name)
    ordered: list[str] = []

    def visit(n: str) -> None:
        for d in _parts(n)[0]:
            visit(d)
        if n not in ordered:
            ordered.append(n)

    for n in needs:
        visit(n)
    if not ordered:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_strip_order(_parts(n)[1])}\n)" for n in ordered)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_order(body: str) -> str:
    return re.sub(r"\s+ORDER BY [^)]*$", "", body)
