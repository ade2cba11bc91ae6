"""Reference SQL of the jobs, for checking them with an independent engine (DuckDB).

Each job with a statement has `sql/<job>.sql`, written over the five export
tables registered as views under their names. A first comment line
`-- uses: a, b` names other statements of the folder it reads as tables;
they are prepended as common table expressions.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        m = re.match(r"^--\s*uses:\s*(.*)$", line)
        if m:
            uses += [u.strip() for u in m.group(1).split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete statement of a job, its inputs inlined as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        uses, _ = _read(n)
        for u in uses:
            if u not in order:
                visit(u)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    if not ctes:
        return body
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body}\n)"
