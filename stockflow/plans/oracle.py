"""Reference SQL for DuckDB, used as an independent test of the Spark queries.

Each ``sql/<name>.sql`` file states one query over the landed tables, or
over earlier named queries.  A file names the queries it builds on in a
first line ``-- uses: a, b``; :func:`reference_sql` inlines those as common
table expressions so that every statement runs on the landed tables alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for u in uses:
        if u not in seen:
            _order(u, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained statement for ``name``."""
    chain: list[str] = []
    _order(name, chain)
    parts = [f"{dep} AS (\n{_read(dep)[1].strip().rstrip(';')}\n)" for dep in chain[:-1]]
    body = _read(name)[1].strip().rstrip(";")
    if not parts:
        return body
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- uses:")]
    body = "\n".join(lines).strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(parts) + "\n" + body


def reference_sql() -> dict[str, str]:
    """Every available reference statement, by query name."""
    if not SQL_DIR.exists():
        return {}
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
