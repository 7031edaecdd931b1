"""Reference SQL for the reports, written for DuckDB over the recorded tables.

Each ``sql/<name>.sql`` file states in plain SQL what the report of the
same name returns, with the recorded tables as views under their own
names. Shared cleaning steps live in ``sql/common/*.sql`` as named CTEs; a
report's SQL names the ones it needs on its first line (``-- uses: a, b``)
and they are prepended as a ``WITH`` clause. The tests compare each report
with its reference SQL.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("tillroll.plans") / "sql"


def _common(name: str) -> str:
    return (_SQL / "common" / f"{name}.sql").read_text()


def expand(text: str) -> str:
    """A report's SQL with the shared CTEs it names prepended."""
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    ctes = ",\n".join(f"{n} AS (\n{_common(n).strip()}\n)" for n in names)
    body = "\n".join(text.splitlines()[1:]).strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL."""
    out = {}
    for entry in sorted(_SQL.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text())
    return out
