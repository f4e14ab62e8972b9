"""Reference SQL for DuckDB stating what a query returns, used to test the Spark jobs.

Each query's SQL is its own file in ``panelmart/sql``, named after the query, and
reads the raw tables as views named after them (``supply_obs``, ``area_codes``,
``population_wide``, ``name_overrides``, ``weight_scenarios``). Files may begin
with ``-- requires: <name>`` lines naming shared common table expressions
(files starting with ``_``), which are prepended in order as one ``WITH`` list.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _parts(text: str) -> tuple[list[str], str]:
    requires, body = [], []
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            requires += [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
        else:
            body.append(line)
    return requires, "\n".join(body).strip()


def _expand(name: str, seen: list[str]) -> None:
    requires, _ = _parts((SQL_DIR / f"{name}.sql").read_text())
    for r in requires:
        if r not in seen:
            _expand(r, seen)
            seen.append(r)


def oracle(name: str) -> str:
    """The full SQL of one query, shared expressions included."""
    requires, body = _parts((SQL_DIR / f"{name}.sql").read_text())
    order: list[str] = []
    _expand(name, order)
    if not order:
        return body
    ctes = ",\n".join(_parts((SQL_DIR / f"{c}.sql").read_text())[1] for c in order)
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL."""
    return {p.stem: oracle(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
