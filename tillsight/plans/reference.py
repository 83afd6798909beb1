"""Reference SQL for DuckDB that states what several queries return.

Each ``sql/<query>.sql`` file is the final SELECT of one query. It reads the
common cleaning steps of ``sql/clean_lines.sql`` as named subqueries, so the
cleaning rules are written once. The texts run over DuckDB views named after
the tables (``pos_lines``, ``cashier_roster``, ``bill_payments``,
``catalog_entries``) and serve as an independent statement of the expected
results in tests.
"""

from __future__ import annotations

from pathlib import Path

from tillsight.settings import DEFAULT_CASHIER, DEFAULT_ZONE

SQL_DIR = Path(__file__).with_name("sql")

# Unicode white space as Python's str.strip sees it, as an RE2 class.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _fill(text: str, cashier: str, zone: str) -> str:
    return text.replace("{WS}", WHITE_SPACE_CLASS).replace("{CASHIER}", cashier).replace("{ZONE}", zone)


def reference_query(name: str, cashier: str = DEFAULT_CASHIER, zone: str = DEFAULT_ZONE) -> str:
    """Complete DuckDB SQL for one query."""
    shared = (SQL_DIR / "clean_lines.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    body = (SQL_DIR / f"{name}.sql").read_text()
    return _fill(f"WITH\n{shared}\nSELECT * FROM (\n{body}\n)", cashier, zone)


def reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {
        p.stem: reference_query(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem != "clean_lines"
    }
