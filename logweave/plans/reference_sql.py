"""DuckDB reference SQL for the jobs, one ``.sql`` file per job in ``plans/sql``.

The SQL works from the stored tables registered as views under their names
and serves as an independent statement of what each job returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
