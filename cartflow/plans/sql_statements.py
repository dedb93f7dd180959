"""SQL beside the jobs: one ``<query>.sql`` file per job whose result SQL can state.

The files are written for DuckDB over the same tables, registered as views
under their names, and serve as an independent statement of what each job
returns.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_statements(folder: Path = HERE) -> dict[str, str]:
    """``{query name: SQL}`` for every ``.sql`` file in ``folder``."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
