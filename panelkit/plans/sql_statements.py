"""Independent SQL statements of what the jobs return, for cross-checking.

Each file in ``sql/`` is named after the job it restates and reads the
stored tables under their own names (``indicator_values``, ``geo_units``,
and so on). They are written for DuckDB and serve as tests: running one over
the same tables must give the job's rows.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the package."""
    folder = resources.files("panelkit.plans").joinpath("sql")
    return {
        f.name[:-4]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
