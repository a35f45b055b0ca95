"""DuckDB reference SQL of the jobs whose result plain SQL can state. Each
file in `sql/` is named after the job it checks and reads the tables as
views under their own names."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
