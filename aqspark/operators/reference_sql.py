"""Reference SQL (DuckDB dialect) stating what several operators return.

The shared definitions in ``sql/models.sql`` restate staging, the star
schema and the marts in plain SQL; each ``sql/<name>.sql`` adds the final
SELECT of one result.  Tests run them over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("aqspark.operators") / "sql"


def available() -> list[str]:
    """Names of the results that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "models.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for ``name``."""
    shared = "\n".join(line for line in (_SQL / "models.sql").read_text().splitlines()
                       if not line.startswith("--"))
    tail = (_SQL / f"{name}.sql").read_text()
    # A tail that starts with a comma adds its own definitions to the list.
    sep = "" if tail.lstrip().startswith(",") else "\n"
    return f"WITH {shared.strip()}{sep}{tail}"
