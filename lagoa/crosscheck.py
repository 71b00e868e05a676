"""Independent reference queries for the jobs, in DuckDB SQL over the input datasets.

The queries are in each package's `duckdb/` folder and favour readability over speed. A file can
declare dependencies on other files with a line such as `-- uses: silver_rows, dim_geo`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_duckdb_statements() -> set[str]:
    return set(_find_sql_files())


def build_duckdb_statement(name: str) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH\n" + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/duckdb/*.sql")}
