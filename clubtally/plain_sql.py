"""Reference queries in plain DuckDB SQL, used to cross-check the Spark implementations.

Each statement is stored next to its Spark query as `<query>.sql`. It references tables by name and
may use the common table expressions in `plans/common_terms.sql`.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
COMMON_CTES_PATH = PACKAGE_DIR / "plans" / "common_terms.sql"


def load_sql_queries() -> dict[str, str]:
    """Load every reference query as a complete SQL statement, keyed by query name."""
    return {
        path.stem: with_common_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(PACKAGE_DIR.rglob("*.sql"))
        if path != COMMON_CTES_PATH
    }


def with_common_ctes(sql: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    return f"{COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
