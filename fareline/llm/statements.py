"""DuckDB reference queries for the corpus jobs that can be fully expressed in SQL. Tests compare job output to them."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text("utf-8")
NEAR_DUPLICATE_COMPONENTS_SQL = (_SQL_DIR / "near_duplicate_components.sql").read_text(
    "utf-8"
)
