"""Reference DuckDB statements that the tests use to verify job results.

Each is stored in the `sql` folder of its job's package and reads the source tables by their declared names.
They follow the definitions literally and are not designed to scale. `${name}` inlines another statement.
"""

import re
from pathlib import Path

from fareline.catalog import get_all_jobs

PACKAGE_FOLDER = Path(__file__).parent


def read_statements(*folders: Path) -> dict[str, str]:
    """Return the SQL statements under `folders` by name, with `${name}` references expanded."""
    templates = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.glob("*/sql/*.sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in sorted(templates)}


def get_job_statements() -> dict[str, str]:
    """Return the reference statement for each job whose result can be expressed exactly in SQL."""
    jobs = get_all_jobs()
    return {
        name: sql
        for name, sql in read_statements(PACKAGE_FOLDER).items()
        if name in jobs
    }
