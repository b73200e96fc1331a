"""Reference SQL defining each job's output, kept in the ``sql`` folder next to the job's code.

The statements use the DuckDB dialect and read the raw tables by their dataset names. They specify
the expected results without optimizing for scale, and the tests compare the Spark jobs with them.
A ``{{name}}`` placeholder inlines another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql_template(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )


def load_sql_definition(name: str) -> str:
    """Load the fully expanded SQL for a job or a shared subquery."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def get_definition_names() -> set[str]:
    return set(_SQL_FILES)
