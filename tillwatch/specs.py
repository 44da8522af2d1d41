"""Reference SQL specs that define the expected query results.

Each package keeps its specs in its `sql` directory, in the DuckDB dialect. They favour clarity and ignore
data skew, so they serve as an independent check on the distributed plans. `$name` is a placeholder for the
result of another spec.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_SQL_FILES)


def load_spec_sql(name: str) -> str:
    """Return the SQL for the named spec, with its dependencies inlined as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_spec_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
