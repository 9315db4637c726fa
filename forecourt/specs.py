"""Reference SQL specs that define the expected query results.

Each package keeps its specs in ``sql/``, in the DuckDB dialect. They are written for clarity rather
than scale, and share no code with the Spark queries that are tested against them.
A file's ``-- uses:`` line lists the other specs it depends on.
"""

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_load_statements()[spec]})" for spec in _dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_spec_names() -> list[str]:
    """Return the sorted names of all specs."""
    return sorted(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    folders = (package / "sql" for package in resources.files(__package__).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def _dependency_order(name: str) -> list[str]:
    """Return the spec's transitive dependencies in topological order, followed by the spec itself."""
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(spec for dep in deps for spec in _dependency_order(dep)), name]
        )
    )
