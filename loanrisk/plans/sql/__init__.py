"""Independent DuckDB SQL reference queries that the tests use to verify each plan's output.

Each file is named after its plan. ``${name}`` expands to the query in another file. Files
prefixed with an underscore are only used as such fragments.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def build_plan_sql(name: str) -> str:
    """Return a plan's fully expanded SQL, which queries views named after the input tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{build_plan_sql(match[1])})", template
    )
