"""Reference DuckDB SQL for each query, used to validate results on data that fits on a single machine.

Each statement is stored in the `sql` directory next to the query's code and named after the query.
A `-- uses: a, b` directive on the first line declares the statements it depends on, and `${name}`
is replaced with the expression in the file of that name.
"""

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def has_portable_sql(name: str) -> bool:
    """Return whether the query has a reference SQL statement. Estimates, models and recommendations do not."""
    return name in _load_statements()


def portable_sql(name: str) -> str:
    """Build a self-contained SQL statement that runs against the exported tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: _load_statements()[match[1]],
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
