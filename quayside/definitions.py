"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each ``.sql`` file in this package is stored next to the job it defines and is named after it. The
SQL favors readability over performance, and the tests validate every job against it. A directive
such as ``-- uses: silver_prices`` includes other files as common table expressions (CTEs).
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load(*extra_folders: Path) -> dict[str, str]:
    """Load all definitions, keyed by name, as queries that depend only on the raw tables."""
    folders = (Path(__file__).parent, *extra_folders)
    queries = {
        p.stem: p.read_text("utf-8")
        for folder in folders
        for p in folder.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(cte for dep in deps for cte in (*resolve_deps(dep), dep))
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(f"{dep} AS (\n{queries[dep]})" for dep in resolve_deps(name))
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_query(name) for name in queries}
