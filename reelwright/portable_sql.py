"""Reference implementations of the jobs in DuckDB SQL, for the default run day.

Each ``sql/<name>.sql`` file next to the plans is a single SELECT over the raw tables and other such files, which
it references as tables. The queries favour readability over speed; the tests compare job output against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


@cache
def select_text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8").strip()


def get_dependencies(name: str) -> list[str]:
    """Return the names of the SQL files that the given query references directly."""
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", select_text(name)))
        & _SQL_FILES.keys()
    )


def build_query(name: str) -> str:
    """Build a self-contained query over the raw tables, with all transitive dependencies included as CTEs."""
    graph, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        if query_name not in graph:
            graph[query_name] = get_dependencies(query_name)
            pending.extend(graph[query_name])
    ctes = (
        f"{query_name} AS MATERIALIZED (\n{select_text(query_name)}\n)"
        for query_name in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
