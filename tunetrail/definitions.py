"""Reference SQL that defines each query's expected result, without optimizing for scale.

The statements use the DuckDB dialect and read each table through a view of the same name. The tests
compare each query against its reference SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_query_sql(query: Callable[..., object]) -> str | None:
    """Load ``sql/<query name>.sql`` from the query's package, or return ``None`` if it has no SQL equivalent.

    A ``-- uses: a, b`` line imports shared views from ``plans/sql/views``, and ``${name}`` includes
    another statement from the same folder. Both are expanded in the returned SQL.
    """
    folder = files(query.__module__.rpartition(".")[0]) / "sql"
    return (
        _render_statement(folder, query.__name__)
        if (folder / f"{query.__name__}.sql").is_file()
        else None
    )


def _render_statement(folder: Traversable, name: str) -> str:
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{view} AS (\n{body})"
        for view, body in _resolve_view_dependencies(sql).items()
    )
    sql = _INCLUDE_PATTERN.sub(lambda match: _render_statement(folder, match[1]), sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            body = (
                files("tunetrail.plans") / "sql" / "views" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {name: body}
    return views
