"""Reference implementations of the queries in DuckDB SQL. The tests validate the Spark jobs against them.

Statements favor clarity over performance: one may compare all pairs where the Spark job uses a grid index. Each is
stored in a file named after its query and can use the views in `shared/`, other statements and the macros below.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_MACROS = {
    "known": "(CASE WHEN {0} NOT IN ('N/A', 'NaN', '') THEN {0} END)",
    "as_number": "(CASE WHEN isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END)",
    "as_integer": "(CASE WHEN regexp_full_match({0}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({0} AS INTEGER) END)",
    "json_number": "(CASE WHEN json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({0} AS DOUBLE) END)",
    "floor_to": "(CAST(floor(({0}) / {1}) AS BIGINT) * {1})",
    "iso_text": "replace(strftime({0}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')",
    "haversine_km": (
        "(CASE WHEN {0} + {1} + {2} + {3} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, abs("
        "pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))) END)"
    ),
    "continent_of": (
        "(SELECT arg_min_null(z.zone, z.ord) FROM zone_boxes z"
        " WHERE {1} BETWEEN z.tl_x AND z.br_x AND {0} BETWEEN z.br_y AND z.tl_y)"
    ),
    "legacy_continent_of": (
        "(SELECT arg_min_null(z.zone, z.first_ord) FROM legacy_zone_boxes z"
        " WHERE {0} BETWEEN z.tl_x AND z.br_x AND {1} BETWEEN z.br_y AND z.tl_y)"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")


def list_statement_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return _list_sql_names(files(__name__))


def render_statement(query: str) -> str:
    """Render self-contained SQL for a query. Input tables must be registered under their own names."""
    return _inline_views(_read(f"{query}.sql"))


def render_shared_view(name: str) -> str:
    """Render self-contained SQL for a shared view."""
    return _inline_views(_read(f"shared/{name}.sql"))


def _inline_views(sql: str) -> str:
    expanded = _expand_macros(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{body}\n)"
        for name, body in _resolve_view_dependencies(expanded).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{expanded}\n)" if ctes else expanded


def _list_sql_names(folder: Traversable) -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    )


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8").strip()


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(*map(str.strip, match[2].split(","))),
        sql,
    )


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively collect the shared views and statements that `sql` references, in dependency order."""
    paths = {name: f"{name}.sql" for name in list_statement_names()}
    paths |= {
        name: f"shared/{name}.sql"
        for name in _list_sql_names(files(__name__) / "shared")
    }
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in paths:
            body = _expand_macros(_read(paths[name]))
            views |= _resolve_view_dependencies(body) | {name: body}
    return views
