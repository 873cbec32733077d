"""Reference implementations of the entry points in DuckDB SQL.

They are written for clarity rather than scale and share no logic with the Spark code, which is tested
against them. A statement reads the input tables as views and declares dependencies on other statements
in a first line of the form ``-- uses: a, b``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved


def statement(name: str, raw_rows: str | None = None) -> str:
    """Return the SQL statement ``name`` with its dependencies inlined as CTEs.

    ``raw_rows`` names a statement to use as the models' input instead of the raw table.
    """
    ctes = {}
    if raw_rows:
        ctes = _resolve_dependencies(raw_rows, {}) | {
            "raw_rows": f"SELECT * FROM {raw_rows}\n"
        }
    ctes = _resolve_dependencies(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
