"""Reference query definitions in DuckDB SQL, used to test the Spark jobs.

Each definition lives in ``sql/<name>.sql`` in its job's package and is written for clarity rather
than scale. It may reference the ``raw_<entity>`` tables, any other definition, and the following
CTEs, which are generated from the entity list:

* ``typed_<entity>``: the typed rows; ``read_<entity>`` adds the raw row as ``delivered``.
* ``current_<entity>``: the latest row per key, with ties broken by attributes in ascending order.
* ``entity_rows``: the union of all entities' rows, with their column values as lists.
"""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from cartlake.entities import INGESTION_DATE, ENTITIES, Entity

# SQL templates that cast raw strings to each type; "$" is the placeholder for the source column.
_IS_NUMBER_SQL = r"regexp_full_match($, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')"
_TIME_OF_DAY_PATTERN = r"[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}"
_IS_TIMESTAMP_SQL = rf"regexp_full_match($, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({_TIME_OF_DAY_PATTERN})? *') AND trim($) >= '0001'"
_INTEGER_PART_SQL = r"regexp_replace(trim($), '^([+-]?)([0-9]*).*', '\10\2')"
_MONEY_CAST_SQL = "TRY_CAST(TRY_CAST($ AS DECIMAL(18, 2)) AS DECIMAL(12, 2))"
_CAST_SQL_BY_TYPE = {
    "string": "$",
    "int": f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_INTEGER_PART_SQL} AS INTEGER) END",
    "bigint": f"CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_INTEGER_PART_SQL} AS BIGINT) END",
    "double": f"CASE WHEN {_IS_NUMBER_SQL} AND isfinite(TRY_CAST($ AS DOUBLE)) THEN TRY_CAST($ AS DOUBLE) END",
    "decimal(12,2)": f"CASE WHEN {_IS_NUMBER_SQL} THEN {_MONEY_CAST_SQL} END",
    "timestamp_ntz": f"CASE WHEN {_IS_TIMESTAMP_SQL} THEN TRY_CAST(trim($) AS TIMESTAMP) END",
}


def _read(entity: Entity) -> str:
    cast_exprs = (
        f"{_CAST_SQL_BY_TYPE[column_type.sql_type].replace('$', raw_name)} AS {typed_name}"
        for typed_name, (raw_name, column_type) in zip(
            entity.typed_names, entity.columns.items()
        )
    )
    return f"SELECT {INGESTION_DATE}, {', '.join(cast_exprs)}, delivered FROM raw_{entity.name} delivered"


def _current_rows_sql(entity: Entity) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in entity.key)
    order_by = ", ".join([f"{INGESTION_DATE} DESC", *entity.attributes])
    is_latest = f"row_number() OVER (PARTITION BY {', '.join(entity.key)} ORDER BY {order_by}) = 1"
    return f"SELECT * FROM typed_{entity.name} WHERE {key_not_null} QUALIFY {is_latest}"


def _entity_rows_sql(entity: Entity) -> str:
    def to_varchar_list(columns: Iterable[str]) -> str:
        return f"[{', '.join(f'{name}::VARCHAR' for name in columns)}]::VARCHAR[]"

    return f"""SELECT '{entity.name}' AS entity, {INGESTION_DATE}, {to_varchar_list(entity.key)} AS key,
        {list(entity.columns)} AS column_names, {to_varchar_list(entity.typed_names)} AS typed_values,
        {to_varchar_list(f"delivered.{name}" for name in entity.columns)} AS raw_values,
        dense_rank() OVER (ORDER BY {", ".join(entity.attributes)}) AS content_rank
        FROM read_{entity.name}"""


@cache
def _build_sql_definitions() -> dict[str, str]:
    definitions = {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    for name, entity in ENTITIES.items():
        definitions[f"read_{name}"] = _read(entity)
        definitions[f"typed_{name}"] = f"SELECT * EXCLUDE (delivered) FROM read_{name}"
        if entity.key:
            definitions[f"current_{name}"] = _current_rows_sql(entity)
    return definitions | {
        "entity_rows": "\nUNION ALL ".join(map(_entity_rows_sql, ENTITIES.values()))
    }


def has_definition(name: str) -> bool:
    return name in _build_sql_definitions()


def build_standalone_sql(sql: str) -> str:
    """Return ``sql`` as a single statement, with the definitions it depends on prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query_sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query_sql):
            if name in _build_sql_definitions() and name not in dependencies:
                collect_dependencies(_build_sql_definitions()[name])
                dependencies[name] = _build_sql_definitions()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{body}\n)"
        for name, body in {**dependencies, "answer": sql}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM answer"


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL as a statement that depends only on the ``raw_<entity>`` tables."""
    return build_standalone_sql(_build_sql_definitions()[name])
