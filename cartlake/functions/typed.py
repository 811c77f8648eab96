"""Safe casts for raw strings: malformed or out-of-range values become null.

Spark's built-in casts are too permissive for source data (they accept ``1d``, ``NaN``, ``2024`` and
timestamps with a time zone) and differ between ANSI and legacy mode, so a regex guards each cast.
"""

from dataclasses import dataclass


def _full_match_sql(pattern: str) -> str:
    """Build a SQL predicate that checks ``$text`` fully matches ``pattern``, ignoring surrounding spaces."""
    return rf"$text RLIKE r'\A *+{pattern} *+\z'"


_IS_NUMBER = _full_match_sql(r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)")
_HAS_INTEGER_PART = _full_match_sql(r"[+-]?+[0-9]++\.?+[0-9]*+")
_IS_TIMESTAMP = _full_match_sql(
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?+"
)

# Truncate the fractional part as a string: casting via double would lose precision on large values.
_INTEGER_CAST_SQL = f"""CASE WHEN {_HAS_INTEGER_PART} THEN try_cast(substring_index($text, '.', 1) AS $type)
                  WHEN {_IS_NUMBER} THEN 0 END"""

# Only a number of more than 308 digits can overflow a double, so shorter ones are parsed just once.
_IS_FINITE = (
    "(octet_length($text) <= 308 OR abs(try_cast($text AS double)) < double('inf'))"
)


@dataclass(frozen=True)
class ColumnType:
    """A Spark SQL type and the SQL template that casts ``$text`` to that ``$type``."""

    sql_type: str
    rule: str

    def read(self, column: str) -> str:
        """Return the SQL expression that casts a string column to this type."""
        return self.rule.replace("$type", self.sql_type).replace("$text", column)


def _cast_if(condition: str) -> str:
    return f"IF({condition}, try_cast($text AS $type), NULL)"


TEXT = ColumnType("string", "$text")
INT = ColumnType("int", _INTEGER_CAST_SQL)
BIGINT = ColumnType("bigint", _INTEGER_CAST_SQL)
DOUBLE = ColumnType("double", _cast_if(f"{_IS_NUMBER} AND {_IS_FINITE}"))
MONEY = ColumnType("decimal(12,2)", _cast_if(_IS_NUMBER))
TIMESTAMP = ColumnType("timestamp_ntz", _cast_if(_IS_TIMESTAMP))
