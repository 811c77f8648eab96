"""Upserts with stable surrogate keys, as plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartlake.operators.joins import split_by_keys

FIRST_LOADED = "first_loaded"
LAST_LOADED = "last_loaded"

# Number of hash buckets for key generation. Buckets are numbered independently and their keys interleave.
KEY_BUCKETS = 1 << 16


def with_surrogate_keys(
    df: DataFrame, key_column: str, natural_key: Sequence[str], above: int
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``above``. Keys are not contiguous.

    Keys depend only on the set of natural keys, not on partitioning, so task retries produce the same
    values. No upfront row count is needed.
    """
    key_sql = ", ".join(natural_key)
    offset = (
        f"CAST(row_number() OVER (PARTITION BY _lane ORDER BY {key_sql}) AS bigint) - 1"
    )
    bucketed = df.selectExpr("*", f"pmod(xxhash64({key_sql}), {KEY_BUCKETS}) AS _lane")
    return bucketed.selectExpr(
        *df.columns,
        f"{above + 1}L + ({offset}) * {KEY_BUCKETS} + _lane AS {key_column}",
    )


def encode_as_ids(df: DataFrame, column: str) -> DataFrame:
    """Replace each distinct value of ``column`` with a unique integer id, preserving nulls."""
    rank_in_bucket = (
        f"CAST(dense_rank() OVER (PARTITION BY _lane ORDER BY {column}) AS bigint)"
    )
    id_expr = f"IF({column} IS NULL, NULL, {rank_in_bucket} * {KEY_BUCKETS} + _lane) AS {column}"
    bucketed = df.selectExpr("*", f"pmod(xxhash64({column}), {KEY_BUCKETS}) AS _lane")
    return bucketed.selectExpr(
        *(id_expr if name == column else name for name in df.columns)
    )


def compute_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the ``target`` rows that match a ``source`` row, with their new values in the ``revised`` struct.

    Both sides must have one row per key. Only ``update_columns`` are overwritten, including with null,
    and only if the source row is not older than the target row, so rerunning an old date does not undo
    newer loads. A source row with null ``last_loaded`` overwrites nothing. ``first_loaded`` and
    ``last_loaded`` are extended to cover both rows. ``is_updated`` flags a change in ``update_columns``;
    ``is_revised`` flags any change, including to ``first_loaded`` or ``last_loaded``.
    """
    is_current = f"new.{LAST_LOADED} = greatest(old.{LAST_LOADED}, new.{LAST_LOADED})"
    values = [
        f"IF({is_current}, new.{name}, old.{name}) AS {name}" for name in update_columns
    ]
    values += [f"least(old.{FIRST_LOADED}, new.{FIRST_LOADED}) AS {FIRST_LOADED}"]
    values += [f"greatest(old.{LAST_LOADED}, new.{LAST_LOADED}) AS {LAST_LOADED}"]

    def build_change_condition(columns: Sequence[str]) -> str:
        return " OR ".join(
            ["false", *(f"NOT {name} <=> revised.{name}" for name in columns)]
        )

    target_candidates, _ = split_by_keys(target, source, keys)
    source_candidates, _ = split_by_keys(source, target_candidates, keys)
    matched = target_candidates.alias("old").join(
        source_candidates.alias("new"), list(keys)
    )
    return matched.selectExpr(
        "old.*", f"struct({', '.join(values)}) AS revised"
    ).selectExpr(
        "*",
        f"{build_change_condition(update_columns)} AS is_updated",
        f"{build_change_condition([*update_columns, FIRST_LOADED, LAST_LOADED])} AS is_revised",
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the ``revised`` struct in ``updates`` to matching ``target`` rows, leaving other rows unchanged."""
    revised_columns = updates.schema["revised"].dataType.names
    candidates, unchanged = split_by_keys(target, updates, keys)
    updated = candidates.join(
        updates.select(*keys, "revised"), list(keys), "left"
    ).selectExpr(
        *(
            (
                f"IF(revised IS NULL, {name}, revised.{name}) AS {name}"
                if name in revised_columns
                else name
            )
            for name in target.columns
        )
    )
    return unchanged.unionByName(updated)
