"""Sessionize each person's orders from the order stream to detect split checkouts.

Events are bucketed into time slots as long as the session gap, so all events in a slot share a session.
Slots are then merged into sessions. This limits skew: even for a person who places a third of all
orders, the slot count is bounded by the time range. Times are stored as wall-clock seconds.

Such a hot key's events would not fit in one state store entry, so events and sessions are stored in
time-partitioned tables. A micro-batch reads and rewrites only the partitions near its own purchases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.analytics.subjects import people
from cartlake.entities import PERSON_ID, PURCHASED_AT
from cartlake.frames import union_all
from cartlake.functions.dates import from_wall_clock_seconds, to_wall_clock_seconds
from cartlake.operators.joins import lookup
from cartlake.sources.extracts import Extracts, typed
from cartlake.sources.scratch import materialize, materialize_measured, scratch_folder
from cartlake.sources.versions import TableSet
from cartlake.streaming.increments import run_available_now, table_writer

MAX_PAUSE_SECONDS = 30 * 60
PERIOD_SECONDS = 28 * 24 * 3600

SESSION_TABLES = {
    "events": f"{PERSON_ID} string, order_id string, second bigint",
    "sessions": f"{PERSON_ID} string, opens bigint, closes bigint, order_count bigint",
}


def _period_sql(seconds_expr: str) -> str:
    return f"floor(({seconds_expr}) / {PERIOD_SECONDS})"


def _time_slot(seconds_col: str) -> Column:
    return floor(col(seconds_col) / MAX_PAUSE_SECONDS)


def _merge_session_fragments(
    existing_sessions: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Merge existing sessions and new events into sessions spanning ``start`` to ``end``.

    Returns the fragments (existing sessions and new slots) of each new or changed session.
    """
    slots = new_events.groupBy(PERSON_ID, _time_slot("second").alias("slot")).agg(
        F.min("second").alias("opens"), F.max("second").alias("closes")
    )
    fragments = union_all(
        df.select(PERSON_ID, "opens", "closes", lit(is_new).alias("is_fresh"))
        for df, is_new in ((slots, True), (existing_sessions, False))
    )
    person_window = Window.partitionBy(PERSON_ID).orderBy("opens", "is_fresh")
    session_window = Window.partitionBy(PERSON_ID, "start")
    gap = col("opens") - F.max("closes").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "start", when(gap <= MAX_PAUSE_SECONDS, None).otherwise(col("opens"))
        )
        .withColumn("start", F.max("start").over(person_window))
        .withColumns(
            {
                "end": F.max("closes").over(session_window),
                "changes": F.max("is_fresh").over(session_window),
            }
        )
        .filter("changes")
    )


def _aggregate_sessions(fragments: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate ``fragments`` into sessions and count the distinct orders in each."""
    covered_slot = explode(sequence(_time_slot("opens"), _time_slot("closes"))).alias(
        "slot"
    )
    slots = fragments.select(PERSON_ID, "start", "end", covered_slot).distinct()
    return (
        lookup(
            events.withColumn("slot", _time_slot("second")),
            slots,
            [PERSON_ID, "slot"],
            "inner",
        )
        .groupBy(PERSON_ID, col("start").alias("opens"), col("end").alias("closes"))
        .agg(count_distinct("order_id").alias("order_count"))
    )


def _periods_between(start_expr: str, end_expr: str) -> Column:
    """Return an aggregate expression that collects every period overlapping any row's time range."""
    return expr(
        f"flatten(collect_set(sequence({_period_sql(start_expr)}, {_period_sql(end_expr)})))"
    )


def _add_events(tables: TableSet, events: DataFrame) -> None:
    """Append new events and upsert the sessions that they start, extend or merge."""
    # Sessions are partitioned by start time, which is at most this long before any event that joins them.
    lookback_seconds = tables.notes.get("longest_session", 0) + MAX_PAUSE_SECONDS
    events, periods = materialize_measured(
        events.distinct(),
        "events",
        own=_periods_between("second", "second"),
        near=_periods_between(
            f"second - {lookback_seconds}", f"second + {MAX_PAUSE_SECONDS}"
        ),
    )
    new_events = materialize(
        events.join(
            tables.read_parts("events", periods["own"]), events.columns, "anti"
        ),
        "fresh",
    )
    tables.append("events", tables.gathered("events", new_events))
    existing_sessions = lookup(
        tables.read_parts("sessions", periods["near"]),
        new_events.select(PERSON_ID).distinct(),
        PERSON_ID,
        "semi",
    )
    fragments, metrics = materialize_measured(
        _merge_session_fragments(existing_sessions, new_events),
        "pieces",
        periods=_periods_between("start", "end"),
        longest=expr("max(end - start)"),
    )
    tables.notes["longest_session"] = max(
        lookback_seconds - MAX_PAUSE_SECONDS, metrics["longest"] or 0
    )
    unchanged_sessions = tables.read_parts("sessions", metrics["periods"]).join(
        fragments.filter("NOT is_fresh"), [PERSON_ID, "opens"], "anti"
    )
    merged_sessions = _aggregate_sessions(
        fragments, tables.read_parts("events", metrics["periods"])
    )
    tables.append(
        "sessions",
        unchanged_sessions.unionByName(tables.gathered("sessions", merged_sessions)),
        replacing=metrics["periods"],
    )


def session_writer(
    orders: DataFrame, at_rest: Extracts, folder: str
) -> DataStreamWriter:
    """Build the ``sessions`` writer. A late order may extend or merge sessions; only those are recomputed.

    The customer-to-person lookup is read from ``at_rest`` once, when the writer is created.
    """
    person_lookup = materialize(people(at_rest), "persons")

    def process_batch(tables: TableSet, batch_df: DataFrame) -> None:
        events = lookup(batch_df, person_lookup, "customer_id", "inner").select(
            PERSON_ID, "order_id", "second"
        )
        _add_events(tables, events)

    purchase_seconds = to_wall_clock_seconds(PURCHASED_AT).alias("second")
    purchases = (
        typed("order", orders)
        .select("customer_id", "order_id", purchase_seconds)
        .dropna()
    )
    partition_exprs = {
        "events": _period_sql("second"),
        "sessions": _period_sql("opens"),
    }
    return table_writer(
        purchases, folder, SESSION_TABLES, process_batch, partitioned_by=partition_exprs
    )


def purchase_sessions(tables: TableSet) -> DataFrame:
    """Return the stored sessions with their start and end as timestamps."""
    return tables["sessions"].select(
        PERSON_ID,
        from_wall_clock_seconds(col("opens")).alias("session_start"),
        from_wall_clock_seconds(col("closes")).alias("session_end"),
        "order_count",
    )


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each person's shopping sessions from the order stream.

    A purchase extends a session if it is within 30 minutes of the previous one. Returns one row per
    person and session, with the first and last purchase time and the distinct order count.
    """
    extracts = Extracts(spark, data_dir)
    folder = store_dir or scratch_folder(spark, "sessions")
    run_available_now(session_writer(extracts.stream("order"), extracts, folder))
    return purchase_sessions(TableSet(spark, folder))
