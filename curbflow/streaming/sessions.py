"""Streaming jobs that sessionize rides, expiring each session after an inactivity timeout in arrival time.

Spark's session windows cannot emit a session that is still open, so sessions are stored in keyed state, bucketed
by ride ID. Reports are never dropped as late.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from curbflow.functions import grid
from curbflow.functions.clock import MICROS_PER_SECOND, add_seconds, floor_time
from curbflow.functions.grid import CELL_SIZE
from curbflow.functions.money import to_decimal
from curbflow.operators import parsing
from curbflow.operators.sessions import TIMEOUT_SECONDS
from curbflow.schemas import RECORD_ID_COLUMNS
from curbflow.session import get_shuffle_partitions
from curbflow.sinks import Sink
from curbflow.storage import HadoopFileSystem
from curbflow.streaming.control import Trigger, start
from curbflow.streaming.session_state import (
    CHANGES,
    HISTORY,
    OPEN,
    STATE_SCHEMA,
    SessionState,
)

# More buckets mean less state rewritten per report, but more Python calls for a full batch.
BUCKETS_PER_PARTITION = 32

# Value columns that a session can store, with null placeholders because pandas cannot distinguish null from NaN.
_POSITION_DEFAULTS = {"latitude": 0.0, "longitude": 0.0}
_STATUS_DEFAULTS = {"ride_status": ""}


def start_ride_sessions(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    timeout: int = TIMEOUT_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Track each ride on the topic as a live session with its pickup location, start time, duration and expiry."""
    options = {
        "timeout": timeout,
        "grace": grace,
        "tiebreak": RECORD_ID_COLUMNS,
        "trigger": trigger,
    }
    return start_session_changelog(
        parsing.lenient_reports(records), sink, checkpoint, **options
    )


def start_session_changelog(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    timeout: int = TIMEOUT_SECONDS,
    grace: int = 0,
    tiebreak: Sequence[str] = ("report_id",),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Emit a row for each arrival second in which a ride has reports, and a final row when its session expires.

    The output columns are `sessionId`, `latitude`, `longitude`, `startTimestamp`, `durationMs`, `expired`,
    `openedAt` (which distinguishes sessions of the same ride) and `emittedAt`. If a micro-batch ends partway
    through a second, the next one re-emits that second with the complete result.
    """
    changelog_df = (
        _sessionize_with_pickup(reports, tiebreak, HISTORY, timeout, grace, checkpoint)
        .withColumn("second", floor_time("last_arrival_ts", 1))
        .withColumn(
            "emittedAt",
            when(col("expired"), add_seconds("second", timeout)).otherwise(
                col("second")
            ),
        )
        .selectExpr(
            "ride_id AS sessionId",
            "latitude",
            "longitude",
            "start_ms AS startTimestamp",
            "end_ms - start_ms AS durationMs",
            "expired",
            "opened_at AS openedAt",
            "emittedAt",
        )
    )
    return start(sink.writer(changelog_df), checkpoint, trigger)


def start_pickup_map(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    cell_size: int = CELL_SIZE,
    timeout: int = TIMEOUT_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the number of active rides per pickup cell after every micro-batch.

    This provides a map of pickup hotspots for consumers that cannot keep up with one row per ride.
    """

    def count_rides_by_cell(sessions_df: DataFrame) -> DataFrame:
        return (
            sessions_df.where(grid.is_valid_position())
            .groupBy(
                expr("timestamp_micros(now) AS snapshot_ts"), *grid.cell_of(cell_size)
            )
            .agg(
                expr("count(*) AS active_count"),
                expr("count_if(NOT unconfirmed) AS confirmed_count"),
            )
        )

    active_df = _sessionize_with_pickup(
        parsing.lenient_reports(records),
        RECORD_ID_COLUMNS,
        OPEN,
        timeout,
        grace,
        checkpoint,
    )
    return start(sink.batch_writer(active_df, count_rides_by_cell), checkpoint, trigger)


def start_active_rides(
    reports: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    timeout: int = TIMEOUT_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain a table of active rides keyed by `ride_id`, with each ride's latest position and running fare."""
    newest_first = {
        "age": expr("-unix_micros(event_ts)"),
        "seniority": expr("~report_id"),
    }
    amount = zeroifnull(to_decimal("meter_increment")).cast("decimal(38, 9)")
    sum_exprs = {"report_count": lit(1).cast("long"), "total": amount}
    sessions_df = _sessionize(
        reports,
        newest_first,
        _POSITION_DEFAULTS | _STATUS_DEFAULTS,
        sum_exprs,
        CHANGES,
        timeout,
        grace,
        checkpoint,
    )
    changes_df = sessions_df.selectExpr(
        "ride_id",
        "opened_at",
        "last_arrival_ts",
        "timestamp_micros(-age) AS event_ts",
        "latitude",
        "longitude",
        "ride_status",
        "report_count",
        "double(total) AS dollars",
        "expired AS deleted",
    )
    return start(sink.writer(changes_df), checkpoint, trigger)


def get_final_sessions(changelog_df: DataFrame) -> DataFrame:
    """Return the latest state of each session in a stored changelog, with its first and last batch IDs."""
    state_expr = "struct(latitude, longitude, startTimestamp AS start_ms, durationMs AS duration_ms, expired)"
    return (
        changelog_df.groupBy(
            expr("sessionId AS session_id"), expr("openedAt AS opened_at")
        )
        .agg(
            expr(f"max_by({state_expr}, struct(batch_id, emittedAt)) AS state"),
            expr("min(batch_id) AS first_batch"),
            expr("max(batch_id) AS last_batch"),
        )
        .select("session_id", "opened_at", "state.*", "first_batch", "last_batch")
    )


def _sessionize_with_pickup(
    reports: DataFrame,
    tiebreak: Sequence[str],
    emit_mode: str,
    timeout: int,
    grace: int,
    checkpoint: str,
) -> DataFrame:
    """Sessionize reports and assign each session a pickup location.

    Use the first pickup in the latest arrival second that has one, falling back to the session's first report.
    """
    is_unconfirmed = expr("NOT ride_status <=> 'pickup'")
    arrival_second = unix_seconds("arrival_ts")
    sort_keys = {
        "unconfirmed": is_unconfirmed,
        "turn": when(is_unconfirmed, arrival_second).otherwise(-arrival_second),
        "event_micros": unix_micros("event_ts"),
        "point": coalesce("point_idx", lit(1 << 32)),
        **{name: col(name) for name in tiebreak},
    }
    return _sessionize(
        reports,
        sort_keys,
        _POSITION_DEFAULTS,
        {},
        emit_mode,
        timeout,
        grace,
        checkpoint,
    )


def _sessionize(
    reports: DataFrame,
    sort_keys: Mapping[str, Column],
    value_defaults: Mapping[str, object],
    sum_exprs: Mapping[str, Column],
    emit_mode: str,
    timeout: int,
    grace: int,
    checkpoint: str,
) -> DataFrame:
    """Sessionize a stream of reports.

    Each session keeps the columns named in `value_defaults` from its first report by `sort_keys`, and sums `sum_exprs`.
    """
    null_mask = sum(
        isnull(name).cast("int") * (1 << bit) for bit, name in enumerate(value_defaults)
    )
    filled_cols = {
        name: coalesce(name, lit(default)) for name, default in value_defaults.items()
    }
    events_df = reports.select(
        # Keep invalid rows, with a null ride ID, because they still advance the watermark.
        expr("if(event_ts IS NULL, NULL, ride_id) AS ride_id"),
        expr("unix_seconds(arrival_ts) AS second"),
        *(
            unix_micros("arrival_ts").alias(name)
            for name in ("first_arrival", "last_arrival")
        ),
        *(unix_millis("event_ts").alias(name) for name in ("start_ms", "end_ms")),
        *(
            column.alias(name)
            for name, column in {
                **sort_keys,
                "nulls": null_mask,
                **filled_cols,
                **sum_exprs,
            }.items()
        ),
    )
    ddl_fields = {name: f"{name} {dtype}" for name, dtype in events_df.dtypes}
    session_state = SessionState(
        [*sort_keys],
        ["nulls", *value_defaults],
        [*sum_exprs],
        emit_mode,
        timeout * MICROS_PER_SECOND,
        grace * MICROS_PER_SECOND,
    )
    span_schema = to_arrow_schema(events_df.schema)
    num_buckets = _resolve_bucket_count(reports.sparkSession, checkpoint)

    # Only heartbeat spans (null ride ID) advance the watermark. They are then filtered out, so no row is dropped as late.
    # In OPEN mode, each heartbeat is also replicated to every bucket so that all open sessions are emitted.
    heartbeat_buckets_expr = (
        f"sequence(-1, {num_buckets - 1 if emit_mode == OPEN else -1})"
    )
    buckets_expr = f"if(ride_id IS NULL, {heartbeat_buckets_expr}, array(pmod(hash(ride_id), {num_buckets})))"
    sessions_df = (
        events_df.mapInArrow(session_state.fold, ", ".join(ddl_fields.values()))
        .fillna(
            0, [name for name, dtype in events_df.dtypes if dtype in ("int", "bigint")]
        )
        .selectExpr("*", f"explode({buckets_expr}) AS bucket")
        .selectExpr(
            "*", "if(bucket < 0, timestamp_micros(last_arrival), NULL) AS clock"
        )
        .withWatermark("clock", f"{grace} seconds")
        .where("clock IS NULL")
        .groupBy("bucket")
        .applyInPandasWithState(
            lambda key, pdfs, group_state: session_state.advance(
                pdfs, group_state, span_schema
            ),
            ", ".join(
                [
                    *map(ddl_fields.get, session_state.published),
                    "expired boolean",
                    "now bigint",
                ]
            ),
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    time_cols = {
        "opened_at": timestamp_micros("first_arrival"),
        "last_arrival_ts": timestamp_micros("last_arrival"),
    }
    value_cols = {
        name: expr(f"if(getbit(nulls, {bit}) = 0, coalesce({name}, 'NaN'), NULL)")
        for bit, name in enumerate(value_defaults)
    }
    return sessions_df.withColumns(time_cols | value_cols)


def _resolve_bucket_count(spark: SparkSession, checkpoint: str) -> int:
    """Return the checkpoint's bucket count. Like the number of state partitions, it is fixed on the first run."""
    fs = HadoopFileSystem(spark, checkpoint)
    if not fs.numbered(checkpoint, "buckets"):
        fs.make_empty_file(
            f"{checkpoint}/buckets={BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)}"
        )
    return fs.numbered(checkpoint, "buckets")[0]
