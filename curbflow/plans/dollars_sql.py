"""DuckDB SQL reference queries for the revenue plans."""

from curbflow.plans.shared_sql import (
    LATEST_ARRIVAL_BEFORE_STOP,
    LATEST_RECORD_ARRIVAL,
    LATEST_REPORT_ARRIVAL,
    LENIENT_PARSE,
    REPORTS,
    STRICT_PARSE,
    TOPIC_TEXTS,
    WINDOW_BOUNDS,
    floor_micros,
    sliding_windows_cte,
    statement,
)

_TOTALS = f"SELECT {WINDOW_BOUNDS}, count(*) AS report_count, sum(amount)::DOUBLE AS dollar_per_minute FROM windowed"


def _revisions_by_batch_sql(*ctes: str, source: str) -> str:
    return statement(
        *ctes,
        f"batched AS (SELECT event_us, amount, {floor_micros('arrival_us', 600)} AS batch_us FROM {source})",
        """thresholds AS (
            SELECT batch_us,
                   max(max(event_us)) OVER (ORDER BY batch_us ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                             - 60000000 AS threshold
            FROM batched GROUP BY batch_us)""",
        sliding_windows_cte("batched JOIN thresholds USING (batch_us)", "event_us", 10),
        f"""SELECT make_timestamp(batch_us) AS batch_start, {WINDOW_BOUNDS},
                   (sum(count(*)) OVER so_far)::BIGINT AS report_count,
                   (sum(sum(amount)) OVER so_far)::DOUBLE AS dollar_per_minute
            FROM windowed WHERE threshold IS NULL OR end_us > threshold GROUP BY batch_us, start_us, end_us
            WINDOW so_far AS (PARTITION BY start_us ORDER BY batch_us)""",
    )


ARRIVAL_DOLLAR_WINDOWS = statement(
    TOPIC_TEXTS,
    STRICT_PARSE,
    sliding_windows_cte("accepted", "arrival_us", 3),
    f"{_TOTALS} GROUP BY ALL",
)

CLOSED_DOLLAR_WINDOWS = f"SELECT * FROM ({ARRIVAL_DOLLAR_WINDOWS}) WHERE epoch_us(window_end) <= {LATEST_RECORD_ARRIVAL}"

_RATE_MESSAGE = "to_json({'dollar_per_minute': dollar_per_minute})::VARCHAR"

ARRIVAL_DOLLAR_MESSAGES = (
    f"SELECT window_start, {_RATE_MESSAGE} AS value FROM ({ARRIVAL_DOLLAR_WINDOWS})"
)

DOLLAR_RATE_JOB = f"""SELECT window_start, window_end, dollar_per_minute, {_RATE_MESSAGE} AS message
                      FROM ({CLOSED_DOLLAR_WINDOWS})"""

DOLLAR_RATE_RESTART = f"""SELECT *, if(epoch_us(window_end) <= {LATEST_ARRIVAL_BEFORE_STOP}, 1, 2) AS run_no
                          FROM ({CLOSED_DOLLAR_WINDOWS})"""

EVENT_DOLLAR_WINDOWS = statement(
    TOPIC_TEXTS,
    LENIENT_PARSE,
    sliding_windows_cte("salvaged", "event_us", 10),
    f"{_TOTALS} GROUP BY ALL",
)

# Lower bound for the event-time job: reports that were not late given the maximum event time seen on arrival.
PUNCTUAL_DOLLAR_WINDOWS = statement(
    TOPIC_TEXTS,
    LENIENT_PARSE,
    "followed AS (SELECT event_us, amount, max(event_us) OVER (ORDER BY arrival_us) AS newest FROM salvaged)",
    sliding_windows_cte("followed", "event_us", 10),
    f"{_TOTALS} WHERE newest < end_us + 60000000 GROUP BY ALL",
)

DOLLAR_WINDOWS_BACKFILL = statement(
    REPORTS, sliding_windows_cte("reports", "event_us", 10), f"{_TOTALS} GROUP BY ALL"
)

LATE_DATA_CHANGELOG_STREAM = _revisions_by_batch_sql(REPORTS, source="reports")

LATE_DATA_TOPIC_CHANGELOG = _revisions_by_batch_sql(
    TOPIC_TEXTS, LENIENT_PARSE, source="salvaged"
)

DOLLAR_CLOCK_COMPARISON = statement(
    REPORTS,
    f"""paid AS (
        SELECT amount, {floor_micros("event_us", 60)} AS earned, {floor_micros("arrival_us", 60)} AS arrived
        FROM reports WHERE event_us IS NOT NULL AND amount IS NOT NULL)""",
    """SELECT make_timestamp(minute_us) AS minute_start, coalesce(by_arrival, 0)::DOUBLE AS arrival_dollars,
              coalesce(by_event, 0)::DOUBLE AS event_dollars, coalesce(late, 0)::DOUBLE AS late_dollars,
              coalesce(early, 0)::DOUBLE AS early_dollars
       FROM (SELECT arrived AS minute_us, sum(amount) AS by_arrival FROM paid GROUP BY ALL)
       FULL JOIN (SELECT earned AS minute_us, sum(amount) AS by_event, sum(amount) FILTER (arrived > earned) AS late,
                         sum(amount) FILTER (arrived < earned) AS early FROM paid GROUP BY ALL) USING (minute_us)""",
)

LATENESS_ALLOWANCE_CURVE = statement(
    REPORTS,
    f"""followed AS (
        SELECT report_id, event_us, amount,
               max(event_us) OVER (ORDER BY {floor_micros("arrival_us", 1)}
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
        FROM reports)""",
    sliding_windows_cte("followed", "event_us", 10),
    """misses AS (
        SELECT allowance_s, report_id, amount, count(*) FILTER (end_us <= frontier - allowance_s * 1000000) AS missed
        FROM (SELECT *, unnest([0, 10, 30, 60, 120, 300, 900]) AS allowance_s FROM windowed) GROUP BY ALL)""",
    """SELECT allowance_s, count(*) FILTER (missed = 0) AS complete_count,
              count(*) FILTER (missed BETWEEN 1 AND 5) AS partial_count, count(*) FILTER (missed = 6) AS lost_count,
              coalesce(sum(amount) FILTER (missed = 6), 0)::DOUBLE AS lost_dollars
       FROM misses GROUP BY ALL""",
)

# The exact counts that `approx_active_rides_stream` estimates.
ACTIVE_RIDES_PER_WINDOW = statement(
    REPORTS,
    sliding_windows_cte("reports", "arrival_us", 3),
    f"""SELECT {WINDOW_BOUNDS}, coalesce(sum(amount), 0)::DOUBLE AS dollar_per_minute,
               count(DISTINCT ride_id) AS ride_count
        FROM windowed WHERE ride_id IS NOT NULL AND end_us <= {LATEST_REPORT_ARRIVAL} GROUP BY ALL""",
)
