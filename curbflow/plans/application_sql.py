"""DuckDB reference queries for the multi-output plans."""

from curbflow.plans import cells_sql, dollars_sql, feed_sql
from curbflow.plans.shared_sql import to_money

FAN_OUT_JOB = f"""
    SELECT 'cells' AS sink, epoch_ms(window_start) AS window_start_ms, cell_key AS label, rides_count::DOUBLE AS amount
    FROM ({cells_sql.CLOSED_CELL_COUNTS})
    UNION ALL SELECT 'dollars', epoch_ms(window_start), '', dollar_per_minute FROM ({dollars_sql.CLOSED_DOLLAR_WINDOWS})
    UNION ALL SELECT 'echo', 0, ride_id, count(*) FROM ({feed_sql.ECHOED_REPORTS}) GROUP BY ride_id"""

FAN_OUT_TOTALS = f"""SELECT sink, count(*) AS row_count, sum({to_money("amount")})::DOUBLE AS total
                     FROM ({FAN_OUT_JOB}) GROUP BY sink"""

# Expected totals of the three sinks, independent of arrival times, for dollar windows of `$window` seconds.
FAN_OUT_SUMS = f"""
    SELECT 'cells' AS sink, cell_key AS label, sum(rides_count)::DOUBLE AS amount
    FROM ({cells_sql.CELL_COUNTS_BY_SECOND}) GROUP BY cell_key
    UNION ALL SELECT 'dollars', unnest(range(0, $window, 3))::VARCHAR, sum({to_money()})::DOUBLE
    FROM ({feed_sql.ECHOED_REPORTS})
    UNION ALL SELECT 'echo', ride_id, count(*) FROM ({feed_sql.ECHOED_REPORTS}) GROUP BY ride_id"""

REPLAYED_ARRIVAL_WINDOWS = f"""
    SELECT 'taxi-data' AS topic, window_start, window_end, cell_key, rides_count::DOUBLE AS amount, message
    FROM ({cells_sql.CELL_HEATMAP_JOB})
    UNION ALL
    SELECT 'taxi-dollar', window_start, window_end, NULL, dollar_per_minute, message
    FROM ({dollars_sql.DOLLAR_RATE_JOB})"""
