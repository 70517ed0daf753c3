"""Encoders for the JSON messages that the jobs publish. Downstream consumers depend on these field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_json

from curbflow.schemas import REPORT_SCHEMA, REPORT_COLUMNS

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

CELL_MESSAGE_SCHEMA = "key string, latitude double, longitude double, ridesCount bigint"
DOLLAR_MESSAGE_SCHEMA = "dollar_per_minute double"


def encode_row_message(*columns: str) -> Column:
    """Encode `columns` (default: all) as a single-line JSON object. Timestamps are UTC with microsecond precision."""
    return to_json(expr(f"struct({', '.join(columns) or '*'})"), _JSON_OPTIONS)


def encode_cell_message() -> Column:
    """Encode a heatmap count as JSON matching `CELL_MESSAGE_SCHEMA`."""
    return encode_row_message(
        "cell_key AS key", "latitude", "longitude", "rides_count AS ridesCount"
    )


def encode_dollar_message() -> Column:
    """Encode an arrival-time total as JSON matching `DOLLAR_MESSAGE_SCHEMA`."""
    return encode_row_message("dollar_per_minute")


def encode_window_message() -> Column:
    """Encode an updated event-time total with the window whose previous total it replaces."""
    return encode_row_message(
        "struct(window_start AS start, window_end AS end) AS window",
        "dollar_per_minute AS `sum(meter_increment)`",
    )


def encode_report_message() -> Column:
    """Encode a report with only the seven fields in `REPORT_SCHEMA`."""
    return encode_row_message(
        *(
            f"{column} AS {field}"
            for column, field in zip(REPORT_COLUMNS, REPORT_SCHEMA.fieldNames())
        )
    )
