"""Parsers that deserialize published messages into rows, as a downstream consumer would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from curbflow.functions.messages import CELL_MESSAGE_SCHEMA, DOLLAR_MESSAGE_SCHEMA


def parse_heatmap_messages(messages_df: DataFrame) -> DataFrame:
    """Parse stored heatmap messages into columns, keeping the window bounds and the raw text as `message`."""
    return messages_df.withColumn(
        "sent", from_json("value", CELL_MESSAGE_SCHEMA)
    ).selectExpr(
        "window_start",
        "window_end",
        "sent.key AS cell_key",
        "sent.latitude",
        "sent.longitude",
        "sent.ridesCount AS rides_count",
        "value AS message",
    )


def parse_dollar_rate_messages(messages_df: DataFrame) -> DataFrame:
    """Extract `dollar_per_minute` from stored dollar-rate messages, keeping the raw text as `message`."""
    rate = from_json("value", DOLLAR_MESSAGE_SCHEMA).dollar_per_minute
    return messages_df.withColumn("dollar_per_minute", rate).withColumnRenamed(
        "value", "message"
    )
