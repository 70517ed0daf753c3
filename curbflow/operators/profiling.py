"""Data profiling and feed health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from curbflow.functions import grid
from curbflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_window,
)
from curbflow.functions.json_values import json_type
from curbflow.functions.money import to_decimal
from curbflow.operators.json_records import FIELD_STATES, with_field_states
from curbflow.operators.parsing import decode_records, parse_json
from curbflow.schemas import DOCUMENTED_REPORT_SCHEMA


def profile_fields(
    records: DataFrame, schema: StructType = DOCUMENTED_REPORT_SCHEMA
) -> DataFrame:
    """Profile payloads by top-level field and JSON type: count, first and last seen, and presence in `schema`."""
    documents = parse_json(decode_records(records), "payload_text").select(
        "arrival_ts", "json"
    )
    fields = documents.lateralJoin(
        records.sparkSession.tvf.variant_explode(col("json").outer())
    )
    return (
        fields.filter("key IS NOT NULL")
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("message_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
        .withColumn("documented", col("field_name").isin(schema.fieldNames()))
    )


def profile_schema_conformance(
    lines: DataFrame, schema: StructType = DOCUMENTED_REPORT_SCHEMA
) -> DataFrame:
    """Count the lines in each of `FIELD_STATES`, per uploaded file and field of any flat schema.

    Lines are reduced to their field states before deduplication, so their text is never shuffled.
    """
    line_states = with_field_states(lines, "line_text", schema).select(
        "file_id", "line_no", "states"
    )
    return (
        line_states.distinct()
        .groupBy("file_id", "states")
        .count()
        .select("file_id", "count", posexplode("states").alias("position", "state"))
        .groupBy(
            "file_id", lit(schema.fieldNames())[col("position")].alias("field_name")
        )
        .agg(
            *(
                expr(f"sum(if(state = {code}, count, 0)) AS {name}_count")
                for code, name in enumerate(FIELD_STATES)
            )
        )
    )


def feed_health(validated: DataFrame, max_delay_seconds: int = MINUTE) -> DataFrame:
    """Summarise volume, rejections and reports delayed beyond `max_delay_seconds`, per broker partition and minute."""
    is_delayed = col("valid") & (
        micros_between("event_ts", "arrival_ts") > max_delay_seconds * MICROS_PER_SECOND
    )
    return (
        validated.groupBy("partition_id", time_window("arrival_ts", MINUTE))
        .agg(
            expr("count(*) AS message_count"),
            expr("sum(coalesce(octet_length(payload), 0)) AS payload_bytes"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("count_if(NOT valid) AS rejected_count"),
            expr("count_if(valid AND event_ts IS NULL) AS untimed_count"),
            count_if(is_delayed).alias("delayed_count"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "minute_start")
    )


def profile_value_ranges(reports: DataFrame) -> DataFrame:
    """Compute the largest magnitude and the number of unrepresentable values per coordinate and amount field.

    Reports with an out-of-range coordinate are excluded from heatmaps. Those with an out-of-range amount are
    counted but add no dollars.
    """
    converted_cols = {axis: grid.cell_index(axis) for axis in ("latitude", "longitude")}
    converted_cols["meter_increment"] = to_decimal("meter_increment")
    range_checks = [
        struct(
            lit(name).alias("field_name"),
            F.abs(name).alias("magnitude"),
            converted.isNull().alias("beyond"),
        )
        for name, converted in converted_cols.items()
    ]
    return (
        reports.select(inline(array(range_checks)))
        .groupBy("field_name")
        .agg(
            expr("count(*) AS report_count"),
            expr("count_if(beyond) AS out_of_range_count"),
            expr("max(magnitude) AS largest_magnitude"),
        )
    )
