"""The full arrival-time pipeline, which fans one validated stream out to the heatmap, dollar rate and echo sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.grid import CELL_SIZE
from curbflow.operators import parsing
from curbflow.operators.dollars import ARRIVAL_SLIDE_SECONDS, WINDOW_SECONDS
from curbflow.sinks import Sink
from curbflow.streaming.cells import build_heatmap_messages
from curbflow.streaming.control import Trigger, start
from curbflow.streaming.dollars import build_dollar_messages
from curbflow.streaming.ingest import echo_messages


def start_fan_out(
    records: DataFrame,
    cells: Sink,
    dollars: Sink,
    echo: Sink,
    checkpoint: str,
    *,
    cell_size: int = CELL_SIZE,
    window: int = WINDOW_SECONDS,
    slide: int = ARRIVAL_SLIDE_SECONDS,
    grace: int = 0,
    trigger: Trigger = None,
) -> list[StreamingQuery]:
    """Write to the heatmap topic, the dollar topic and the JSON echo from one validated stream.

    Each output runs as an independent query, so no intermediate data is stored and no output blocks another.
    Pass the queries to `await_all`, which raises if any of them fails.
    """
    validated_df = parsing.validate_reports(records)
    writers = {
        "cells": cells.writer(build_heatmap_messages(validated_df, cell_size, grace)),
        "dollars": dollars.writer(
            build_dollar_messages(validated_df, window, slide, grace)
        ),
        "echo": echo.writer(echo_messages(validated_df)),
    }
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(start(writer, f"{checkpoint}/{name}", trigger))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries
