"""Structured Streaming jobs.

Each `start_*` function takes a source stream, a sink and a checkpoint directory, and returns the running
query. A job restarted with the same checkpoint resumes where it stopped. `trigger` holds the keyword
arguments for Spark's `DataStreamWriter.trigger`.

Arrival-time jobs expect their input in arrival order, which is guaranteed for processing-time streams and
replays. With broker timestamps, set `grace` to the maximum lag between partitions.
"""
