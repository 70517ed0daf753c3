"""Intermediate tables materialised in the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from curbflow.storage import HadoopFileSystem, new_scratch_path, stored

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises DataFrames like `stored`, and delete its tables when the context exits."""
    scratch_dir = new_scratch_path(spark)
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        HadoopFileSystem(spark, scratch_dir).remove(scratch_dir)
