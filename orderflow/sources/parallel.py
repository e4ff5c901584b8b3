"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from orderflow.schema import Table

Result = TypeVar("Result")


def write_concurrently(
    write_fn: Callable[[Table, DataFrame], Result], writes: Mapping[Table, DataFrame]
) -> dict[Table, Result]:
    """Call ``write_fn`` for all tables concurrently, so straggler tasks don't leave the cluster idle.

    If a write fails, its exception is raised after all other writes have finished.
    """
    with ThreadPoolExecutor(max(1, len(writes))) as pool:
        # Wrap the thread target per write, since each needs its own copy of the caller's job properties.
        futures = {
            table: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn), table, df
            )
            for table, df in writes.items()
        }
    return {table: future.result() for table, future in futures.items()}
