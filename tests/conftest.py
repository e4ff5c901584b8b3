from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from orderflow.session import build_session
from orderflow.sources.store import TableStore
from tests.builders import write_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("orderflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to get the query plans used at cluster scale."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every ``TableStore`` segment write during the test."""
    plans = []
    write_segment = TableStore.write_segment

    def write_segment_spy(store, table, df, commit_no):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_segment(store, table, df, commit_no)

    monkeypatch.setattr(TableStore, "write_segment", write_segment_spy)
    return plans


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty-shop"))
