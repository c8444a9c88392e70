import os

import pytest
from pyspark.sql import SparkSession

from txnflow import schemas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("txnflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def records_df(spark, objects: dict[str, list[str]]):
    """A records table from ``{landed_name: [record 0, record 1, ...]}``."""
    rows = [(name, i, rec) for name, recs in objects.items() for i, rec in enumerate(recs)]
    return spark.createDataFrame(rows, schemas.LANDED_RECORD)


def objects_df(spark, names, landed_at=None, source=None):
    from datetime import datetime, timezone

    at = landed_at or datetime(2026, 1, 5, 1, 0, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(n, source, 100, at) for n in names], schemas.LANDED_OBJECT
    )
