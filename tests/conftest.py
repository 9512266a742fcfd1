"""Shared fixtures, including the Spark session and input data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockaudit import build_session
from stockaudit.schemas import INPUT_SCHEMAS
from stockaudit.sources.files import HadoopFileSystem
from stockaudit.sources.store import Store
from tests.builders import write_input_files
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to catch days or months computed in local time.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Return the directory of the smallest sample tables."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples):
    """Return a directory of sample tables with enough rows for estimates and models."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(sample_dir, tmp_path_factory):
    """Return a copy of the smallest sample tables, each with a second file of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for name, schema in INPUT_SCHEMAS.items():
        write_input_files(
            data_dir,
            **{
                name: pq.read_table(
                    f"{sample_dir}/{name}.parquet", columns=schema.names
                )
            },
        )
    return write_input_files(data_dir, **generate_edge_case_tables())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    previous_settings = []

    def set_conf(key, value):
        previous_settings.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Return a function that injects a failure just before or just after the n-th subsequent publish."""
    original_create_text = HadoopFileSystem.create_text

    def inject_failure(number, after=False):
        calls = []

        def failing_create_text(fs, path, text):
            calls.append(path)
            if len(calls) != number or after:
                original_create_text(fs, path, text)
            if len(calls) == number:
                raise OSError("stopped for the test")

        monkeypatch.setattr(HadoopFileSystem, "create_text", failing_create_text)

    return inject_failure
