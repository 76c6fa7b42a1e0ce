"""Shared pytest fixtures."""

import os

import pytest

from nearstay.operators import components, joins, ordering, site_index
from nearstay.session import get_session


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def crowded(monkeypatch):
    """Lower thresholds so that small inputs exercise the code paths for dense points and large areas."""
    monkeypatch.setattr(site_index, "CROWDED_SITES", 24)
    monkeypatch.setattr(site_index, "WORTHWHILE_PAIRS", 0)
    monkeypatch.setattr(site_index, "LEAF_SITES", 6)
    monkeypatch.setattr(components, "TILE_NODES", 4)


@pytest.fixture
def too_big_to_broadcast(configure, monkeypatch):
    """Force small tables through the code paths for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "LEFT_PIECE_ROWS", 32)
    monkeypatch.setattr(joins, "RIGHT_PIECE_ROWS", 16)
    monkeypatch.setattr(ordering, "HISTOGRAM_VALUES", 0)
