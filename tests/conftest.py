"""Spark session and source feed fixtures shared by all tests."""

import pytest

from closebell.schemas import STAGED_SCHEMAS
from closebell.session import build_session
from tests.messy_market import generate_messy_feeds
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("closebell tests", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session that mimics large-table query plans: no automatic broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("messy"), **generate_messy_feeds(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("empty")
    for dataset, schema in STAGED_SCHEMAS.items():
        (source_dir / f"{dataset}.csv").write_text(",".join(schema.names[1:]) + "\n")
    return write_feeds(source_dir)
