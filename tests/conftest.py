from __future__ import annotations

from uuid import uuid4

import pytest

from ledgercast.runtime.files import Location
from ledgercast.runtime.session import start_session
from ledgercast.sources.warehouse import Warehouse
from tests import made_up
from tests.support import DuckDBReference, options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xms2g -Xmn512m -Dderby.system.home={base_dir}",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a directory of small source tables containing dirty data and edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def messy_sql(messy) -> DuckDBReference:
    return DuckDBReference(messy)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    """Return an empty in-memory Derby database in the test JVM."""
    return Warehouse(f"jdbc:derby:memory:test_{uuid4().hex};create=true", connections=5)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcasts and partition coalescing, so that small inputs are planned like large ones."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with options(spark, cluster_conf):
        yield
