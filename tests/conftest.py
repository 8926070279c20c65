import os

import pytest

from coursemill.session import build_session
from tests.odd_site import EdgeCaseSite
from tests.support import LARGE_SCALE_SETTINGS, settings, write_site

# Short tests finish before they would benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Use a zone with daylight saving time to expose timezone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_site() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list]:
    return EdgeCaseSite(seed=1).tables()


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory, odd_tables) -> str:
    return write_site(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
