import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Low limits force tables of a few hundred rows through the code paths for very large tables.
EXECUTION_PROFILES = {
    "roomy": {},
    "tiled": {"tileRows": 32},
    "cramped": {"tileRows": 24, "fanOut": 4, "broadcastBytes": 0, "taskRows": 64},
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Many tests run the same plans, and the default codegen cache holds only a few of them.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the time zone, so run in one far from UTC.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_limits(spark):
    overridden_keys = []

    def apply_limits(**limits):
        for name, value in limits.items():
            overridden_keys.append(f"spark.farpoint.{name}")
            spark.conf.set(overridden_keys[-1], value)

    yield apply_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=EXECUTION_PROFILES)
def regime(request, set_limits):
    set_limits(**EXECUTION_PROFILES[request.param])
    return request.param


@pytest.fixture(scope="session")
def tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
