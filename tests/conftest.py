import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quarry.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


# Ten named releases and one named 'NA' (a missing name), invented for these
# tests: quoting, blank names, missing and unparseable scores, ties.
TINY_ROWS = [
    (1, "Alpha", "P1", "2006", "Sports", 4.00, "76", "51", "8.5", "322"),
    (2, "Beta, the Sequel", "P1", "2008", "Racing", 1.00, "82", "73", "7.5", "709"),
    (3, 'Gamma "GX"', "P2", "N/A", "Sports", 1.00, "", "", "", ""),
    (4, "Delta", "P2", "2006", "Racing", 0.50, "76", "20", "tbd", ""),
    (5, "Epsilon", "P1", "2008", "Sports", 0.49, "", "", "6.5", "12"),
    (6, "Zeta", "P3", "2006", "Puzzle", 0.25, "60", "9", "8.4", "30"),
    (7, "Eta", "P2", "N/A", "Puzzle", 0.10, "", "", "tbd", ""),
    (8, "", "P3", "2008", "", 0.05, "", "", "", ""),
    (9, "Iota", "P3", "2006", "Racing", 0.04, "60", "4", "5.5", "7"),
    (10, "Kappa", "P1", "2008", "Puzzle", 0.00, "82", "11", "6.5", "5"),
    (11, None, "P2", "2006", "Sports", 9.99, "90", "1", "9.0", "1"),
]
TINY_SCHEMA = (
    "row_id long, Name string, Platform string, Year_of_Release string, Genre string, "
    "NA_Sales double, Critic_Score string, Critic_Count string, User_Score string, User_Count string"
)


@pytest.fixture(scope="session")
def tiny(spark):
    """The tiny releases, typed and tiered (10 rows)."""
    from quarry.operators.clean import typed_releases

    raw = spark.createDataFrame(TINY_ROWS, TINY_SCHEMA)
    return typed_releases(raw).cache()
