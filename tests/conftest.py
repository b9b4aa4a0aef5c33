import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from thematic import schemas


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="thematic-tests-")
    session = (SparkSession.builder.master("local[4]").appName("thematic-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="thematic-case-")


def day(d: int) -> dt.date:
    """A day of January 2023 (the 7th is a Saturday)."""
    return dt.date(2023, 1, d)


def make_log(spark, rows):
    """A status log from ``(seq, concept, wind_code, day, status, similarity)`` tuples."""
    full = [(code, f"S{code}", day(d), sim, concept, status, dt.datetime(2025, 1, 6), seq)
            for seq, concept, code, d, status, sim in rows]
    return spark.createDataFrame(full, schemas.STATUS_LOG)


ADD, REM = schemas.ADDED, schemas.REMOVED

# The worked membership example: re-adds, a weekend event, same-day duplicates
# and a removal that comes first.
G1 = [
    (1, "AI", "A", 2, ADD, 0.6),
    (2, "AI", "B", 3, ADD, 0.2),
    (3, "AI", "A", 4, REM, 0.6),
    (4, "AI", "A", 5, ADD, 0.2),
    (5, "AI", "C", 7, ADD, 0.4),
    (6, "EV", "B", 3, ADD, 0.5),
    (7, "EV", "B", 3, ADD, 1.0),
    (8, "EV", "B", 5, REM, 0.25),
    (9, "5G", "C", 10, REM, 0.5),
    (10, "5G", "C", 11, ADD, 0.5),
]


@pytest.fixture()
def g1_log(spark):
    return make_log(spark, G1)
