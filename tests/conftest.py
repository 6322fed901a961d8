import os

import duckdb
import pytest

from shelfkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shelfkit-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def folder(data_root: str, name: str) -> str:
    """A table set under the data folder; the set with nulls, repeated rows and
    repeated keys ("odd") falls back to sf0.01 where it is not provided."""
    path = os.path.join(data_root, name)
    if name == "odd" and not os.path.isdir(path):
        return os.path.join(data_root, "sf0.01")
    return path


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base}/{f}'")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
