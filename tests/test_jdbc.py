"""Test the generated JDBC queries and read options using a mocked reader."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader
from holdfast.schemas import USERS, TableSpec
from holdfast.sources import Table
from holdfast.sources.jdbc import Database
from tests.support import create_df

SIGNUPS = TableSpec("users", USERS.pick("user_id", "signup_date"))
ROWS = [(5, date(2025, 1, 1)), (900, date(2025, 1, 2))]


@pytest.fixture
def database_of(spark, monkeypatch):
    """Return a factory for mock databases that report a given row count and record read options."""

    def make_database(row_count: int) -> tuple[Database, list[dict]]:
        load_calls = []

        def mock_load(_, dbtable: str, **options):
            load_calls.append({"dbtable": dbtable, **options})
            if "MIN(" in dbtable:
                return create_df(spark, [(5, 900, row_count)], "LO int, HI int, N int")
            if "COUNT(" in dbtable:
                return create_df(spark, [(row_count,)], "N int")
            return create_df(spark, ROWS, "USER_ID int, SIGNUP_DATE date")

        monkeypatch.setattr(DataFrameReader, "load", mock_load)
        return Database(spark, {"url": "jdbc:none"}, connections=1000), load_calls

    return make_database


@pytest.mark.parametrize(
    ("row_count", "ranges"), [(100_000_001, 401), (2_000_000_000, 1000)]
)
def test_read_is_partitioned_by_key_within_connection_limit(
    database_of, row_count, ranges
):
    database, load_calls = database_of(row_count)
    assert database.read(SIGNUPS).schema == SIGNUPS.schema
    assert load_calls[-1] == {
        "dbtable": "(SELECT user_id, signup_date FROM users) selected",
        "url": "jdbc:none",
        "fetchsize": 10_000,
        "partitionColumn": "user_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": ranges,
    }
