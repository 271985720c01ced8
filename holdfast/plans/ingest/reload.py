"""Reload a table after a failed load without duplicating rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.sources import Table


class ReloadResult(NamedTuple):
    """The outcome of a reload and the table's row counts before and after it."""

    outcome: str
    rows_before: int
    rows_after: int


def guarded_reload(
    target: Table, df: DataFrame, key: str, expected_rows: int
) -> ReloadResult:
    """Append `df`, all or nothing, to a table that has fewer rows than expected.

    The outcome is `skipped` if the table is complete, `refused` if it already contains any of the
    incoming keys, and otherwise `appended`.
    """
    existing_df = target.read()
    rows_before = existing_df.count()
    if rows_before >= expected_rows:
        outcome = "skipped"
    elif not df.join(existing_df, key, "left_semi").isEmpty():
        outcome = "refused"
    else:
        target.append(df)
        outcome = "appended"
    return ReloadResult(outcome, rows_before, target.read().count())
