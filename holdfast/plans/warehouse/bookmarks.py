"""Incremental load bookmarks: one row per job in `etl_metadata`, committed with the job's data."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from holdfast.functions.dates import timestamp_literal
from holdfast.plans.warehouse.star import ETL_METADATA, Warehouse
from holdfast.runtime import coalesce_if_small
from holdfast.sources.table_group import PART_COL, Change

# Sentinel timestamp for a fact table that has never been loaded.
NEVER_LOADED = datetime(1900, 1, 1)


class Bookmark(NamedTuple):
    """A job's progress: last run time, rows added, maximum key and last streaming batch id."""

    job_name: str
    table_name: str
    last_load_ts: datetime = NEVER_LOADED
    last_rows_processed: int = 0
    last_key: int = 0
    last_batch_id: int | None = None

    def at(self, run_at: datetime, batch_id: int | None = None) -> "Bookmark":
        """Return a run's starting bookmark, resetting the row count unless the run is a retry."""
        if (run_at, batch_id) == (self.last_load_ts, self.last_batch_id):
            return self
        return self._replace(
            last_load_ts=run_at, last_rows_processed=0, last_batch_id=batch_id
        )

    def store(
        self, change: Change, new_keys: DataFrame | None = None, count: bool = True
    ) -> None:
        """Write the bookmark as part of `change`, advancing it to the maximum of `new_keys`.

        If `count` is true, add the number of new keys to `last_rows_processed`.
        """
        keys = change.spark.range(0) if new_keys is None else new_keys.toDF("id")
        bookmark_row = coalesce_if_small(keys).agg(
            lit(self.job_name),
            lit(self.table_name),
            timestamp_literal(self.last_load_ts),
            count_if(lit(count)) + self.last_rows_processed,
            coalesce(F.max("id"), lit(self.last_key)),
            lit(self.last_batch_id),
        )
        change.replace(
            ETL_METADATA, bookmark_row.toDF(*self._fields), part=self.job_name
        )


def read_bookmark(warehouse: Warehouse, job_name: str, table_name: str) -> Bookmark:
    """Return a job's bookmark, or a default bookmark if the job has never run."""
    job_metadata = warehouse[ETL_METADATA].placed().filter(col(PART_COL) == job_name)
    rows = job_metadata.select(ETL_METADATA.columns).collect()
    return Bookmark(*rows[0]) if rows else Bookmark(job_name, table_name)


def read_bookmarks(warehouse: Warehouse) -> dict[str, datetime]:
    """Return each job's last load timestamp. Only one row per job is collected."""
    return dict(
        warehouse[ETL_METADATA].read().select("job_name", "last_load_ts").collect()
    )


def mark_run_complete(warehouse: Warehouse, marker: str, run_at: datetime) -> None:
    """Record that an entire load has completed."""
    with warehouse.change() as change:
        Bookmark(marker, "run", run_at).store(change)
