"""Data ingestion: raw JSON messages, guarded reloads and database extracts."""

from holdfast.plans.ingest.landing import source_tables_ingest
from holdfast.plans.ingest.payloads import (
    clean_landed_values,
    conform_landed_activity,
    landed_user_violations,
)

__all__ = [
    "clean_landed_values",
    "conform_landed_activity",
    "landed_user_violations",
    "source_tables_ingest",
]
