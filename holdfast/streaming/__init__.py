"""Structured Streaming jobs over directories of incoming Parquet files.

Each job processes the available data, stops, and returns its persisted result. Rerunning it with
the same `output` resumes from the checkpoint there. Pass `every` to keep it running instead. No job
uses a watermark, because events can arrive months late and must not be dropped.

Results are persisted by Spark's file sink and state store; fact tables are written to a warehouse.
"""

from holdfast.streaming.conversions import stream_notification_conversions
from holdfast.streaming.facts import (
    stream_fact_daily_activity,
    stream_fact_notification,
    stream_fact_session,
)
from holdfast.streaming.router import stream_landing_router
from holdfast.streaming.state import (
    stream_daily_notification_funnel,
    stream_user_churn_state,
    stream_user_profiles,
)

__all__ = [
    "stream_daily_notification_funnel",
    "stream_fact_daily_activity",
    "stream_fact_notification",
    "stream_fact_session",
    "stream_landing_router",
    "stream_notification_conversions",
    "stream_user_churn_state",
    "stream_user_profiles",
]
