"""Star schema dimensions, fact tables and their load jobs."""

from holdfast.plans.warehouse.archive import archive_old_sessions
from holdfast.plans.warehouse.cold_storage import warehouse_cold_storage
from holdfast.plans.warehouse.dimension_replays import (
    load_dim_course,
    load_dim_device,
    load_dim_language,
    load_dim_language_overwrite,
    load_dim_notification_type,
    load_dim_user_history,
    load_dim_user_overwrite,
)
from holdfast.plans.warehouse.drills import (
    warehouse_load_restart,
    warehouse_reader_isolation,
)
from holdfast.plans.warehouse.history import (
    catalog_net_changes,
    sessions_with_profile_at_start,
    user_net_changes,
)
from holdfast.plans.warehouse.publish import warehouse_publish
from holdfast.plans.warehouse.replication import source_change_replication

__all__ = [
    "archive_old_sessions",
    "catalog_net_changes",
    "load_dim_course",
    "load_dim_device",
    "load_dim_language",
    "load_dim_language_overwrite",
    "load_dim_notification_type",
    "load_dim_user_history",
    "load_dim_user_overwrite",
    "sessions_with_profile_at_start",
    "source_change_replication",
    "user_net_changes",
    "warehouse_cold_storage",
    "warehouse_load_restart",
    "warehouse_publish",
    "warehouse_reader_isolation",
]
