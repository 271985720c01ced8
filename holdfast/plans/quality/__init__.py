"""Source table audits and cleaning: constraints, keys, spellings, late arrivals and consistency."""

from holdfast.plans.quality.categories import category_spelling_merge
from holdfast.plans.quality.cleaning import clean_source_tables
from holdfast.plans.quality.consistency import (
    activity_session_reconciliation,
    late_arrival_audit,
)
from holdfast.plans.quality.erasure import deleted_user_erasure
from holdfast.plans.quality.integrity import (
    foreign_key_audit,
    repeated_key_report,
    source_rule_audit,
)

__all__ = [
    "activity_session_reconciliation",
    "category_spelling_merge",
    "clean_source_tables",
    "deleted_user_erasure",
    "foreign_key_audit",
    "late_arrival_audit",
    "repeated_key_report",
    "source_rule_audit",
]
