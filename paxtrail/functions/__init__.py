"""Column-level building blocks: parsing, keys and labels."""

from paxtrail.functions.columns import (
    CATEGORY_FLAGS,
    GENDER_LABELS,
    alert_key,
    audit_time,
    colon_time,
    division_code,
    event_time,
    flight_date,
    gender_label,
    ingest_prefilter,
    journey_key,
    key_group,
    valid_document,
)

__all__ = [
    "CATEGORY_FLAGS",
    "GENDER_LABELS",
    "alert_key",
    "audit_time",
    "colon_time",
    "division_code",
    "event_time",
    "flight_date",
    "gender_label",
    "ingest_prefilter",
    "journey_key",
    "key_group",
    "valid_document",
]
