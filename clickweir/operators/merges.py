"""Per-key deduplication and aggregation whose results do not depend on how the input is batched.

Each ``to_*_versions`` function projects input rows to the target table's schema. The matching
reducer accepts any mix of new and existing rows, as required by ``KeyedTable.merge``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from clickweir.functions.text import nulls_last
from clickweir.sources.tables import HUB_KEY

HUB_EVENT_KEY = [*HUB_KEY, "event_id"]
RECORD_KEY = ["table_name", "record_id"]

EVENT_PRECEDENCE = (
    "collector_tstamp",
    "etl_tstamp",
    "device_created_tstamp",
    "session_id",
    "user_id",
    "screen_name",
    "se_action",
)
_DUPLICATE_AGGREGATES = {
    "copies": F.sum,
    "last_collected": F.max,
    "first_created": F.min,
    "last_created": F.max,
}
_RECORD_PRECEDENCE = (
    "updated_at",
    "extract_date",
    "amount",
    "status",
    "note",
    "account_ref",
)
_DEVICE_ATTRIBUTES = {
    "last_user_id": "user_id",
    "last_screen": "screen_name",
    "last_tracker_version": "tracker_version",
}


def to_event_versions(events: DataFrame) -> DataFrame:
    """Project events to the schema of the deduplicated event table."""
    return events.selectExpr(
        "*",
        "1L AS copies",
        "collector_tstamp AS last_collected",
        "device_created_tstamp AS first_created",
        "device_created_tstamp AS last_created",
    )


def first_copies(versions: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the earliest row and aggregates over all its duplicates."""
    event_columns = [
        name for name in versions.columns if name not in _DUPLICATE_AGGREGATES
    ]
    # Break ties on the remaining columns so the result is deterministic.
    earliest = F.min(
        struct(nulls_last(*EVENT_PRECEDENCE), struct(*event_columns).alias("event"))
    )
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in _DUPLICATE_AGGREGATES.items()
    ]
    deduplicated = versions.groupBy("event_id").agg(
        earliest.alias("first"), *aggregates
    )
    return deduplicated.select("first.event.*", *_DUPLICATE_AGGREGATES)


def id_reused() -> Column:
    """Return whether a deduplicated event's duplicates have different creation times."""
    return expr("coalesce(first_created < last_created, false)")


def first_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate by hub and event id, keeping the earliest enqueued event."""
    arrival_order = struct(
        "enqueued_time", "partition_id", "message_offset", "event_index"
    )
    earliest = min_by(struct("*"), arrival_order)
    return events.groupBy(HUB_EVENT_KEY).agg(earliest.alias("first")).select("first.*")


def to_record_versions(records: DataFrame) -> DataFrame:
    """Project valid extract records to the schema of the current-state table."""
    return records.filter("is_sound").select(*RECORD_KEY, *_RECORD_PRECEDENCE)


def latest_records(versions: DataFrame) -> DataFrame:
    """Return the latest version per table and record id, by update time and then extract date."""
    latest = F.max(struct(*_RECORD_PRECEDENCE))
    return (
        versions.groupBy(RECORD_KEY)
        .agg(latest.alias("latest"))
        .select(*RECORD_KEY, "latest.*")
    )


def to_device_versions(events: DataFrame) -> DataFrame:
    """Project events to the device table's schema, storing each attribute with its event timestamps."""
    attribute_exprs = [
        f"if({source} != '', struct(collector_tstamp, device_created_tstamp, {source} AS value), NULL)"
        f" AS {name}"
        for name, source in _DEVICE_ATTRIBUTES.items()
    ]
    return events.filter("domain_userid != ''").selectExpr(
        "domain_userid",
        "collector_tstamp AS first_seen",
        "collector_tstamp AS last_seen",
        *attribute_exprs,
        "session_index AS max_session_index",
    )


def latest_device_facts(versions: DataFrame) -> DataFrame:
    """Return each device's latest attributes; blank or older values never overwrite existing ones."""
    return versions.groupBy("domain_userid").agg(
        F.min("first_seen").alias("first_seen"),
        *(
            F.max(name).alias(name)
            for name in ("last_seen", *_DEVICE_ATTRIBUTES, "max_session_index")
        ),
    )


def extract_device_values(devices: DataFrame) -> DataFrame:
    """Replace each timestamped attribute struct in the device table with its value."""
    return devices.withColumns(
        {name: col(f"{name}.value") for name in _DEVICE_ATTRIBUTES}
    )
