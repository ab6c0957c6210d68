"""Jobs for each ingestion stage, from raw messages to flattened events, plus data quality reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.json_values import as_object_sql
from clickweir.operators.enrich import (
    MALFORMED_PAYLOAD,
    Enrichment,
    error_codes,
    with_collector_time,
    with_visit_columns,
)
from clickweir.operators.entities import URI_PARTS, explode_entities, with_uri_parts
from clickweir.operators.flatten import good_flat_events
from clickweir.operators.payloads import (
    explode_payloads,
    explode_raw_payloads,
    with_invalid_keys,
    with_tracker_columns,
)
from clickweir.operators.quality import reconcile_ingestion, triage_errors
from clickweir.plans.ingestion import write_routed_events
from clickweir.plans.layout_drafts import evaluate_drafts
from clickweir.plans.layout_fill import write_layout_tables
from clickweir.queries.inputs import (
    load_validated_events,
    read_messages_for_parsing,
    registry,
)
from clickweir.sources.scratch import materialize, scratch_folder
from clickweir.sources.tables import EVENT_POSITION_KEY, read_table

# The most commonly used columns of a flattened event after applying `with_visit_columns`.
EVENT_OVERVIEW_COLUMNS = [
    *EVENT_POSITION_KEY,
    "event_id",
    "event",
    "app_id",
    "user_id",
    "collector_tstamp",
    "device_created_tstamp",
    "se_label",
    "se_value",
    "client_session_id",
    "screen_name",
    "os_type",
]


def _load_flat_events(
    spark: SparkSession,
    folder: str,
    keep: Sequence[str],
    enrichments: Sequence[Enrichment] = (),
) -> DataFrame:
    return good_flat_events(
        read_messages_for_parsing(spark, folder),
        registry(spark, folder),
        keep,
        enrichments,
    )


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid events from the raw messages, enriched with session, screen and OS columns."""
    return _load_flat_events(
        spark, folder, EVENT_POSITION_KEY, [with_visit_columns]
    ).select(EVENT_OVERVIEW_COLUMNS)


def payload_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each message into one row per tracker event, or a single error row if it is malformed."""
    return explode_raw_payloads(read_messages_for_parsing(spark, folder)).selectExpr(
        *EVENT_POSITION_KEY,
        "payload_version",
        "array_size(map_keys(params)) AS key_count",
        "params['eid'] AS raw_event_id",
        "params['uid'] AS raw_user_id",
        f"if(params IS NULL, '{MALFORMED_PAYLOAD}', NULL) AS error_code",
    )


def tracker_field_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each event's abbreviated tracker keys to typed columns and list the invalid keys."""
    events = explode_payloads(
        with_collector_time(read_messages_for_parsing(spark, folder))
    )
    return with_tracker_columns(
        with_invalid_keys(events.filter("params IS NOT NULL"))
    ).select(
        *EVENT_POSITION_KEY,
        "event",
        "event_id",
        "app_id",
        "platform",
        "tracker_version",
        "user_id",
        "domain_userid",
        "os_timezone",
        "lang",
        "collector_tstamp",
        "device_created_tstamp",
        "device_sent_tstamp",
        "se_category",
        "se_action",
        "se_label",
        "se_value",
        "screen_width",
        "screen_height",
        "invalid_keys",
    )


def entity_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per context and custom event, with its schema URI parsed into components."""
    entities = explode_entities(
        explode_payloads(read_messages_for_parsing(spark, folder))
    )
    return with_uri_parts(entities).selectExpr(
        *EVENT_POSITION_KEY,
        "source_key",
        "entity_index",
        *URI_PARTS,
        f"size({as_object_sql('data')}) AS field_count",
    )


def _filled_columns_sql(df: DataFrame, prefix: str) -> str:
    column_names = sorted(name for name in df.columns if name.startswith(prefix))
    non_null_names_sql = ", ".join(
        f"if({name} IS NULL, NULL, '{name}')" for name in column_names
    )
    return f"concat_ws(',', array({non_null_names_sql}))"


def contexts_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the wide event table and select typed values from its context columns."""
    events = materialize(_load_flat_events(spark, folder, EVENT_POSITION_KEY))
    session_sql = "contexts_org_example_tracker_client_session_1[0]"
    return events.selectExpr(
        *EVENT_POSITION_KEY,
        f"{_filled_columns_sql(events, 'contexts_')} AS context_columns",
        "array_size(contexts_com_example_page_1) AS page_count",
        "element_at(contexts_com_example_page_1, -1).page_category AS last_page_category",
        "contexts_org_example_tracker_mobile_context_1[0].carrier AS carrier",
        f"{session_sql}.sessionIndex AS client_session_index",
        f"{session_sql}.previousSessionId AS previous_session_id",
        "contexts_com_example_payment_1[0].amount AS payment_amount",
        "contexts_com_example_payment_2[0].cents AS payment_cents",
        "contexts_net_example_ad_partner_offerslot_1[0].paid AS offer_paid",
    )


def unstruct_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the wide event table and select typed values from its custom event columns."""
    events = materialize(_load_flat_events(spark, folder, EVENT_POSITION_KEY))
    tracker_prefix = "unstruct_event_org_example_tracker"
    return events.selectExpr(
        *EVENT_POSITION_KEY,
        f"nullif({_filled_columns_sql(events, 'unstruct_event_')}, '') AS event_column",
        f"{tracker_prefix}_screen_view_1.id AS screen_id",
        f"{tracker_prefix}_screen_view_1.name AS screen_name",
        f"{tracker_prefix}_application_background_1.backgroundIndex AS background_index",
        "unstruct_event_com_example_page_1.tag AS page_tag",
        "unstruct_event_com_example_page_1.values.page_name AS page_name",
    )


def layout_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project all valid events onto each configured layout and report non-null counts per column."""
    configs = read_table(spark, folder, "load_configs")
    events = _load_flat_events(spark, folder, keep=())
    return write_layout_tables(events, configs, scratch_folder(spark, "layouts"))


def layout_value_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Write all valid events in each draft layout and count the values preserved and lost per field."""
    drafts = read_table(spark, folder, "layout_drafts")
    return evaluate_drafts(
        _load_flat_events(spark, folder, keep=()),
        drafts,
        scratch_folder(spark, "drafts"),
    )


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted, rejected and duplicate events per hub and local date."""
    return reconcile_ingestion(load_validated_events(spark, folder))


def bad_event_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Group errors by app and tracker version to identify the build that causes them."""
    return triage_errors(load_validated_events(spark, folder))
