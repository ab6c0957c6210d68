"""The service's input tables, read with explicit schemas from ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.storage import to_stream_source_path

# Parsing parallelism normally follows Spark's input splits. If the input has fewer row groups than there
# are cores, set this to the number of partitions to shuffle it into before parsing.
PARSE_TASKS_SETTING = "spark.clickweir.parseTasks"

HUB_KEY = ["event_namespace", "event_hub"]
PARTITION = [*HUB_KEY, "partition_id"]
POSITION_KEY = [*PARTITION, "message_offset"]
EVENT_POSITION_KEY = [*POSITION_KEY, "event_index"]

SCHEMAS = {
    "hub_messages": """
        message_offset bigint, sequence_number bigint, event_namespace string, event_hub string,
        partition_id bigint, enqueued_time timestamp, publisher string, body binary""",
    "schema_registry": """
        schema_uri string, repository string, priority int, vendor_prefixes array<string>,
        json_schema string""",
    "collector_lines": "line_id bigint, line string",
    "landed_events": """
        event_id string, event string, app_id string, platform string, tracker_version string,
        user_id string, domain_userid string, collector_tstamp timestamp, etl_tstamp timestamp,
        device_created_tstamp timestamp, device_sent_tstamp timestamp, lang string,
        se_category string, se_action string, se_label string, se_property string,
        se_value double, screen_name string, session_id string, previous_session_id string,
        session_index int,
        mobile_context array<struct<os_type: string, os_version: string, device_model: string,
                                    network_type: string, carrier: string>>""",
    "event_lines": "line_id bigint, line string",
    "load_configs": """
        config_id bigint, group_id bigint, environment_name string, conn_name string,
        active_flag string, run_mode string, run_frequency string, target_table_name string,
        event_struct_layout string""",
    "connection_configs": """
        db_name string, env string, event_namespace string, event_hub string,
        event_storage_account string, event_container_name string, event_folder_location string,
        event_consumer_group string, kv_scope string, secret_url string""",
    "run_ledger": """
        run_id bigint, config_id bigint, environment_name string, start_run_timestamp timestamp,
        end_run_timestamp timestamp, target_table_name string, last_known_status string,
        first_processed_record_timestamp timestamp, last_processed_record_timestamp timestamp,
        final_records_processed bigint, create_timestamp timestamp, update_timestamp timestamp""",
    "run_requests": """
        request_id bigint, kind string, requested_at timestamp, group_id bigint,
        environment_name string, config_id bigint, event_namespace string, event_hub string,
        start_text string, end_text string, target_table_name string, run_id bigint,
        new_status string, records_processed bigint""",
    "progress_reports": "report_id bigint, sampled_at timestamp, report string",
    "stored_files": "file_path string, container string, modified_at timestamp, content binary",
    "copy_manifests": "manifest_id bigint, kind string, content string",
    "layout_drafts": "layout_id bigint, layout string",
}
SCHEMAS["public_messages"] = SCHEMAS["hub_messages"]


def read_table(
    spark: SparkSession, folder: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition per ``PARSE_TASKS_SETTING`` before heavy per-row work."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
    return repartition_for_parsing(df, df.columns[0]) if spread else df


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    spread: bool = False,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream an input table from a single file or a folder that receives new files."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    stream_df = reader.parquet(
        to_stream_source_path(spark, f"{folder}/{table_name}.parquet")
    )
    return (
        repartition_for_parsing(stream_df, stream_df.columns[0])
        if spread
        else stream_df
    )


def repartition_for_parsing(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by the given column if ``PARSE_TASKS_SETTING`` is set for the session."""
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return (
        df.repartition(int(num_partitions), partition_column) if num_partitions else df
    )
