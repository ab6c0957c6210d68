"""Read the partitioned message log as a stream from Kafka or a file source."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickweir.functions.sql_text import literal
from clickweir.sources.storage import to_stream_source_path
from clickweir.sources.tables import SCHEMAS

# Maps each message log column to the corresponding column of Spark's Kafka source.
KAFKA_COLUMNS = {
    "message_offset": "offset",
    "sequence_number": "offset",
    "event_hub": "topic",
    "partition_id": "partition",
    "enqueued_time": "timestamp",
    "publisher": "key",
    "body": "value",
}


class Subscription(NamedTuple):
    """An event hub, its consumer group, and the ``scope/name`` of the secret used to access it."""

    event_namespace: str
    event_hub: str
    consumer_group: str
    secret_name: str | None = None


def messages_from_kafka(kafka_df: DataFrame, namespace: str) -> DataFrame:
    """Convert Kafka source records to the message log schema."""
    columns = {name: col(source_name) for name, source_name in KAFKA_COLUMNS.items()}
    columns["event_namespace"] = lit(namespace)
    schema = StructType.fromDDL(SCHEMAS["hub_messages"])
    return kafka_df.select(
        [columns[f.name].cast(f.dataType).alias(f.name) for f in schema]
    )


def read_message_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    namespace: str = "",
    subscriptions: Sequence[Subscription] | None = None,
) -> DataFrame:
    """Stream the message log with the given reader options, limited to ``subscriptions`` if provided.

    ``kafka`` requires Spark's Kafka connector. Without subscriptions, the options specify the topics, which
    belong to ``namespace``. Any other format is a file source whose ``path`` holds files in the log's schema.
    """
    if source_format != "kafka":
        file_options = {
            **options,
            "path": to_stream_source_path(spark, options["path"]),
        }
        messages_df = spark.readStream.format(source_format).load(
            schema=SCHEMAS["hub_messages"], **file_options
        )
        return (
            messages_df
            if subscriptions is None
            else filter_by_subscriptions(messages_df, subscriptions)
        )
    reader_configs = [(namespace, options)]
    if subscriptions is not None:
        reader_configs = [
            (sub.event_namespace, build_kafka_options(options, sub))
            for sub in subscriptions
        ]
    streams = (
        messages_from_kafka(spark.readStream.format("kafka").load(**opts), ns)
        for ns, opts in reader_configs
    )
    return reduce(DataFrame.union, streams)


def build_kafka_options(
    options: Mapping[str, str], subscription: Subscription
) -> dict[str, str]:
    """Build the Kafka reader options for a subscription, substituting ``{namespace}`` in option values."""
    resolved = {
        key: value.replace("{namespace}", subscription.event_namespace)
        for key, value in options.items()
    }
    return resolved | {
        "subscribe": subscription.event_hub,
        "kafka.group.id": subscription.consumer_group,
    }


def filter_by_subscriptions(
    messages_df: DataFrame, subscriptions: Sequence[Subscription]
) -> DataFrame:
    """Filter messages to the subscribed hubs. File sources use the filter to prune partitions and row groups."""
    predicates = (
        f"event_namespace = {literal(ns)} AND event_hub = {literal(hub)}"
        for ns, hub, *_ in subscriptions
    )
    return messages_df.filter(" OR ".join(predicates) or "false")
