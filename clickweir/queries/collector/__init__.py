"""Jobs for encoding and decoding collector records and analyzing their web hits."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2

from clickweir.analytics.web import attribute_visits
from clickweir.functions.text import is_non_blank
from clickweir.operators.collector import (
    decode_lines,
    encode_records,
    extract_web_hits,
    wrap_messages,
)
from clickweir.operators.enrich import error_codes
from clickweir.operators.referrers import ReferrerSource, classify_referrers
from clickweir.plans.ingestion import write_routed_events
from clickweir.queries.inputs import read_messages_for_parsing, registry
from clickweir.sources.scratch import checkpoint_eagerly, scratch_folder
from clickweir.sources.tables import POSITION_KEY, read_table

# Source name and medium for each known referrer host.
KNOWN_HOSTS = {
    "seek.example": ReferrerSource("Seek", "search"),
    "mail.seek.example": ReferrerSource("Seek Mail", "email"),
    "post.example": ReferrerSource("Post", "email"),
    "chatter.example": ReferrerSource("Chatter", "social"),
}


def _read_collector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collector_lines", spread=True)


def collector_records_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Export messages as base64 Thrift lines in gzipped text files and return each line with its log position."""
    records = encode_records(wrap_messages(read_messages_for_parsing(spark, folder)))
    records.select("line").write.text(
        scratch_folder(spark, "collector-lines"), compression="gzip"
    )
    return records.select(*POSITION_KEY, "timestamp_ms", "line")


def collector_records_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode collector lines into fields and flag corrupt records."""
    return decode_lines(_read_collector_lines(spark, folder)).select(
        "line_id",
        "is_corrupt",
        "collector_tstamp",
        "ip_address",
        "collector",
        "user_agent",
        "referer_uri",
        "request_path",
        "querystring",
        "content_type",
        "hostname",
        "network_user_id",
        sha2("body", 256).alias("body_digest"),
        array_join("headers", "\n").alias("headers"),
    )


def querystring_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web hit's decoded query parameters and quarantine hits that fail to decode."""
    hits = extract_web_hits(
        decode_lines(_read_collector_lines(spark, folder))
    ).selectExpr(
        "line_id", "query_params", "if(query_params IS NULL, line, NULL) AS line"
    )
    hits = checkpoint_eagerly(hits)
    hits.filter("query_params IS NULL").write.json(
        scratch_folder(spark, "rejected-hits")
    )
    return hits.selectExpr(
        "line_id", "inline(query_params) AS (param_name, param_value, occurrences)"
    )


def referrer_classify(
    spark: SparkSession,
    folder: str,
    known_hosts: Mapping[str, ReferrerSource] = KNOWN_HOSTS,
    internal_domains: Collection[str] = (),
) -> DataFrame:
    """Classify each web hit's referrer as internal, a known source or unknown."""
    hits = decode_lines(_read_collector_lines(spark, folder)).filter(
        is_non_blank("querystring")
    )
    classified_df = classify_referrers(hits, known_hosts, internal_domains)
    return classified_df.select("line_id", "referrer_host", "medium", "source_name")


def web_session_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute web sessions to referring sites and count bounces (single-page sessions)."""
    return attribute_visits(
        extract_web_hits(decode_lines(_read_collector_lines(spark, folder)))
    )
