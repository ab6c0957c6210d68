"""Referrer attribution for web visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from clickweir.functions.times import local_date
from clickweir.functions.urls import url_host

DIRECT_REFERRER = "(direct)"


def attribute_visits(hits: DataFrame) -> DataFrame:
    """Count visits, page views, bounces and visitors by the local day and referrer of each visit's first hit."""
    page_views = (
        hits.selectExpr(
            "*", "map_from_arrays(query_params.name, query_params.value) AS params"
        )
        .filter("params['e'] = 'pv' AND params['sid'] != '' AND params['eid'] != ''")
        .select(
            expr("params['sid'] AS visit"),
            expr("params['eid'] AS event_id"),
            struct(
                "collector_tstamp",
                "line_id",
                coalesce(url_host("referer_uri"), lit(DIRECT_REFERRER)).alias(
                    "referrer_host"
                ),
                expr("nullif(params['duid'], '') AS visitor"),
            ).alias("hit"),
        )
    )
    visits = page_views.groupBy("visit").agg(
        F.min("hit").alias("first"), count_distinct("event_id").alias("page_views")
    )
    visit_date = local_date("first.collector_tstamp").alias("local_date")
    return visits.groupBy(visit_date, "first.referrer_host").agg(
        count("*").alias("visits"),
        F.sum("page_views").alias("page_views"),
        count_if(col("page_views") == 1).alias("bounces"),
        count_distinct("first.visitor").alias("visitors"),
    )
