"""Classify web referrers by traffic source and medium."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickweir.functions.sql_text import literal
from clickweir.functions.urls import url_host


class ReferrerSource(NamedTuple):
    """The traffic source name and medium of a known referrer."""

    source_name: str
    medium: str


def classify_referrers(
    hits: DataFrame,
    known_hosts: Mapping[str, ReferrerSource],
    internal_domains: Collection[str] = (),
) -> DataFrame:
    """Add ``referrer_host``, ``medium`` and ``source_name`` to collector records.

    A referrer is internal if it matches the request host or belongs to an internal domain. Otherwise
    the longest domain suffix match in ``known_hosts`` determines the source. Bind the lookup
    arguments to use this function as an enrichment.
    """
    internal_conditions = [
        "referrer_host = lower(hostname)",
        *map(_host_in_domain_sql, internal_domains),
    ]
    cases = [
        "WHEN referrer_host IS NULL THEN NULL",
        f"WHEN {' OR '.join(internal_conditions)} THEN {_label_sql('internal')}",
    ]
    for host in sorted(known_hosts, key=len, reverse=True):
        source_name, medium = known_hosts[host]
        cases.append(
            f"WHEN {_host_in_domain_sql(host)} THEN {_label_sql(medium, source_name)}"
        )
    label = expr(f"CASE {' '.join(cases)} ELSE {_label_sql('unknown')} END")
    labelled = hits.withColumn("referrer_host", url_host("referer_uri")).withColumn(
        "label", label
    )
    return labelled.select("*", "label.*").drop("label")


def _host_in_domain_sql(domain: str) -> str:
    return f"endswith('.' || referrer_host, {literal('.' + domain.lower())})"


def _label_sql(medium: str, source_name: str | None = None) -> str:
    source_name_sql = (
        "cast(NULL AS string)" if source_name is None else literal(source_name)
    )
    return (
        f"named_struct('medium', {literal(medium)}, 'source_name', {source_name_sql})"
    )
