"""Detect coordinated scanning from requests for nonexistent endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.measures import NOT_FOUND_STATUS
from logtally.operators.graph import connected_components
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize


def scanner_groups(requests: DataFrame) -> DataFrame:
    """Group users into connected components by the dead endpoints they probe in common.

    An endpoint is dead if it has only ever returned 404. A group's ID is its smallest
    ``user_id``.
    """
    edges = materialize(_probe_links(requests), "probe_links")
    components = connected_components(edges.select("user_id", "first_prober"))
    probers = materialize(
        edges.groupBy("user_id")
        .agg(F.sum("paths").alias("dead_endpoints"))
        .join(components, F.col("user_id") == F.col("node"), "left")
        .select(
            "user_id", F.coalesce("root", "user_id").alias("group_id"), "dead_endpoints"
        ),
        "probers",
    )
    group_sizes = probers.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(probers, group_sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size", "dead_endpoints"
    )


def _probe_links(requests: DataFrame) -> DataFrame:
    """Link each dead endpoint's users to its smallest ``user_id``, giving n edges, not n * n."""
    is_not_found = F.col("status") == NOT_FOUND_STATUS
    visits = materialize(
        requests.filter(F.col("endpoint").isNotNull())
        .select(
            "endpoint",
            is_not_found.alias("not_found"),
            F.when(is_not_found, F.col("user_id")).alias("user_id"),
        )
        .distinct(),
        "visits",
    )
    dead_endpoints = (
        visits.groupBy("endpoint")
        .agg(
            F.bool_and("not_found").alias("is_dead"),
            F.min("user_id").alias("first_prober"),
        )
        .filter(F.col("is_dead") & F.col("first_prober").isNotNull())
        .drop("is_dead")
    )
    return (
        join_lookup(
            visits.filter(F.col("user_id").isNotNull()), dead_endpoints, ["endpoint"]
        )
        .groupBy("user_id", "first_prober")
        .agg(F.count("*").alias("paths"))
    )
