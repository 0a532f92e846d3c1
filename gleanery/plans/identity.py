"""Data quality checks and identity resolution for the mapping between user ids and emails."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import join_on_keys
from gleanery.operators.sessions import (
    SESSION_GAP,
    Measure,
    merge_sessions,
    reaggregate_spans,
    session_spans,
)
from gleanery.plans.web_sessions import (
    REQUEST_MARKER,
    get_identity_links,
    clean_tracked_events,
    extract_user_requests,
)
from gleanery.sources.app_log import parse_log_payloads
from gleanery.sources.datasets import table


def audit_links(
    links: DataFrame,
    app_log: DataFrame,
    user_events: DataFrame,
    marker: str = REQUEST_MARKER,
) -> DataFrame:
    """List the identities that joining the two sources would drop or duplicate.

    ``n`` is the distinct record count of an unmapped identity, or the link count of an ambiguous
    one.
    """

    def count_by_identity(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("identity")).agg(F.count("*").alias("n"))

    requests = parse_log_payloads(
        app_log.select("log_id", "message"), marker, "user_id STRING"
    )
    active_ids = count_by_identity(
        requests.filter(F.col("user_id").isNotNull()).distinct(), "user_id"
    )
    active_emails = count_by_identity(
        user_events.filter(F.col("_p").contains("@")).distinct(), "_p"
    )
    linked_ids = count_by_identity(links, "user_id")
    linked_emails = count_by_identity(links, "user_email")
    problems = {
        "id_unmapped": active_ids.join(linked_ids, "identity", "left_anti"),
        "email_unmapped": active_emails.join(linked_emails, "identity", "left_anti"),
        "id_many_emails": linked_ids.filter(F.col("n") > 1),
        "email_many_ids": linked_emails.filter(F.col("n") > 1),
    }
    problem_dfs = (
        df.select(F.lit(name).alias("problem"), "*") for name, df in problems.items()
    )
    return reduce(DataFrame.union, problem_dfs)


def resolve_identities(links: DataFrame) -> DataFrame:
    """Group linked ids and emails into connected components, each keyed by its smallest id."""
    # Prefix the nodes so an id cannot collide with an email that has the same value.
    edges = links.select(
        F.concat(F.lit("i"), "user_id").alias("src"),
        F.concat(F.lit("e"), "user_email").alias("dst"),
    )
    identities = connected_components(edges).select(
        F.when(F.col("node").startswith("i"), "id").otherwise("email").alias("kind"),
        F.substr("node", F.lit(2)).alias("identity"),
        "component",
    )
    is_id = F.col("kind") == "id"
    component_stats = identities.groupBy("component").agg(
        F.min(F.when(is_id, F.col("identity"))).alias("person_id"),
        F.count_if(is_id).alias("num_ids"),
        F.count_if(~is_id).alias("num_emails"),
    )
    return join_on_keys(identities, component_stats, ["component"]).drop("component")


def sessions_by_person(
    requests: DataFrame,
    events: DataFrame,
    identities: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize requests and events per person, across all of their ids and emails.

    ``identities`` is the output of :func:`resolve_identities`. An unmapped id or email is treated
    as a separate person, and ``person_kind`` indicates whether ``person_id`` is an id or an email.
    Each source is deduplicated and pre-aggregated before the join with the lookup.
    """
    activity = (
        requests.select("user_id", "request_time", "log_id")
        .distinct()
        .select(F.lit("id"), "user_id", "request_time")
        .union(events.distinct().select(F.lit("email"), "user_email", "event_time"))
        .toDF("kind", "identity", "time")
    )
    account_key = F.concat_ws(":", "kind", "identity").alias("account")
    measures = [
        Measure(name, F.sum, (F.col("kind") == kind).cast("long"))
        for name, kind in (("num_requests", "id"), ("num_events", "email"))
    ]
    account_activity = activity.select(account_key, "kind", "time")
    account_spans = session_spans(account_activity, "account", "time", gap, measures)
    person_lookup = identities.select(
        account_key, F.concat(F.lit("id:"), "person_id").alias("owner")
    )
    person_key = F.coalesce("owner", "account")
    person_spans = account_spans.join(person_lookup, "account", "left").withColumn(
        "person", person_key
    )
    sessions = merge_sessions(
        reaggregate_spans(person_spans, "person", gap, measures),
        "person",
        gap,
        measures,
    )
    key_parts = F.split("person", ":", 2)
    result = sessions.select(
        key_parts[0].alias("person_kind"), key_parts[1].alias("person_id"), "*"
    )
    return result.drop("person")


def identity_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the id-to-email mapping against the application log and the tracked events."""
    links = get_identity_links(table(spark, folder, "id_map"))
    return audit_links(
        links, table(spark, folder, "app_log"), table(spark, folder, "user_events")
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the id-to-email mapping into one identity cluster per person."""
    return resolve_identities(get_identity_links(table(spark, folder, "id_map")))


def person_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's sessions across both sources and all of their accounts."""
    return sessions_by_person(
        extract_user_requests(table(spark, folder, "app_log")),
        clean_tracked_events(table(spark, folder, "user_events")),
        identity_clusters(spark, folder),
    )
