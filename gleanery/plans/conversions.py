"""Conversion analyses: funnel drop-off and referrer attribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import percent
from gleanery.functions.times import shift
from gleanery.operators.columns import compute_once
from gleanery.operators.history import aggregate_as_of
from gleanery.operators.sessions import Measure, earliest, latest
from gleanery.plans.web_sessions import clean_tracked_events
from gleanery.sources.datasets import load, resolve_dataset_path
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize

CONVERSION = "Upgraded Plan"
FUNNEL_STEPS = ("viewed home", "opened project", "viewed plans", CONVERSION)
OWN_HOST = "app.example"


def funnel(
    events: DataFrame, steps: Sequence[str], max_duration: timedelta
) -> DataFrame:
    """Count the users who reach each funnel step, in order and within ``max_duration``.

    Any first-step event can start a sequence. Other events may occur between steps, and events with
    equal timestamps do not advance it. Only the latest-starting sequence to reach an event matters,
    as it leaves the most time. Each step is therefore a single as-of lookup, with no pairwise join.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    event = F.col("event")
    event_time = F.col("event_time")
    start_time = F.col("began")
    funnel_events = materialize(
        events.filter(event.isin(*steps))
        .select("user_email", event_time, event)
        .distinct()
    )

    def get_step_events(step: str) -> DataFrame:
        return funnel_events.filter(event == step).drop("event")

    step_dfs = [get_step_events(steps[0]).withColumn("began", event_time)]
    for step in steps[1:]:
        combined = step_dfs[-1].unionByName(
            get_step_events(step), allowMissingColumns=True
        )
        measures = [Measure("began", F.max, start_time)]
        sequences = aggregate_as_of(
            combined,
            "user_email",
            "event_time",
            start_time.isNull(),
            measures,
            inclusive=False,
        )
        step_dfs.append(
            materialize(sequences.filter(event_time <= shift(start_time, max_duration)))
        )

    counts = F.array(
        *(df.agg(F.count_distinct("user_email")).scalar() for df in step_dfs)
    )
    step_index = F.col("place")
    num_users = F.col("num_users")
    return (
        events.sparkSession.range(1, numPartitions=1)
        .select(counts.alias("counts"))
        .select("counts", F.posexplode("counts").alias("place", "num_users"))
        .select(
            (step_index + 1).alias("step"),
            F.lit(list(steps))[step_index].alias("event"),
            num_users,
            percent(num_users, F.get("counts", 0)).alias("pct_of_first"),
            percent(num_users, F.get("counts", step_index - 1)).alias(
                "pct_of_previous"
            ),
        )
    )


def attribute_conversions(
    events: DataFrame, conversion: str, own_host: str
) -> DataFrame:
    """Count first-touch and last-touch conversions for each external ``source``.

    A source is a referrer host. Ties break by ascending source; unattributed conversions get null.
    """
    host = F.regexp_extract(F.lower("referrer"), r"\Ahttps?://([^/?#:]+)", 1)
    is_touchpoint = ~F.col("source").isin("", own_host.lower())
    is_conversion = F.col("event") == conversion
    relevant_events = compute_once(events, "source", host).filter(
        is_touchpoint | is_conversion
    )
    models = earliest("first", "event_time", "source"), latest(
        "last", "event_time", "source"
    )
    measures = [
        model._replace(value=F.when(is_touchpoint, model.value)) for model in models
    ]
    attributed = aggregate_as_of(
        relevant_events, "user_email", "event_time", is_conversion, measures
    )
    source_cols = [F.col(f"{model.name}.source").alias(model.name) for model in models]
    by_source = (
        attributed.select(*source_cols)
        .unpivot([], None, "way", "source")
        .groupBy("source")
    )
    return by_source.agg(
        *(F.count_if(F.col("way") == m.name).alias(f"{m.name}_touch") for m in models)
    )


def run_funnel(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    steps: tuple[str, ...] = FUNNEL_STEPS,
    allowed_seconds: int = 604_800,
) -> DataFrame:
    """Report user counts and drop-off for each funnel step within the conversion window."""
    events = clean_tracked_events(load(spark, "user_events", input_path))
    report = materialize(funnel(events, steps, timedelta(seconds=allowed_seconds)))
    write_outputs({"funnel": report.orderBy("step")}, output_path)
    return report


def run_conversion_sources(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    conversion: str = CONVERSION,
    own_host: str = OWN_HOST,
) -> DataFrame:
    """Attribute each conversion to its first-touch and last-touch external referrers."""
    events = clean_tracked_events(load(spark, "user_events", input_path))
    report = materialize(attribute_conversions(events, conversion, own_host))
    sorted_report = report.orderBy(F.desc("first_touch"), "source")
    write_outputs({"conversion_sources": sorted_report}, output_path)
    return report


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Run the funnel job from home page view to upgrade, with a one-week conversion window."""
    return run_funnel(
        spark,
        resolve_dataset_path(spark, folder, "user_events"),
        new_scratch_path(spark, "funnel"),
    )


def conversions_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job that attributes upgrades to external referrers."""
    output_path = new_scratch_path(spark, "conversion-sources")
    return run_conversion_sources(
        spark, resolve_dataset_path(spark, folder, "user_events"), output_path
    )
