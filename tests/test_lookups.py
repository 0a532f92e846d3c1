"""Test that a bucketed lookup table is joined without being shuffled, in any session."""

from __future__ import annotations

import pytest

from gleanery.plans import web_sessions
from gleanery.plans.lookups import run_store_lookup
from gleanery.plans.searches import age_group_stats
from gleanery.session import session_settings
from gleanery.sources.datasets import load, resolve_dataset_path, table
from tests.support import assert_rows_equal, describe_executed_plan


def search_stats(spark, folder, users):
    return age_group_stats(table(spark, folder, "searches"), users)


def matching_sessions(spark, folder, id_map):
    requests = web_sessions.extract_user_requests(table(spark, folder, "app_log"))
    events = web_sessions.clean_tracked_events(table(spark, folder, "user_events"))
    return web_sessions.find_overlapping_sessions(
        requests, events, web_sessions.get_identity_links(id_map)
    )


@pytest.mark.parametrize(
    ("dataset", "analysis"),
    [("search_users", search_stats), ("id_map", matching_sessions)],
)
def test_bucketed_lookup_is_not_shuffled(
    spark, awkward_folder, tmp_path, dataset, analysis
):
    location = f"{tmp_path}/it's stored"
    run_store_lookup(
        spark, dataset, resolve_dataset_path(spark, awkward_folder, dataset), location
    )
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = analysis(spark, awkward_folder, load(spark, dataset, location))
        plan_nodes = describe_executed_plan(actual)
    # The lookup is the right side of the join, so its plan nodes directly follow the join node.
    (scan_idx,) = (i for i, node in enumerate(plan_nodes) if "Bucketed: true" in node)
    join_idx = max(
        i for i, node in enumerate(plan_nodes[:scan_idx]) if "MergeJoin" in node
    )
    assert not [
        node
        for node in plan_nodes[join_idx:scan_idx]
        if "Exchange" in node or "Scan" in node
    ]
    assert_rows_equal(
        actual, analysis(spark, awkward_folder, table(spark, awkward_folder, dataset))
    )


def test_store_lookup_rejects_existing_folder(spark, awkward_folder, tmp_path):
    with pytest.raises(FileExistsError):
        run_store_lookup(
            spark,
            "id_map",
            resolve_dataset_path(spark, awkward_folder, "id_map"),
            str(tmp_path),
        )
