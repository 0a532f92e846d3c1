"""Fixture for capturing the query plans that an operator executes."""

from __future__ import annotations

import pytest

from gleanery.storage import scratch
from tests.support import describe_executed_plan


@pytest.fixture
def saved_plans(monkeypatch) -> list[str]:
    """Collect the physical plan nodes of every table saved during a test."""
    plan_nodes = []
    write_and_read = scratch._write_and_read

    def write_and_read_spy(df, location):
        plan_nodes.extend(describe_executed_plan(df))
        return write_and_read(df, location)

    monkeypatch.setattr(scratch, "_write_and_read", write_and_read_spy)
    return plan_nodes
