"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import pytest

from adpulse.plans import  trending
from tests.conftest import data_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_views_are_grouped_in_tasks_of_limited_rows(spark):
    text = plan_text(trending.item_window_counts(spark, data_folder("sf0.001")))
    shuffles = [line for line in text.splitlines() if "hashpartitioning" in line]
    assert len(shuffles) == 3 and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_scans_read_only_needed_columns(spark):
    text = plan_text(trending.hot_items_top5_hourly(spark, data_folder("sf0.001")))
    columns = text.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert sorted(c.split("#")[0] for c in columns) == ["offset", "partition", "topic", "value"]
