"""Every job with a plain-SQL statement of its result is compared with that
SQL, run by DuckDB over the same tables. The ``odd`` tables carry nulls,
redelivered records, repeated keys and malformed payloads."""

from __future__ import annotations

import pytest

from adpulse.plans import attribution
from tests.conftest import assert_same_rows, data_folder, run_sql


def test_device_clusters_match_label_propagation(spark):
    folder = data_folder("sf0.001")
    assert_same_rows(attribution.device_id_clusters(spark, folder), run_sql(folder, attribution.DEVICE_ID_CLUSTERS_SQL))
