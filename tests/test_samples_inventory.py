"""Delivery-quality reports, the clean table and the server dimension against DuckDB reference queries."""

import pytest

from fleetpulse.plans import inventory as inv
from fleetpulse.plans import samples as sm
from tests.conftest import assert_matches_sql

CASES = [
    ("quarantine", sm.quarantine_invalid_samples, sm.QUARANTINE_SQL, ["sample_id"]),
    ("redelivery", sm.redelivery_report, sm.REDELIVERY_SQL, ["server_id", "day"]),
    ("late", sm.late_arrival_report, sm.LATE_ARRIVAL_SQL, ["server_id", "day"]),
    ("unknown", sm.unknown_sources, sm.UNKNOWN_SQL, ["server_id", "counter_id"]),
    ("gaps", sm.collection_gaps, sm.GAPS_SQL, ["server_id", "gap_start"]),
    ("ingest", sm.ingest_counter_samples, sm.CLEAN_SQL, ["sample_id"]),
    ("retention", sm.retention_purge, sm.RETENTION_SQL, ["sample_id"]),
    ("merge_inventory", inv.merge_server_inventory, inv.MERGE_INVENTORY_SQL, ["server_id"]),
    ("history", inv.server_inventory_history, inv.HISTORY_SQL, ["server_id", "valid_from"]),
    ("asof", inv.samples_asof_inventory, inv.ASOF_SQL, ["sample_id"]),
    ("silent", inv.silent_servers, inv.SILENT_SQL, ["server_id"]),
    ("cube", inv.fleet_rollup_cube, inv.FLEET_CUBE_SQL, ["level", "environment", "product_version", "day"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_report_matches_sql(spark, request, store, name, query, sql, key):
    folder = request.getfixturevalue(store)
    rows = assert_matches_sql(query(spark, folder), folder, sql, key)
    if name not in ("silent", "unknown"):
        assert rows
