"""Explicit schemas of the monitor's tables.

Readers and streams always pass these instead of inferring: a streaming file
source requires a schema, and a fixed schema keeps a malformed landed file from
silently changing column types.  All times are UTC instants (Spark
``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERF_COUNTERS = _schema(
    ("counter_id", _I), ("object_name", _S), ("counter_name", _S), ("kind", _S),
    ("unit", _S), ("scope", _S), ("base_counter_id", _I),
)

ALERT_RULES = _schema(
    ("rule_id", _I), ("counter_id", _I), ("server_id", _L), ("instance_name", _S), ("op", _S),
    ("threshold", _D), ("sustain_minutes", _I), ("cooldown_minutes", _I), ("severity", _S),
    ("notify_email", _S), ("enabled", _B),
)

SERVER_INVENTORY = _schema(
    ("server_id", _L), ("reported_at", _TS), ("host_name", _S), ("instance_name", _S),
    ("environment", _S), ("product_version", _S), ("edition", _S), ("cpu_cores", _I),
    ("memory_mb", _L), ("time_zone", _S), ("owner_email", _S), ("monitoring_enabled", _B),
    ("is_deleted", _B),
)

COUNTER_SAMPLES = _schema(
    ("sample_id", _L), ("server_id", _L), ("counter_id", _I), ("instance_name", _S),
    ("collected_at", _TS), ("value", _D), ("ingested_at", _TS),
)

WAIT_SNAPSHOTS = _schema(
    ("snapshot_id", _L), ("server_id", _L), ("captured_at", _TS), ("server_started_at", _TS),
    ("wait_type", _S), ("waiting_tasks", _L), ("wait_time_ms", _L), ("max_wait_time_ms", _L),
    ("signal_wait_time_ms", _L),
)

QUERY_STATS = _schema(
    ("stat_id", _L), ("server_id", _L), ("captured_at", _TS), ("database_name", _S),
    ("query_hash", _S), ("plan_hash", _S), ("plan_created_at", _TS), ("execution_count", _L),
    ("total_worker_time_us", _L), ("total_elapsed_time_us", _L), ("total_logical_reads", _L),
    ("total_physical_reads", _L), ("total_rows", _L), ("last_execution_at", _TS), ("query_text", _S),
)

SESSION_SNAPSHOTS = _schema(
    ("server_id", _L), ("captured_at", _TS), ("session_id", _I), ("blocking_session_id", _I),
    ("wait_type", _S), ("wait_time_ms", _L), ("status", _S), ("database_name", _S),
    ("login_name", _S), ("client_host", _S), ("program_name", _S), ("open_transactions", _I),
    ("sql_text", _S),
)

JOB_RUNS = _schema(
    ("run_id", _L), ("server_id", _L), ("job_name", _S), ("step_id", _I), ("step_name", _S),
    ("started_at", _TS), ("duration_s", _I), ("outcome", _S), ("message", _S),
)

ERROR_LOG = _schema(
    ("entry_id", _L), ("server_id", _L), ("logged_at", _TS), ("process_info", _S), ("message", _S),
)

FILE_STATS = _schema(
    ("server_id", _L), ("captured_at", _TS), ("database_name", _S), ("file_id", _I),
    ("file_type", _S), ("physical_name", _S), ("size_mb", _D), ("used_mb", _D), ("max_size_mb", _D),
    ("num_reads", _L), ("num_writes", _L), ("bytes_read", _L), ("bytes_written", _L),
    ("io_stall_read_ms", _L), ("io_stall_write_ms", _L),
)

MAINTENANCE_WINDOWS = _schema(
    ("window_id", _L), ("server_id", _L), ("starts_at", _TS), ("ends_at", _TS), ("reason", _S),
)

INDEX_USAGE = _schema(
    ("server_id", _L), ("captured_at", _TS), ("server_started_at", _TS), ("database_name", _S), ("table_name", _S),
    ("index_id", _I), ("index_name", _S), ("index_kind", _S), ("is_unique", T.BooleanType()), ("size_mb", _D),
    ("seeks", _L), ("scans", _L), ("lookups", _L), ("updates", _L),
)

ALERT_ACKNOWLEDGEMENTS = _schema(
    ("ack_id", _L), ("rule_id", _I), ("server_id", _L), ("acknowledged_at", _TS), ("acknowledged_by", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "perf_counters": PERF_COUNTERS,
    "alert_rules": ALERT_RULES,
    "server_inventory": SERVER_INVENTORY,
    "counter_samples": COUNTER_SAMPLES,
    "wait_snapshots": WAIT_SNAPSHOTS,
    "query_stats": QUERY_STATS,
    "session_snapshots": SESSION_SNAPSHOTS,
    "job_runs": JOB_RUNS,
    "error_log": ERROR_LOG,
    "file_stats": FILE_STATS,
    "maintenance_windows": MAINTENANCE_WINDOWS,
    "index_usage": INDEX_USAGE,
    "alert_acknowledgements": ALERT_ACKNOWLEDGEMENTS,
}
