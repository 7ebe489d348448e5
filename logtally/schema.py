"""Explicit schema definitions. No reader in this library infers a schema."""

# The ten fields of a request log entry, with their Spark types.
LOG_FIELD_TYPES = {
    "ts": "timestamp",
    "service": "string",
    "endpoint": "string",
    "method": "string",
    "status": "int",
    "latency_ms": "double",
    "bytes": "bigint",
    "region": "string",
    "user_id": "string",
    "user_agent": "string",
}
LOG_FIELDS = tuple(LOG_FIELD_TYPES)


def log_schema(**overrides: str) -> str:
    """Return the log schema as a DDL string; ``overrides`` replace types or add fields."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in (LOG_FIELD_TYPES | overrides).items()
    )


RECORD_SCHEMA = f"record_id bigint, received_at timestamp, {log_schema()}"
LINE_SCHEMA = "line_id bigint, shard_id bigint, raw_line string"
QUARANTINE_SCHEMA = "line_id bigint, shard_id bigint, reason string, raw_line string"
SHARD_SCHEMA = (
    "shard_id bigint, file_name string, collector string, delivered_at timestamp, "
    "replaces_shard_id bigint"
)
TICKET_SCHEMA = (
    "ticket_id bigint, service string, started_at timestamp, ended_at timestamp"
)
WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, service string, requests bigint, errors bigint"
)
TIMELINE_SCHEMA = f"{WINDOW_COUNTS_SCHEMA}, error_rate_pct double"
