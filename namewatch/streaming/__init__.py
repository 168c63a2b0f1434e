"""Structured Streaming jobs over the DNS query feed."""

from namewatch.streaming.jobs import (
    QUERY_SCHEMA,
    classify_stream,
    client_threat_counts,
    dedupe_stream,
    read_latest,
    read_query_stream,
    snapshot_latest,
    start_append,
    start_upsert,
    threat_windows,
)

__all__ = [
    "QUERY_SCHEMA",
    "classify_stream",
    "client_threat_counts",
    "dedupe_stream",
    "read_latest",
    "read_query_stream",
    "snapshot_latest",
    "start_append",
    "start_upsert",
    "threat_windows",
]
