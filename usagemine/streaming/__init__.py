"""Structured Streaming: log ingest with quarantine, and running usage totals."""

from usagemine.streaming.ingest import (
    compact_totals,
    current_totals,
    start_field_executable_counts,
    start_group_usage,
    start_launch_ingest,
)

__all__ = ["compact_totals", "current_totals", "start_field_executable_counts", "start_group_usage", "start_launch_ingest"]
