"""Structured Streaming jobs over arriving result releases."""

from gapmart.streaming.refresh import (
    incremental_mart_refresh,
    read_release_stream,
    release_arrival_counts_stream,
    stored_arrivals,
    stored_mart,
)

__all__ = ["incremental_mart_refresh", "read_release_stream", "release_arrival_counts_stream",
           "stored_arrivals", "stored_mart"]
