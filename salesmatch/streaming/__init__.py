"""Structured Streaming jobs: windowed tick counts and sums, sale ingestion."""

from salesmatch.streaming.sales import run_sales_ingest_stream
from salesmatch.streaming.ticks import (
    end_windowed_stream,
    read_windows,
    run_windowed_complete_stream,
    run_windowed_stream,
)

__all__ = [
    "end_windowed_stream",
    "read_windows",
    "run_sales_ingest_stream",
    "run_windowed_complete_stream",
    "run_windowed_stream",
]
