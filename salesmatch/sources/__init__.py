"""Readers for landing tables and tick sources, and table sinks."""

from salesmatch.sources.feeds import LANDING_SCHEMA, lines_from_text, read_landing
from salesmatch.sources.sinks import write_table
from salesmatch.sources.ticks import TICK_SCHEMA, read_ticks, sequence_source, sequence_stream

__all__ = [
    "LANDING_SCHEMA",
    "lines_from_text",
    "read_landing",
    "write_table",
    "TICK_SCHEMA",
    "read_ticks",
    "sequence_source",
    "sequence_stream",
]
