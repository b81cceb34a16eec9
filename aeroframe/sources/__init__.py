"""Readers and writers for readings, raw exports, the live feed and lookups."""

from aeroframe.sources.tables import (
    load_feed,
    load_guidelines,
    load_pollutant_notes,
    load_raw_measurements,
    load_readings,
    load_status_bands,
    table_path,
)

__all__ = [
    "load_feed",
    "load_guidelines",
    "load_pollutant_notes",
    "load_raw_measurements",
    "load_readings",
    "load_status_bands",
    "table_path",
]
