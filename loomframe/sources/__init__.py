"""Readers and writers: raw tables, managed and partitioned tables, delimited exports, JSON payloads."""

from loomframe.sources.tables import (
    ensure_database,
    export_delimited,
    load_partitions,
    read_delimited,
    read_inferred,
    read_lines,
    read_table,
    run_sql,
    save_table,
    spread,
)

__all__ = [
    "ensure_database", "export_delimited", "load_partitions", "read_delimited", "read_lines",
    "read_table", "save_table", "spread", "read_inferred", "run_sql",
]
