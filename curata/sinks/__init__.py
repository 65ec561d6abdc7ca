"""Sinks: size-planned Snappy Parquet outputs, one folder per route, and reading them back."""

from curata.sinks.parquet import (
    plan_files,
    read_outputs,
    write_outputs,
    write_partitioned,
)

__all__ = ["plan_files", "read_outputs", "write_outputs", "write_partitioned"]
