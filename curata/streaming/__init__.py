"""Structured Streaming versions of the curation: continuous ingestion, arrival monitoring and a
current-state table kept up to date by upsert.  Every query keeps its progress and state in a
checkpoint folder, so a restart resumes where it stopped."""

from curata.streaming.arrivals import arrival_counts, start_arrival_counts
from curata.streaming.ingest import read_stream_outputs, start_clean_and_split, start_clean_and_split_csv
from curata.streaming.latest import latest_updates, start_latest_per_uprn
from curata.streaming.withdrawals import start_dedup_with_withdrawals

__all__ = [
    "arrival_counts",
    "latest_updates",
    "read_stream_outputs",
    "start_arrival_counts",
    "start_clean_and_split",
    "start_clean_and_split_csv",
    "start_dedup_with_withdrawals",
    "start_latest_per_uprn",
]
