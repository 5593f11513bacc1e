"""Structured Streaming versions of the counting jobs.

Sources are folders of Parquet files with the table schemas, read as
streams in file order.  Results are stateful streaming aggregations kept
in the state store (RocksDB when configured) and written in update mode
through an idempotent changelog sink: micro-batch ``n`` replaces folder
``epoch=n`` of the output, so a batch replayed after a restart rewrites
the same rows instead of adding them.  The current table is the latest
row of every key across epochs.  Hourly counts without a watermark keep no
state; their epochs hold each batch's own counts, and the table is their sum.  Alerts keep a state and timers per run and are
only ever added (:mod:`kvflow.streaming.alerts`).
"""
from kvflow.streaming.first_reports import streaming_first_reports
from kvflow.streaming.jobs import (
    streaming_word_count, streaming_windowed_word_count, streaming_late_drop_word_count,
    streaming_counter_totals, streaming_file_progress,
)

__all__ = [
    
    "streaming_word_count", "streaming_windowed_word_count", "streaming_late_drop_word_count",
    "streaming_counter_totals", "streaming_file_progress",
    "streaming_first_reports",
]
