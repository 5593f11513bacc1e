"""Writers with an overwrite guard: text lines, one-file outputs, per-partition files."""

from kvflow.sinks.output import (
    UnsafeOutputError, check_output_path, overlapping_path, write_text_lines,
    write_single_text_file, write_partition_files, write_table,
)

__all__ = [
    "UnsafeOutputError", "check_output_path", "overlapping_path", "write_text_lines",
    "write_single_text_file", "write_partition_files", "write_table",
]
