"""Readers: catalogue tables, text files with byte offsets, pair files, ranges."""

from kvflow.sources.tables import SCHEMAS, load_table, table_path
from kvflow.sources.catalog import files_of_folder, job_input_files, text_files, sequence_files
from kvflow.sources.text_files import read_text_files, read_lines_with_offsets
from kvflow.sources.pair_files import write_pair_file, read_pair_file
from kvflow.sources.ranges import range_source

__all__ = [
    "SCHEMAS", "load_table", "table_path", "files_of_folder", "job_input_files",
    "text_files", "sequence_files", "read_text_files", "read_lines_with_offsets",
    "write_pair_file", "read_pair_file", "range_source",
]
