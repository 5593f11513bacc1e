"""Column expressions used by the jobs: tokenizer, text hash, record formats."""

from kvflow.functions.text import (
    DELIMITER_CLASS, tokens, token_count, is_blank, char_length, utf8_length,
    strip_trailing_slash, fold_case,
)
from kvflow.functions.hashing import text_hash, hash_partition_of, long_hash, text_hash_partitioner
from kvflow.functions.records import (
    format_record, tab_separated, remainder, parse_record,
)

__all__ = [
    "DELIMITER_CLASS", "tokens", "token_count", "is_blank", "char_length", "utf8_length",
    "strip_trailing_slash", "fold_case", "text_hash", "hash_partition_of", "long_hash", "text_hash_partitioner",
    "format_record", "tab_separated", "remainder", "parse_record",
]
