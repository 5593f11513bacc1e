"""Keyed operators: partitioning, ordering, aggregation, callbacks and counters."""
