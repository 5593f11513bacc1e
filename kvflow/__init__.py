"""kvflow: keyed batch analytics on Spark DataFrames.

The library reads text lines and typed key/value pairs, maps records to
pairs, partitions, sorts, groups and reduces them by key, and writes the
results.  Every step is a lazy DataFrame transformation built from Spark
column expressions, so Catalyst plans it; Python callbacks (Arrow batches)
are available where a job needs imperative logic.

Subpackages:

* ``functions`` - column expressions: tokenizer, text hash, record formats.
* ``sources``   - table and file readers with declared schemas.
* ``sinks``     - guarded writers for text, pair and table outputs.
* ``operators`` - partitioning, ordering, aggregation, callbacks, counters.
* ``plans``     - complete jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
