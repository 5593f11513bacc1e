"""Complete jobs and reports over the job tables.

Each module holds DataFrame-level functions (inputs are DataFrames, so they
compose with any source) and table-level entry points that take the folder
holding the job tables, ``(spark, base_dir)``.
"""
