"""Catalogue of the ready-made jobs: name -> (function of (spark, base_dir), reference SQL).

Used by the command line (``python -m kvflow``) and by the tests.  The
reference SQL (DuckDB dialect, tables registered as views) is None where a
job's result cannot be stated in SQL: sketches, streams and models are
checked against exact or brute-force versions instead.
"""

from __future__ import annotations

from kvflow.plans import failure_model as fm
from kvflow.plans import incremental as inc
from kvflow.plans import job_chain as jc
from kvflow.plans import jobspecs as js
from kvflow.plans import keywords as kw
from kvflow.plans import line_files as lf
from kvflow.plans import log_lines as ll
from kvflow.plans import mapreduce as mr
from kvflow.plans import monitoring as mo
from kvflow.plans import packs as pk
from kvflow.plans import pair_jobs as pj
from kvflow.plans import similarity as sim
from kvflow.plans import sketches as sk
from kvflow.plans import pairs as kv
from kvflow.plans import programs as pr
from kvflow.plans import quality as qa
from kvflow.plans import runs as rn
from kvflow.plans import textstats as ts
from kvflow.plans import wordcount as wc

JOBS = {
    "word_count": (wc.word_count, wc.WORD_COUNT_SQL),
    "word_count_text_output": (wc.word_count_text_output, wc.WORD_COUNT_TEXT_OUTPUT_SQL),
    "format_record": (wc.format_record_job, wc.FORMAT_RECORD_SQL),
    "tokenize": (wc.tokenize, wc.TOKENIZE_SQL),
    "job_params": (wc.job_params, wc.JOB_PARAMS_SQL),
    "case_folded_word_count": (wc.case_folded_word_count, wc.CASE_FOLDED_WORD_COUNT_SQL),
    "bigram_count": (wc.bigram_count, wc.BIGRAM_COUNT_SQL),
    "word_length_distribution": (wc.word_length_distribution, wc.WORD_LENGTH_DISTRIBUTION_SQL),
    "hash_partition": (wc.hash_partition, wc.HASH_PARTITION_SQL),
    "stage_counts": (wc.stage_counts, wc.STAGE_COUNTS_SQL),
    "sort_keys": (wc.sort_keys, wc.SORT_KEYS_SQL),
    "sort_by_comparator": (wc.sort_by_comparator, wc.SORT_BY_COMPARATOR_SQL),
    "word_count_partitioned": (wc.word_count_partitioned, wc.WORD_COUNT_PARTITIONED_SQL),
    "counters": (wc.counters, wc.COUNTERS_SQL),
    "map_records": (wc.map_records, wc.MAP_RECORDS_SQL),
    "map_partitions": (wc.map_partitions_job, wc.MAP_PARTITIONS_SQL),
    "group_values": (kv.group_values, kv.GROUP_VALUES_SQL),
    "sum_by_key": (kv.sum_by_key, kv.SUM_BY_KEY_SQL),
    "reduce_by_key": (kv.reduce_by_key, kv.REDUCE_BY_KEY_SQL),
    "unsorted_reduce": (kv.unsorted_reduce, kv.UNSORTED_REDUCE_SQL),
    "kv_key_stats": (kv.kv_key_stats, kv.KV_KEY_STATS_SQL),
    "value_mod_histogram": (kv.value_mod_histogram, kv.VALUE_MOD_HISTOGRAM_SQL),
    "key_by": (kv.key_by, kv.KEY_BY_SQL),
    "reduce_groups": (kv.reduce_groups, kv.REDUCE_GROUPS_SQL),
    "reduce_partitions": (kv.reduce_partitions, kv.REDUCE_PARTITIONS_SQL),
    "reduce_records": (kv.reduce_records, kv.REDUCE_RECORDS_SQL),
    "custom_partition": (kv.custom_partition, kv.CUSTOM_PARTITION_SQL),
    "sort_case_insensitive": (kv.sort_case_insensitive, kv.SORT_CASE_INSENSITIVE_SQL),
    "total_order_sort": (kv.total_order_sort, None),
    "partition_skew": (kv.partition_skew, kv.PARTITION_SKEW_SQL),
    "identity_sort_job": (kv.identity_sort_job, kv.IDENTITY_SORT_JOB_SQL),
    "map_only_job": (kv.map_only_job, kv.MAP_ONLY_JOB_SQL),
    "text_sink": (kv.text_sink, kv.TEXT_SINK_SQL),
    "format_sink": (kv.format_sink, kv.FORMAT_SINK_SQL),
    "format_scan": (kv.format_scan, kv.FORMAT_SCAN_SQL),
    "job_run_summary": (rn.job_run_summary, rn.JOB_RUN_SUMMARY_SQL),
    "daily_runs_by_status": (rn.daily_runs_by_status, rn.DAILY_RUNS_BY_STATUS_SQL),
    "jobs_to_restart": (rn.jobs_to_restart, rn.JOBS_TO_RESTART_SQL),
    "run_counter_totals": (rn.run_counter_totals, rn.RUN_COUNTER_TOTALS_SQL),
    "counter_totals_by_job": (rn.counter_totals_by_job, rn.COUNTER_TOTALS_BY_JOB_SQL),
    "failed_task_attempts": (rn.failed_task_attempts, rn.FAILED_TASK_ATTEMPTS_SQL),
    "dedup_lines": (qa.dedup_lines, qa.DEDUP_LINES_SQL),
    "kv_quality_by_file": (qa.kv_quality_by_file, qa.KV_QUALITY_BY_FILE_SQL),
    "files_without_content": (qa.files_without_content, qa.FILES_WITHOUT_CONTENT_SQL),
    "orphan_rows": (qa.orphan_rows, qa.ORPHAN_ROWS_SQL),
    "odd_whitespace_lines": (qa.odd_whitespace_lines, qa.ODD_WHITESPACE_LINES_SQL),
    "relisted_files": (qa.relisted_files, qa.RELISTED_FILES_SQL),
    "duplicate_lines": (qa.duplicate_lines, qa.DUPLICATE_LINES_SQL),
    "late_lines": (qa.late_lines, qa.LATE_LINES_SQL),
    "word_count_by_file": (ts.word_count_by_file, ts.WORD_COUNT_BY_FILE_SQL),
    "word_count_by_folder": (ts.word_count_by_folder, ts.WORD_COUNT_BY_FOLDER_SQL),
    "top_words_per_folder": (ts.top_words_per_folder, ts.TOP_WORDS_PER_FOLDER_SQL),
    "document_frequency": (ts.document_frequency, ts.DOCUMENT_FREQUENCY_SQL),
    "tf_idf": (ts.tf_idf, ts.TF_IDF_SQL),
    "inverted_index": (ts.inverted_index, ts.INVERTED_INDEX_SQL),
    "file_text_stats": (ts.file_text_stats, ts.FILE_TEXT_STATS_SQL),
    "hourly_line_arrivals": (ts.hourly_line_arrivals, ts.HOURLY_LINE_ARRIVALS_SQL),
    "line_length_histogram": (ts.line_length_histogram, ts.LINE_LENGTH_HISTOGRAM_SQL),
    "text_scan": (ts.text_scan, ts.TEXT_SCAN_SQL),
    "job_spec_refusals": (js.job_spec_refusals, js.JOB_SPEC_REFUSALS_SQL),
    "union_inputs": (js.union_inputs, js.UNION_INPUTS_SQL),
    "job_spec_word_counts": (js.job_spec_word_counts, js.JOB_SPEC_WORD_COUNTS_SQL),
    "overwrite_output": (js.overwrite_output, js.OVERWRITE_OUTPUT_SQL),
    "approx_distinct_words": (sk.approx_distinct_words, None),
    "approx_distinct_words_per_folder": (sk.approx_distinct_words_per_folder, None),
    "heavy_hitters": (sk.heavy_hitters, None),
    "approx_line_length_quantiles": (sk.approx_line_length_quantiles, None),
    "near_duplicate_files": (sim.near_duplicate_files, sim.NEAR_DUPLICATE_FILES_SQL),
    "shared_line_components": (sim.shared_line_components, sim.SHARED_LINE_COMPONENTS_SQL),
    "incremental_word_count_merge": (inc.incremental_word_count_merge, wc.WORD_COUNT_SQL),
    "map_reduce": (mr.map_reduce_job, mr.MAP_REDUCE_SQL),
    "run_failure_model": (fm.run_failure_model, None),
    "phase_counter_totals": (rn.phase_counter_totals, rn.PHASE_COUNTER_TOTALS_SQL),
    "task_retry_rate_by_job": (rn.task_retry_rate_by_job, rn.TASK_RETRY_RATE_BY_JOB_SQL),
    "word_count_sequence_output": (wc.word_count_sequence_output, wc.WORD_COUNT_SQL),
    "run_duration_quantiles": (rn.run_duration_quantiles, None),
    "stale_job_outputs": (mo.stale_job_outputs, mo.STALE_JOB_OUTPUTS_SQL),
    "daily_peak_load": (mo.daily_peak_load, mo.DAILY_PEAK_LOAD_SQL),
    "skewed_tasks": (mo.skewed_tasks, mo.SKEWED_TASKS_SQL),
    "worker_error_bursts": (mo.worker_error_bursts, mo.WORKER_ERROR_BURSTS_SQL),
    "restore_text_files": (lf.restore_text_files, lf.RESTORE_TEXT_FILES_SQL),
    "ranges_to_reread": (lf.ranges_to_reread, lf.RANGES_TO_REREAD_SQL),
    "stored_text_lines": (lf.stored_text_lines, None),
    "pair_file_import": (pj.pair_file_import, None),
    "pair_file_merge": (pj.pair_file_merge, None),
    "reduce_groups_by_comparator": (pj.reduce_groups_by_comparator, pj.REDUCE_GROUPS_BY_COMPARATOR_SQL),
    "job_spec_pair_jobs": (pj.job_spec_pair_jobs, pj.JOB_SPEC_PAIR_JOBS_SQL),
    "keyword_rank": (kw.keyword_rank, None),
    "run_longest_silence": (mo.run_longest_silence, mo.RUN_LONGEST_SILENCE_SQL),
    "run_missed_lines": (mo.run_missed_lines, mo.RUN_MISSED_LINES_SQL),
    "counter_report": (rn.counter_report, rn.COUNTER_REPORT_SQL),
    "word_count_diff": (wc.word_count_diff, wc.WORD_COUNT_DIFF_SQL),
    "external_program_job": (pr.external_program_job, pr.EXTERNAL_PROGRAM_JOB_SQL),
    "job_chain": (jc.job_chain, jc.JOB_CHAIN_SQL),
    "pack_small_files": (pk.pack_small_files, None),
    "log_records": (ll.log_records, ll.LOG_RECORDS_SQL),
}
