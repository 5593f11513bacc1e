"""Resolve folders and job definitions to the files they name.

Folders are compared with one trailing '/' removed on both sides.  A job
that lists a folder twice reads its files twice: the job's input is a
UNION ALL of its listed folders, not a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.functions.text import strip_trailing_slash


def text_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_format") == "text")


def sequence_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_format") == "sequence")


def files_of_folder(files: DataFrame, folder: str) -> DataFrame:
    """Catalogue rows whose folder equals ``folder`` (trailing '/' ignored)."""
    want = folder.rstrip("/") if folder != "/" else folder
    return files.where(strip_trailing_slash("input_dir") == F.lit(want))


def job_input_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """(job_id, entry_no, file_id): every file of every listed folder of every job.

    ``posexplode`` keeps a folder listed twice as two entries, so its files
    are joined twice.  The catalogue side is small next to the lines and is
    joined on the normalised folder name.
    """
    entries = (jobs.select("job_id", F.posexplode("input_paths").alias("entry_no", "folder"))
               .withColumn("folder", strip_trailing_slash("folder")))
    cat = files.select("file_id", strip_trailing_slash("input_dir").alias("folder"))
    return entries.join(cat, "folder").select("job_id", "entry_no", "file_id")
