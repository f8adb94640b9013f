"""Helpers for export files archived as a table of ``file_id``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from pricemend.sources.text_files import place_in_file, write_lines


def restore_exports(archive: DataFrame, output_dir: str) -> str:
    """Restore archived lines to files named ``<file_id>.csv`` in ``output_dir``."""
    write_lines(
        archive.withColumn("file_name", concat("file_id", lit(".csv"))), output_dir
    )
    return output_dir


def with_archive_key(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map rows read from restored files back to their archived ``file_id`` and ``line_no``.

    Restored files omit lines purged from the archive, which shifts subsequent line numbers.
    """
    df = df.drop("file_name")
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    if (
        archive.groupBy("file_id")
        .agg(is_contiguous.alias("ok"))
        .filter(~col("ok"))
        .isEmpty()
    ):
        return df

    line_number_lookup = place_in_file(archive.select("file_id", "line_no"), "file_id")
    restored_df = df.withColumnRenamed("line_no", "place")
    return restored_df.join(line_number_lookup, ["file_id", "place"]).select(df.columns)
