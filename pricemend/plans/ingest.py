"""Ingest CSV exports into typed tables and quarantine malformed lines.

Each job is an idempotent full refresh: it loads all input files and overwrites its tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricemend.operators import cleaning
from pricemend.operators.checks import expect_equal
from pricemend.operators.reshape import union_all
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources.capture_csv import (
    get_accepted_rows,
    read_exports,
    get_rejected_lines,
)
from pricemend.sources.published import Table


def ingest_history(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load history exports into the ``captures`` (partitioned by day) and ``quarantine`` tables."""
    lines = read_exports(spark, input_dir)
    quarantine = Table(spark, f"{output_dir}/quarantine")
    captures = Table(spark, f"{output_dir}/captures", "capture_date")

    def validate_row_counts(written_df: DataFrame) -> None:
        data_lines = lines.filter(~col("status").isin("header", "skipped"))
        n_expected, *counts = run_concurrently(
            spark, data_lines.count, quarantine.read().count, written_df.count
        )
        expect_equal("rejected and accepted lines", sum(counts), n_expected)

    quarantine.replace(get_rejected_lines(lines))
    captures.replace(
        cleaning.add_capture_date(get_accepted_rows(lines)), validate_row_counts
    )
    return captures.read()


def ingest_outage(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load outage exports into the ``anchors`` (cleaned), ``gaps`` (unenriched) and ``quarantine`` tables.

    Returns ``(anchors, gaps)``. Both preserve the raw timestamp string in ``captured_text``.
    """
    lines = read_exports(spark, input_dir)
    accepted_df = get_accepted_rows(lines, "captured_text")
    builders = {
        "anchors": partial(cleaning.extract_outage_anchors, accepted_df),
        "gaps": partial(cleaning.extract_outage_gaps, accepted_df),
        "quarantine": partial(get_rejected_lines, lines),
    }
    tables = {name: Table(spark, f"{output_dir}/{name}") for name in builders}
    run_for_each(spark, builders, lambda name: tables[name].replace(builders[name]()))
    return tables["anchors"].read(), tables["gaps"].read()


def quarantine_exports(
    spark: SparkSession, sources: Mapping[str, str], root: str
) -> DataFrame:
    """Write the rejected lines from several named export directories to one quarantine table."""
    lines_by_source = run_for_each(
        spark, sources, lambda name: read_exports(spark, sources[name])
    )
    quarantine = Table(spark, root)
    quarantine.replace(
        union_all(
            get_rejected_lines(lines).select(lit(name).alias("source"), "*")
            for name, lines in lines_by_source.items()
        )
    )
    return quarantine.read()
