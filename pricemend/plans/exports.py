"""End-to-end jobs that read directories of raw CSV exports and write the final CSV output."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, xxhash64

from pricemend.models.settings import FULL, Preset
from pricemend.models.tier import Tier
from pricemend.operators.checks import expect_no_rows
from pricemend.operators.fitted_state import FittedState
from pricemend.operators.last_price import LastPrices
from pricemend.plans.reconstruction import reconstruct
from pricemend.plans.training import has_tiers, load_tiers, train_and_validate
from pricemend.schema import CAPTURE_TYPES, to_ddl
from pricemend.session import run_concurrently
from pricemend.sources.capture_csv import (
    get_accepted_captures,
    replace_price_field,
    read_exports,
    get_rejected_lines,
)
from pricemend.sources.csv_output import read_csv, read_report
from pricemend.sources.delivery import deliver_edited_files
from pricemend.sources.published import (
    NotPublishedError,
    Table,
    current_version,
    new_version,
)
from pricemend.sources.text_files import number_lines, scan_text
from pricemend.sources.workspace import materialize

MODES = ("train", "predict", "all")

_LINE_KEY = ["file_name", "line_no"]


def run(
    spark: SparkSession,
    history_exports: str,
    outage_exports: str | None,
    model_dir: str,
    output_dir: str,
    mode: str = "all",
    preset: Preset = FULL,
    deliver_to: str | None = None,
) -> DataFrame:
    """Run training, prediction or both. The two steps share tiers only through ``model_dir``.

    Under ``output_dir``, training publishes ``validation`` and prediction publishes
    ``predictions`` and ``files`` (the outage files with their original names and imputed prices).
    Rejected lines go to ``quarantine``. If ``deliver_to`` is set, the predictions are also written
    there as three plain files. Returns the result of the last step that ran.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    if mode != "train" and outage_exports is None:
        raise ValueError(f"mode {mode} needs the outage exports")
    if mode == "predict" and not has_tiers(spark, model_dir):
        raise NotPublishedError(
            f"no tiers are saved in {model_dir}; run mode train first"
        )

    def read_and_quarantine(name: str, path: str) -> DataFrame:
        lines = read_exports(spark, path, keep_text=name == "outage")
        Table(spark, f"{output_dir}/quarantine/{name}").replace(
            get_rejected_lines(lines)
        )
        return lines

    history = get_accepted_captures(read_and_quarantine("history", history_exports))

    def train() -> DataFrame:
        return train_and_validate(
            history, model_dir, f"{output_dir}/validation", preset
        )

    def prepare_tiers() -> dict[str, Tier]:
        if mode == "all":
            train()
        return load_tiers(spark, model_dir)

    if mode == "train":
        return train()
    tiers, lines, state = run_concurrently(
        spark,
        prepare_tiers,
        lambda: read_and_quarantine("outage", outage_exports),
        lambda: FittedState.fit(history),
    )
    result = reconstruct(
        get_accepted_captures(lines),
        state,
        tiers,
        f"{output_dir}/predictions",
        deliver_to,
    )
    with new_version(spark, f"{output_dir}/files") as draft:
        deliver_edited_files(
            _fill_line_prices(lines, result), outage_exports, draft.folder
        )
    return result


def read_main_reports(
    spark: SparkSession, output_dir: str, mode: str
) -> Iterator[DataFrame]:
    """Yield the validation comparison, the imputation audit or both, depending on ``mode``."""
    if mode != "predict":
        validation = current_version(spark, f"{output_dir}/validation")
        yield read_report(spark, f"{validation.folder}/validation_comparison")
    if mode != "train":
        predictions = current_version(spark, f"{output_dir}/predictions")
        yield read_report(spark, f"{predictions.folder}/audit")


def read_completed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the completed outage rows last written by ``run``, with their source file and line number."""
    version_dir = current_version(spark, f"{output_dir}/predictions").folder
    schema = (
        f"file_id bigint, file_name string, line_no bigint, {to_ddl(CAPTURE_TYPES)}"
    )
    return read_csv(spark, f"{version_dir}/completed", schema)


def complete_files(
    spark: SparkSession, history_exports: str, outage_exports: str, root: str
) -> DataFrame:
    """Publish each outage file with calibrated last prices, preserving its name and all other bytes.

    Returns the lines read back from the output, each with the written ``price`` and a ``status``:
    ``filled``, ``anchor`` or ``untouched``.
    """
    last_prices, lines = run_concurrently(
        spark,
        lambda: LastPrices.fit(
            get_accepted_captures(read_exports(spark, history_exports))
        ),
        lambda: read_exports(spark, outage_exports, keep_text=True),
    )
    completed = materialize(
        _fill_line_prices(lines, last_prices.complete(get_accepted_captures(lines)))
    )
    with new_version(spark, root) as draft:
        deliver_edited_files(completed, outage_exports, draft.folder)
        output_lines = number_lines(scan_text(spark, draft.folder), draft.folder)
        mismatched_files = _summarize_files(lines).subtract(
            _summarize_files(output_lines)
        )
        expect_no_rows(
            mismatched_files, "a completed file lost its header or its number of lines"
        )
    return output_lines.join(completed.drop("line_text"), _LINE_KEY).select(
        "file_id", *_LINE_KEY, "status", "price", "line_text"
    )


def _fill_line_prices(lines: DataFrame, completed: DataFrame) -> DataFrame:
    """Return all ``lines``, substituting prices from ``completed`` into those that have a price field."""
    prices = completed.select(
        "row_id.file_name", "row_id.line_no", "price", "was_filled"
    )
    should_update = (col("price_index") >= 0) & isnotnull("price")
    status = (
        when(~should_update, "untouched")
        .when(col("was_filled"), "filled")
        .otherwise("anchor")
    )
    line_text = when(should_update, replace_price_field(col("price"))).otherwise(
        col("line_text")
    )
    return (
        lines.select(*_LINE_KEY, "line_text", "price_index")
        .join(prices, _LINE_KEY, "left")
        .select(
            *_LINE_KEY,
            status.alias("status"),
            when(should_update, col("price")).alias("price"),
            line_text.alias("line_text"),
        )
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    header_hash = F.max(when(col("line_no") == 1, xxhash64("line_text")))
    return lines.groupBy("file_name").agg(
        count("*").alias("n_lines"), header_hash.alias("header_hash")
    )
