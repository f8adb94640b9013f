"""Streaming job that writes three prediction files for each incoming outage export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    when,
)

from pricemend.models.tier import Tier
from pricemend.operators.fitted_state import FittedState
from pricemend.operators.reshape import union_all
from pricemend.plans.reconstruction import DELIVERED_NAMES, price_separately
from pricemend.schema import CAPTURE_KEY, TIERS
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources.capture_csv import (
    LINE_KEY,
    get_accepted_captures,
    replace_price_field,
    parse_exports,
    read_exports,
    get_rejected_lines,
)
from pricemend.sources.csv_output import PREDICTION_HEADER
from pricemend.sources.delivery import deliver_lines
from pricemend.sources.published import Table
from pricemend.sources.text_files import place_in_file
from pricemend.sources.workspace import materialize
from pricemend.streaming.base import FileStreamJob, is_new_batch

_LINE_KEY = ["file_name", "line_no"]


class OutageFileService(FileStreamJob):
    """Process each CSV file in ``inbox`` as a separate outage and write predictions to ``outbox/<file name>/``.

    ``predictions_final.csv`` contains the header and accepted lines in their original order, changing only the
    missing prices. A price column is added if the input has none. ``predictions_global.csv`` and
    ``predictions_product.csv`` contain each tier's predictions for the gaps. Anchors are scoped to their own
    file, so its output does not depend on other files or arrival order. All files in a batch share one query plan.

    The job writes the ``quarantine``, ``prices`` and ``ledger`` tables. The ledger holds row counts per file
    and is committed last, so any file it lists has been fully processed and is never reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        outbox: str,
        state: FittedState,
        tiers: Mapping[str, Tier],
    ) -> None:
        super().__init__(spark, folder, inbox)
        self.outbox = outbox
        self.state = state
        self.tiers = tiers
        self.tables = {
            name: Table(spark, f"{folder}/{name}")
            for name in ("quarantine", "prices", "ledger")
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.tables["ledger"], batch_id):
            return
        lines_df = parse_exports(batch_df, self.inbox, keep_text=True)
        captures_df = materialize(
            get_accepted_captures(lines_df).withColumn(
                "file_name", col("row_id.file_name")
            )
        )
        predictions_df = price_separately(
            captures_df, "file_name", self.state.restricted_to(captures_df), self.tiers
        )
        prices_df = materialize(predictions_df.select("row_id.*", "*").drop("row_id"))
        outputs = {"quarantine": get_rejected_lines(lines_df), "prices": prices_df}
        pending_tables = [
            name for name in outputs if is_new_batch(self.tables[name], batch_id)
        ]

        def append_to_table(name: str) -> None:
            self.tables[name].append(outputs[name], batch_id=batch_id)

        run_concurrently(
            batch_df.sparkSession,
            lambda: deliver_lines(
                _build_output_lines(lines_df, prices_df), self.outbox
            ),
            lambda: run_for_each(
                batch_df.sparkSession, pending_tables, append_to_table
            ),
        )
        self.tables["ledger"].append(
            _build_ledger(lines_df, prices_df), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        """Return all accepted lines with their final and per-tier prices, as read from the output files."""
        stored_df = (
            self.tables["prices"]
            .read()
            .select(*LINE_KEY, *CAPTURE_KEY, "was_filled", "factor_level")
        )
        output_df = read_exports(self.spark, self.outbox, only=["price"])

        def read_output_prices(output_name: str, price_col: str) -> DataFrame:
            path = col("file_name")
            suffix = f"/{DELIVERED_NAMES[output_name]}"
            return output_df.filter(path.endswith(suffix)).select(
                left(path, length(path) - len(suffix)).alias("file_name"),
                (col("line_no") - 1).alias("place"),
                col("price").alias(price_col),
            )

        gaps_df = place_in_file(
            stored_df.filter("was_filled").select(*_LINE_KEY), "file_name"
        )
        for tier in TIERS:
            gaps_df = gaps_df.join(
                read_output_prices(tier, f"{tier}_price"), ["file_name", "place"]
            )
        final_df = place_in_file(stored_df, "file_name").join(
            read_output_prices("final", "price"), ["file_name", "place"]
        )
        return final_df.join(gaps_df, _LINE_KEY, "left").select(
            *LINE_KEY,
            *CAPTURE_KEY,
            "price",
            "was_filled",
            "factor_level",
            *(f"{tier}_price" for tier in TIERS),
        )


def _build_output_lines(lines_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Build the lines of each export's three prediction files, keeping the input line numbers."""
    line = col("line_text")
    is_header = col("status") == "header"
    no_price_column = col("price_index") < 0
    output_df = lines_df.filter(col("status").isin("header", "accepted")).select(
        *_LINE_KEY, line, "status", "price_index"
    )
    output_df = output_df.join(prices_df, _LINE_KEY, "left")
    final_line = (
        when(no_price_column, concat_ws(",", line, when(is_header, "price"), "price"))
        .when(col("was_filled"), replace_price_field(col("price")))
        .otherwise(line)
    )

    def format_tier_line(tier: str) -> Column:
        csv_line = concat_ws(
            ",",
            *(
                f"{tier}_price" if name == "price" else name
                for name in PREDICTION_HEADER
            ),
        )
        return when(is_header, ",".join(PREDICTION_HEADER.values())).when(
            col("was_filled"), csv_line
        )

    line_exprs = {
        "final": final_line,
        **{tier: format_tier_line(tier) for tier in TIERS},
    }
    line_structs = [
        struct(
            concat("file_name", lit(f"/{DELIVERED_NAMES[name]}")).alias("file_name"),
            expr.alias("line_text"),
        )
        for name, expr in line_exprs.items()
    ]
    return output_df.select("line_no", inline(array(*line_structs))).filter(
        isnotnull("line_text")
    )


def _build_ledger(lines_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    combined_df = union_all(
        [
            lines_df.select("file_name", "status"),
            prices_df.select("file_name", "was_filled", "price"),
        ]
    )
    is_gap = col("was_filled")
    return combined_df.groupBy("file_name").agg(
        count_if(col("status") == "rejected").alias("n_rejected"),
        count(is_gap).alias("n_rows"),
        count_if(is_gap & isnotnull("price")).alias("n_filled"),
        count_if(is_gap & isnull("price")).alias("n_still_null"),
    )
