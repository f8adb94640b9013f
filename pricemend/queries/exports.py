"""Jobs that process raw CSV exports. Archived lines are first restored to directories of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pricemend.models.settings import get_session_preset
from pricemend.operators.fitted_state import FittedState
from pricemend.operators.reshape import union_all
from pricemend.plans import exports, ingest, training
from pricemend.queries.reconstruction import RECONSTRUCT_FROM_LAST_PRICE_SQL
from pricemend.queries.sql_parts import (
    CAPTURE_DATE_SQL,
    CAPTURE_KEY_SQL,
    format_each,
    log1p_sql,
)
from pricemend.queries.training import get_model_dir
from pricemend.schema import CAPTURE_COLUMNS, CAPTURE_KEY, CAPTURE_TYPES, EXPORT_NAMES
from pricemend.session import run_for_each, run_concurrently
from pricemend.sources import tables
from pricemend.sources.archives import restore_exports, with_archive_key
from pricemend.sources.capture_csv import get_accepted_captures, read_exports
from pricemend.sources.workspace import new_shared_path
from pricemend.streaming.outage_files import OutageFileService
from pricemend.streaming.replay import replay_exports

_ARCHIVE_LOADERS = {"history": tables.history_csv, "outage": tables.outage_csv}

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_CAST_TEMPLATES = {
    "timestamp_ntz": r"""CASE WHEN regexp_full_match({0}_text,
        '\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d\d?\d?\d?\d?\d?)?')
        AND {0}_text >= '0001' THEN try_cast({0}_text AS TIMESTAMP) END""",
    "bigint": r"""CASE WHEN regexp_full_match({0}_text, '-?\d+(\.0+)?')
        THEN try_cast(split_part({0}_text, '.', 1) AS BIGINT) END""",
    "double": r"""CASE WHEN regexp_full_match({0}_text, '-?\d+(\.\d+)?')
        THEN try_cast({0}_text AS DOUBLE) END""",
    "string": "{0}_text",
}


def parsed_lines_sql(archive_table: str) -> str:
    """Build SQL that parses each archived line into ``fields``, typed values and a validation ``verdict``."""
    unquote_expr = """nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')"""
    text_columns = ", ".join(
        f"texts[list_position(names, '{EXPORT_NAMES.get(name, name)}')] AS {name}_text"
        for name in CAPTURE_COLUMNS
    )
    typed_columns = ", ".join(
        f"{_CAST_TEMPLATES[dtype].format(name)} AS {name}"
        for name, dtype in CAPTURE_TYPES.items()
    )
    return f"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1) AS fields,
               [{unquote_expr} FOR f IN fields] AS texts
        FROM {archive_table}
    ), headed AS (
        SELECT *, first_value(texts) OVER w AS names, first_value(line_text) OVER w AS header
        FROM split WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
    )
    SELECT *, CASE
        WHEN line_text IN ('', header) THEN 'skipped'
        WHEN NOT regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
             OR len(fields) <> len(names) THEN 'bad_shape'
        WHEN {format_each("{0}_text IS NULL", CAPTURE_KEY, " OR ")} THEN 'missing_key'
        WHEN captured_at IS NULL THEN 'bad_time'
        WHEN {format_each("({0}_text IS NOT NULL AND {0} IS NULL)", CAPTURE_COLUMNS, " OR ")} THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM (SELECT *, {typed_columns} FROM (SELECT *, {text_columns} FROM headed))
    )"""


def _restore_archives(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Restore each named archive to a new export directory and return the paths by name."""

    def restore(name: str) -> str:
        return restore_exports(
            _ARCHIVE_LOADERS[name](spark, data_dir),
            new_shared_path(spark, f"{name}-exports"),
        )

    return run_for_each(spark, names, restore)


def ingest_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history exports with varying schemas into a typed, date-partitioned table, excluding invalid lines."""
    export_dir = _restore_archives(spark, data_dir, "history")["history"]
    captures = ingest.ingest_history(
        spark, export_dir, new_shared_path(spark, "history")
    )
    return with_archive_key(captures, tables.history_csv(spark, data_dir))


INGEST_HISTORY_CSV_SQL = f"""
SELECT file_id, line_no, {", ".join(CAPTURE_COLUMNS)}, {CAPTURE_DATE_SQL} AS capture_date
FROM {parsed_lines_sql("history_csv")} WHERE verdict = 'accepted'
"""


def ingest_outage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outage exports into separate tables for anchors and rows to predict."""
    export_dir = _restore_archives(spark, data_dir, "outage")["outage"]
    outage = union_all(
        ingest.ingest_outage(spark, export_dir, new_shared_path(spark, "outage"))
    )
    return with_archive_key(outage, tables.outage_csv(spark, data_dir)).select(
        "file_id",
        "line_no",
        "captured_text",
        *CAPTURE_KEY,
        "capture_date",
        isnotnull("price").alias("is_anchor"),
        "price",
        "cat_id",
        "brand",
        "log_price",
    )


INGEST_OUTAGE_CSV_SQL = f"""
SELECT file_id, line_no, captured_at_text AS captured_text, {CAPTURE_KEY_SQL}, {CAPTURE_DATE_SQL} AS capture_date,
       price IS NOT NULL AS is_anchor, price, CASE WHEN is_anchor THEN cat_id END AS cat_id,
       CASE WHEN is_anchor THEN coalesce(brand, 'unknown') END AS brand,
       {log1p_sql("price")} AS log_price
FROM {parsed_lines_sql("outage_csv")} WHERE verdict = 'accepted'
"""


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from history and outage exports and return them with their rejection reasons."""
    export_dirs = _restore_archives(spark, data_dir, "history", "outage")
    rejected = ingest.quarantine_exports(
        spark, export_dirs, new_shared_path(spark, "quarantine")
    )
    return union_all(
        with_archive_key(
            rejected.filter(col("source") == name), load_archive(spark, data_dir)
        )
        for name, load_archive in _ARCHIVE_LOADERS.items()
    )


CSV_REJECTED_LINES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_id, line_no, verdict AS reason, line_text
    FROM {parsed_lines_sql(f"{source}_csv")} WHERE verdict NOT IN ('accepted', 'skipped')"""
    for source in _ARCHIVE_LOADERS
)


def serve_outage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three prediction files for each incoming outage export, then read them back."""
    history = get_accepted_captures(
        read_exports(spark, _restore_archives(spark, data_dir, "history")["history"])
    )
    model_dir = get_model_dir(spark, data_dir, history="history_csv")

    def load_or_train_tiers() -> dict:
        if not training.has_tiers(spark, model_dir):
            return training.train(
                training.prepare_training(history), model_dir, get_session_preset(spark)
            )
        return training.load_tiers(spark, model_dir)

    service_dirs = (
        new_shared_path(spark, f"outage-{name}")
        for name in ("service", "inbox", "outbox")
    )
    service = OutageFileService(
        spark,
        *service_dirs,
        *run_concurrently(spark, lambda: FittedState.fit(history), load_or_train_tiers),
    )
    archive = tables.outage_csv(spark, data_dir)
    return with_archive_key(replay_exports(service, archive, count=2), archive)


def complete_outage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices in the outage files, preserving their layout, line order and other fields."""
    export_dirs = _restore_archives(spark, data_dir, "history", "outage")
    output_dir = new_shared_path(spark, "completed-files")
    lines = exports.complete_files(
        spark, export_dirs["history"], export_dirs["outage"], output_dir
    )
    return with_archive_key(lines, tables.outage_csv(spark, data_dir))


COMPLETE_OUTAGE_CSV_SQL = f"""
WITH lines AS {parsed_lines_sql("outage_csv")},
outage_rows AS (SELECT [file_id, line_no] AS row_id, * FROM lines WHERE verdict = 'accepted'),
price_history AS (
    SELECT [file_id, line_no] AS row_id, * FROM {parsed_lines_sql("history_csv")}
    WHERE verdict = 'accepted'
), placed AS (SELECT *, list_position(names, 'price') AS place FROM lines)
SELECT file_id, line_no,
       CASE WHEN done.price IS NULL THEN 'untouched' WHEN placed.price IS NULL THEN 'filled'
            ELSE 'anchor' END AS status,
       done.price,
       CASE WHEN done.price IS NULL THEN line_text
            ELSE array_to_string(
                fields[:place - 1] || [CAST(done.price AS VARCHAR)] || fields[place + 1:], ',')
       END AS line_text
FROM placed LEFT JOIN ({RECONSTRUCT_FROM_LAST_PRICE_SQL}) done
  ON done.row_id = CASE WHEN place IS NOT NULL THEN [file_id, line_no] END
"""


def train_and_reconstruct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw exports to saved model tiers and completed CSVs, then read the output back."""
    export_dirs = _restore_archives(spark, data_dir, "history", "outage")
    model_dir = get_model_dir(spark, data_dir, history="history_csv")
    output_dir = new_shared_path(spark, "output")
    completed = exports.run(
        spark,
        export_dirs["history"],
        export_dirs["outage"],
        model_dir,
        output_dir,
        preset=get_session_preset(spark),
    )
    fill_flags = completed.select("row_id.file_name", "row_id.line_no", "was_filled")
    output = exports.read_completed(spark, output_dir).join(
        fill_flags, ["file_name", "line_no"]
    )
    return with_archive_key(output, tables.outage_csv(spark, data_dir)).select(
        "file_id", "line_no", *CAPTURE_KEY, "price", "was_filled"
    )
