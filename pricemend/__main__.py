"""Command-line interface: train the model tiers on CSV exports, impute prices for an outage, or both."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pricemend.models.settings import PRESETS
from pricemend.plans import exports
from pricemend.session import build_session
from pricemend.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job."""
    parser = argparse.ArgumentParser(prog="pricemend", description=__doc__)
    parser.add_argument(
        "--history", required=True, help="CSV file or folder with the price history"
    )
    parser.add_argument(
        "--outage", help="CSV file or folder with the outage's anchors and gaps"
    )
    parser.add_argument(
        "--models", required=True, help="folder in which the tiers are kept"
    )
    parser.add_argument(
        "--output", required=True, help="folder for reports and completed files"
    )
    parser.add_argument(
        "--deliver",
        help="folder that also gets the predictions as three plain CSV files",
    )
    parser.add_argument("--mode", choices=exports.MODES, default="all")
    parser.add_argument(
        "--preset", choices=PRESETS, default="full", help="size of the tiers"
    )
    args = parser.parse_args(argv)
    if args.mode != "train" and args.outage is None:
        parser.error(f"--outage is needed in mode {args.mode}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricemend").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        paths = (args.history, args.outage, args.models, args.output)
        exports.run(spark, *paths, args.mode, PRESETS[args.preset], args.deliver)
    for report in exports.read_main_reports(spark, args.output, args.mode):
        report.show(truncate=False)


if __name__ == "__main__":
    main()
