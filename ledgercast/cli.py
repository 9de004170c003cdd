"""Command-line interface: ``python -m ledgercast JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from ledgercast.operators.relational import sort_by_output_keys
from ledgercast.plans.catalog import discover_jobs
from ledgercast.plans.full_run import run_stages
from ledgercast.runtime.session import start_session
from ledgercast.settings import Settings
from ledgercast.sources.inputs import CATALOG_PREFIX


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgercast", description="Forecast the gain or loss behind each order."
    )
    parser.add_argument(
        "job",
        metavar="JOB",
        choices=["list", "run", *discover_jobs()],
        help="'run' to label, train and forecast, resuming a stopped run; 'list' to see all other jobs",
    )
    parser.add_argument(
        "--source", help="a folder of Parquet tables, catalog:DATABASE, or a JDBC URL"
    )
    parser.add_argument(
        "--output", help="the folder for stored tables, models and reports"
    )
    parser.add_argument(
        "--warehouse", help="the JDBC URL of a warehouse to deliver forecasts to"
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with the settings that differ from the defaults",
    )
    parser.add_argument(
        "--full-size", action="store_true", help="train the large models"
    )
    parser.add_argument(
        "--save",
        help="a new folder or catalog:TABLE for the job's result, instead of the screen",
    )
    parser.add_argument(
        "--sorted",
        action="store_true",
        help="sort the result by order, account and horizon",
    )
    return parser


def read_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_dict(
        json.loads(args.settings.read_text()) if args.settings else {}
    )
    settings = replace(settings, output_dir=args.output or settings.output_dir)
    return settings.with_full_size_models() if args.full_size else settings


def deliver(result: DataFrame, target: str | None) -> None:
    if not target:
        result.show(truncate=40)
    elif target.startswith(CATALOG_PREFIX):
        result.write.saveAsTable(target.removeprefix(CATALOG_PREFIX))
    else:
        result.write.parquet(target)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        print(
            "\n".join(
                f"{name:34}{job.__doc__.splitlines()[0]}"
                for name, job in sorted(discover_jobs().items())
            )
        )
        return
    settings = read_settings(args)
    if not args.source:
        parser.error("--source is required")
    if args.job == "run" and not settings.output_dir:
        parser.error("'run' needs --output, or output_dir in the settings")
    job = run_stages if args.job == "run" else discover_jobs()[args.job]
    job_kwargs = {"warehouse": args.warehouse} if args.warehouse else {}
    try:
        inspect.signature(job).bind(None, args.source, settings, **job_kwargs)
    except TypeError:
        parser.error(
            f"'{args.job}' {'does not take' if job_kwargs else 'needs'} --warehouse"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgercast").setLevel(logging.INFO)
    result = job(start_session(), args.source, settings, **job_kwargs)
    if args.job == "run":
        print(
            f"Ran {', '.join(result)}" if result else "Every stage had already finished"
        )
    else:
        deliver(sort_by_output_keys(result) if args.sorted else result, args.save)
