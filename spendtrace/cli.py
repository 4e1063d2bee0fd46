"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

from spendtrace.jobs import discover_jobs
from spendtrace.session import session_builder
from spendtrace.settings import DEFAULT_SETTINGS, Corrections, Settings

# Maps a job parameter's type annotation to argparse kwargs. Parameters of other types are only available from Python.
_OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str | None": {},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "timedelta": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
    "Sequence[date]": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
}
_SETTING_OPTIONS = {
    "agency_ledger": {},
    "retainer_codes": {
        "type": lambda codes: tuple(codes.split(",")),
        "metavar": "CODE,CODE",
    },
    "time_zone": {},
    "media_share": {"type": Decimal},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result or show its first rows."""
    args = _build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    if _accepts_settings(job):
        options["settings"] = _settings(args)
    logging.basicConfig()
    logging.getLogger("spendtrace").setLevel(logging.INFO)

    result_df = job(
        session_builder(f"spendtrace {args.job}").getOrCreate(),
        args.data_dir,
        **options,
    )
    if args.out:
        result_df.write.format(args.format).option("header", True).save(args.out)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendtrace", description="Marketing attribution and return on spend."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument("data_dir", help="the folder of raw Parquet tables")
        subparser.add_argument(
            "--out",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
        )
        for option, parameter in _get_job_options(job).items():
            kwargs = _OPTION_TYPES[parameter.annotation]
            subparser.add_argument(
                _to_cli_flag(option),
                default=parameter.default,
                help="default: %(default)s",
                **kwargs,
            )
        if _accepts_settings(job):
            for option, kwargs in _SETTING_OPTIONS.items():
                default = getattr(DEFAULT_SETTINGS, option)
                subparser.add_argument(
                    _to_cli_flag(option),
                    default=default,
                    help="default: %(default)s",
                    **kwargs,
                )
            subparser.add_argument(
                "--correct",
                nargs="+",
                default=[],
                choices=Corrections.names(),
                metavar="CORRECTION",
            )
    return parser


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTION_TYPES
        and name not in _SETTING_OPTIONS
    }


def _accepts_settings(job: Callable) -> bool:
    return "settings" in inspect.signature(job).parameters


def _settings(args: argparse.Namespace) -> Settings:
    settings = replace(
        DEFAULT_SETTINGS,
        **{option: getattr(args, option) for option in _SETTING_OPTIONS},
    )
    return settings.corrected(**dict.fromkeys(args.correct, True))


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
