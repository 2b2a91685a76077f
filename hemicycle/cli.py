"""Command-line interface. Each job is a subcommand that exposes its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from hemicycle.session import build_session

_PACKAGES = ("jobs", "reports", "models", "streaming")
_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    dict: json.loads,
    datetime: datetime.fromisoformat,
}
_HELP = {
    "data_dir": "the download",
    "location": "the database",
    "output": "where to export",
}
_DEFAULT_HELP = {
    "location": "the tables in DATA_DIR, which stay unchanged",
    "output": "scratch space",
}


def discover_commands() -> dict[str, Callable]:
    """Find the public functions that take ``spark`` followed by ``data_dir`` or ``location``."""
    commands = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"hemicycle.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            commands |= {f.__name__: f for f in vars(module).values() if _is_command(f)}
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(
        "hemicycle", description="Roll-call data on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        command = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hemicycle").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if not isinstance(result, DataFrame):
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=100)


def _is_command(value: object) -> bool:
    if not inspect.isfunction(value) or value.__name__.startswith("_"):
        return False
    leading_params = list(inspect.signature(value).parameters)[:2]
    return leading_params in (["spark", "data_dir"], ["spark", "location"])


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    help_text = _HELP.get(parameter.name)
    if param_type is bool:
        command.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        command.add_argument(
            flag, type=_PARSERS_BY_TYPE[param_type], required=True, help=help_text
        )
    else:
        default = _DEFAULT_HELP.get(parameter.name, parameter.default or "none")
        help_text = f"{help_text or ''} (default: {default})"
        command.add_argument(
            flag,
            type=_PARSERS_BY_TYPE[param_type],
            default=parameter.default,
            help=help_text,
        )
