"""Command-line interface for listing and running queries and jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from slowfleet.catalog import EXPORTED_TABLES, RAW_FILES, discover_entry_points
from slowfleet.session import build_session

DISPLAY_ROWS = 20
DISPLAY_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query or job, and save its result or print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    function, master, save_dir = (
        options.pop(name) for name in ("function", "master", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slowfleet").setLevel(logging.INFO)

    try:
        result = function(build_session(master), **options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"slowfleet: {error}") from error
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(DISPLAY_ROWS, DISPLAY_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, deriving its arguments from the function signature."""
    parser = argparse.ArgumentParser(
        prog="slowfleet",
        description="Slow query analytics for MySQL and MariaDB fleets.",
    )
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_entry_points(EXPORTED_TABLES, *RAW_FILES).items():
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            elif parameter.annotation is bool:
                command.add_argument(flag, action="store_true")
            else:
                arg_type = int if parameter.annotation in (int, int | None) else str
                command.add_argument(flag, type=arg_type, default=parameter.default)
        command.add_argument(
            "--save",
            metavar="DIR",
            help="write the whole result to this new folder as Parquet",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser
