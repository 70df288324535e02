"""Run a batch job, streaming job or report on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from stopclock.commands import COMMANDS
from stopclock.functions.moments import NETWORK_ZONE
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.plans.import_files import READERS, import_table
from stopclock.registry import Query, get_all_queries
from stopclock.session import get_cluster_session, get_local_session

# argparse settings by parameter name. A command gets an option if its function has the matching parameter.
_OPTIONS = {
    "root": {
        "help": "warehouse folder whose history is read, and where jobs store results"
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "local moment to look back from (default: 04:30 today)",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days to process (default: all)",
    },
    "collected": {
        "action": "store_true",
        "help": "use the polls that collect_responses stored in the warehouse",
    },
    "publish_only": {
        "action": "store_true",
        "help": "publish what is stored as it is, without a night",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day to recover"},
    "last_day": {"type": date.fromisoformat, "help": "last day to recover"},
    "months": {"nargs": "+", "help": "months to export, as yyyy_MM (default: all)"},
    "every": {
        "help": "keep running at this interval, such as '2 minutes' (default: stop once caught up)"
    },
    "landing": {"help": "folder in which files of raw answers land"},
    "last_input": {
        "action": "store_true",
        "help": "no more answers will come: close all days once caught up",
    },
    "polls": {"help": "folder that has one folder of polls for each day"},
    "downloads": {"help": "folder of the public downloads"},
    "grace_hours": {
        "type": float,
        "help": "how long ago a folder must have gone out of use (default: 24)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    spark = get_local_session(args.local) if args.local else get_cluster_session()
    if args.command == "import":
        import_table(spark, args.table, args.source, args.data_dir)
        return
    query = (COMMANDS | get_all_queries())[args.command]
    result = query(
        spark, **{name: getattr(args, name) for name in _get_parameter_defaults(query)}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands for ``import``, each registered query and each entry in ``COMMANDS``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", metavar="CORES", help="run on this machine, on so many cores or '*'"
    )

    parser = argparse.ArgumentParser(prog="stopclock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="Add raw files to an input table."
    )
    import_parser.add_argument("table", choices=READERS)
    import_parser.add_argument("source", help="file, folder or pattern to read")
    _add_parameter(import_parser, "data_dir", inspect.Parameter.empty)
    for name, query in (COMMANDS | get_all_queries()).items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet (default: show its start)",
        )
        for parameter, default in _get_parameter_defaults(query).items():
            _add_parameter(subparser, parameter, default)
    return parser


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI argument: positional for required parameters other than ``data_dir`` and ``root``, else a flag."""
    required = default is inspect.Parameter.empty
    if name == "data_dir":
        parser.add_argument(
            "--tables",
            dest=name,
            metavar="TABLES",
            required=True,
            help="folder of input tables",
        )
    elif required and name != "root":
        parser.add_argument(name, **_OPTIONS[name])
    else:
        default = _default_as_of_today() if name == "as_of" and default else default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            required=required,
            **_OPTIONS[name],
        )


def _get_parameter_defaults(query: Query) -> dict[str, object]:
    parameters = list(inspect.signature(query).parameters.values())[1:]
    return {parameter.name: parameter.default for parameter in parameters}


def _default_as_of_today() -> datetime:
    return datetime.combine(
        datetime.now(ZoneInfo(NETWORK_ZONE)).date(), DEFAULT_AS_OF.time()
    )
