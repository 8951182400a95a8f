"""The command line: ``python -m wanderscore <query> --source LOCATION [--target LOCATION] ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from wanderscore.catalog import QUERIES, SECTIONS, Query
from wanderscore.session import build_session

# How each keyword that a query may take is given on the command line.
_OPTIONS = {
    "target": {
        "help": "where the job keeps its tables; without it they are discarded at the end"
    },
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the run's local time (default: now)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when the new rows begin",
    },
    "archive": {
        "help": "read the climate archive in this folder, not the source's records"
    },
    "normals": {
        "help": "read the normals stored in this folder, not the source's records"
    },
    "current": {
        "help": "read the current scores kept in this folder, not the source's histories"
    },
    "every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "reuse": {
        "action": "store_true",
        "help": "predict with the model saved in the target",
    },
    "seed": {"type": int, "help": "for the random choices (default: %(default)s)"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query, and show or save its result."""
    options = vars(_build_parser().parse_args(arguments))
    query = QUERIES[options.pop("query")]
    source = options.pop("source")
    save = options.pop("save")
    show = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wanderscore").setLevel(logging.INFO)
    result = query(build_session(), source, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wanderscore",
        description="Score travel destinations on Spark.",
        epilog=_format_query_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(dest="query", metavar="query", required=True)
    now = datetime.now().replace(microsecond=0)
    for name, query in QUERIES.items():
        command = commands.add_parser(name, description=inspect.getdoc(query))
        command.add_argument(
            "--source", required=True, help="the folder or JDBC URL to read"
        )
        for keyword, default in (query.__kwdefaults__ or {}).items():
            default = now if keyword == "clock" else default
            command.add_argument(f"--{keyword}", default=default, **_OPTIONS[keyword])
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _format_query_overview() -> str:
    def entry(query: Query) -> str:
        return f"  {query.__name__:<29}{inspect.getdoc(query).splitlines()[0]}"

    return "\n\n".join(
        "\n".join([f"{title}:", *map(entry, queries)])
        for title, queries in SECTIONS.items()
    )
