"""Build a taxi trip warehouse, keep it current, and train and apply fare-band models."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse import commands
from farehouse.catalog import get_all_queries
from farehouse.operators.selection import DEFAULT_SEED, TEST_FRACTION
from farehouse.plans.refresh import LAYERS
from farehouse.pricing.model import PRODUCTION
from farehouse.session import start_session
from farehouse.sources.warehouse import DEFAULT_SCHEMA

Command = Callable[[SparkSession, Namespace], DataFrame]

# Shared argument definitions. ``COMMANDS`` lists the arguments each command accepts.
ARGUMENTS = {
    "query": {
        "choices": get_all_queries(),
        "metavar": "QUERY",
        "help": "a name that 'list' prints",
    },
    "job": {"choices": commands.STREAMS},
    "table": {"help": "a table of the warehouse, such as gold_by_zone"},
    "version": {"type": int},
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "help": "their catalog schema (%(default)s)",
    },
    "--models": {"required": True, "help": "the folder that holds the model versions"},
    "--alias": {"default": PRODUCTION, "help": "the alias of the model (%(default)s)"},
    "--input": {"required": True, "help": "the file or folder to read"},
    "--data": {
        "required": True,
        "help": "a folder with trips.parquet and the other inputs",
    },
    "--output": {"help": "a new folder in which to store the whole result as Parquet"},
    "--source": {"help": "the raw trips; needed for the bronze layer"},
    "--source-format": {"default": "parquet"},
    "--layers": {"nargs": "+", "choices": LAYERS, "default": LAYERS},
    "--row-limit": {"type": int, "help": "stop loading at this many rows"},
    "--max-files": {"type": int, "help": "write bronze as at most this many files"},
    "--order-by": {
        "nargs": "+",
        "default": [],
        "help": "columns to sort by; NAME:desc reverses",
    },
    "--learner": {"choices": commands.CLASSIFIERS, "default": "logistic"},
    "--sample": {
        "type": float,
        "help": "train on this share of the trips, such as 0.82",
    },
    "--test-share": {"type": float, "default": TEST_FRACTION},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--promote": {"choices": ("never", "if-better", "always"), "default": "never"},
    "--model-from": {
        "help": "the folder of model versions; needed for the answers job"
    },
    "--every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--remember": {
        "help": "forget the ids of reports and requests after, say, '30 days'"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows of the result to print (%(default)s)",
    },
}

_WAREHOUSE_ARGS = "--warehouse --schema"
COMMANDS: dict[Command, str] = {
    commands.refresh: f"{_WAREHOUSE_ARGS} --source --source-format --layers --row-limit --max-files",
    commands.ingest_files: f"{_WAREHOUSE_ARGS} --input --row-limit --max-files",
    commands.quarantine: _WAREHOUSE_ARGS,
    commands.publish_lookup: _WAREHOUSE_ARGS,
    commands.apply_feed: f"{_WAREHOUSE_ARGS} --input",
    commands.show: f"table {_WAREHOUSE_ARGS} --order-by",
    commands.train: f"{_WAREHOUSE_ARGS} --models --learner --sample --test-share --seed --promote",
    commands.models: "--models",
    commands.promote: "version --models --alias",
    commands.score: f"{_WAREHOUSE_ARGS} --models --alias",
    commands.answer: f"{_WAREHOUSE_ARGS} --models --alias --input",
    commands.stream: f"job {_WAREHOUSE_ARGS} --input --model-from --alias --every --remember",
    commands.stream_layers: f"{_WAREHOUSE_ARGS} --input --every",
    commands.query: "query --data --output",
}


def build_parser() -> ArgumentParser:
    """Build the parser with a subcommand for each ``COMMANDS`` entry, plus ``list``."""
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        help_text = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in [*arguments.split(), "--rows"]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("list", help="Print every query with its purpose.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    if options.name == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    options.command(start_session(options.master), options).show(
        options.rows, truncate=False
    )
