"""Command-line interface. See ``python -m roadzones --help``."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from roadzones.catalog import discover_queries
from roadzones.plans.areas import AreaResults
from roadzones.plans.eligibility import run_analysis
from roadzones.plans.importing import import_folder
from roadzones.plans.indexed_map import IndexedMap
from roadzones.plans.publishing import StageFailed, build_map
from roadzones.rules import RULE_SETS, Rules
from roadzones.runtime import store
from roadzones.session import build_session
from roadzones.sources.layers import Area
from roadzones.sources.tables import Layers, read_table


def _parse_override(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(Rules)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(field_types)}"
        )
    return name, (
        tuple(filter(None, value.split(",")))
        if field_types[name] == tuple[str, ...]
        else json.loads(value)
    )


def _resolve_rules(args: argparse.Namespace) -> Rules:
    return replace(RULE_SETS[args.rules], **dict(args.set))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, layer in import_folder(spark, args.input, args.output).items():
        print(f"{name}: {layer.count()} features")


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_analysis(
        spark,
        args.input,
        args.output,
        _resolve_rules(args),
        args.box and Area(*args.box),
        args.categories,
    )
    print(f"{result.count()} roads qualify")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    indexed_map = IndexedMap(spark, args.output)
    indexed_map.publish(args.input, args.roads)
    print(f"{indexed_map.index().count()} files published")


def _analyse_areas(spark: SparkSession, args: argparse.Namespace) -> None:
    areas = read_table(spark, args.input, "analysis_areas")
    AreaResults(spark, args.output, _resolve_rules(args)).resume(
        Layers.read(spark, args.input), areas
    )


def _build_map(spark: SparkSession, args: argparse.Namespace) -> None:
    build_map(spark, args.input, args.output, _resolve_rules(args))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](
        spark, args.input, **({"folder": args.folder} if args.folder else {})
    )
    if args.output:
        store(result, args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadzones", description="Find the roads that qualify for 30 km/h."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one that Spark is set up with",
    )
    parser.add_argument(
        "--scratch",
        help="a shared folder for intermediate results; by default spark.checkpoint.dir",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler, input_help: str, summary: str, with_rules: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="the folder to write")
        if with_rules:
            command.add_argument("--rules", choices=RULE_SETS, default="default")
            set_help = "change one rule, such as social_radius_m=80 or dwelling_buildings=house,detached"
            command.add_argument(
                "--set",
                type=_parse_override,
                action="append",
                default=[],
                metavar="RULE=X",
                help=set_help,
            )
        return command

    extracts_help = "a folder of .osm.pbf files"
    layers_help = "a data folder with the three layers"
    add_job(
        "import",
        _import,
        extracts_help,
        "import extracts into map layers",
        with_rules=False,
    )
    analyse = add_job(
        "analyse",
        _analyse,
        layers_help,
        "find the eligible roads and store the result table",
    )
    analyse.add_argument(
        "--box",
        type=float,
        nargs=4,
        metavar=("WEST", "SOUTH", "EAST", "NORTH"),
        help="in degrees",
    )
    analyse.add_argument(
        "--categories",
        action="store_true",
        help="also store each road's category, for publish",
    )
    publish = add_job(
        "publish",
        _publish,
        "a result table with categories",
        "publish indexed GeoJSON",
        with_rules=False,
    )
    publish.add_argument(
        "--roads", required=True, help="a stored layer with the context roads"
    )
    add_job(
        "analyse-areas",
        _analyse_areas,
        layers_help,
        "analyse each of the table analysis_areas; resumes after a stop",
    )
    add_job(
        "build-map",
        _build_map,
        extracts_help,
        "import, analyse and publish GeoJSON; resumes after a stop",
    )

    commands.add_parser("list", help="list the queries")
    query = commands.add_parser(
        "query", help="run one query and show or store its rows"
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("input", help="a data folder")
    query.add_argument("output", nargs="?", help="a Parquet table to replace")
    query.add_argument(
        "--folder",
        help="where the query keeps its own tables; jobs that can resume do so from there",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        getattr(args, "folder", None)
        and "folder" not in inspect.signature(discover_queries()[args.name]).parameters
    ):
        parser.error(f"{args.name} keeps no tables of its own")
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(
            build_session(
                args.master, args.scratch and {"spark.checkpoint.dir": args.scratch}
            ),
            args,
        )
    except (FileExistsError, FileNotFoundError, StageFailed, ValueError) as error:
        print(f"roadzones: {error}", file=sys.stderr)
        return 1
    return 0
