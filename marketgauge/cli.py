"""The command line: ``python -m marketgauge``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketgauge.catalog import JOBS, JOBS_BY_CATEGORY, STREAMS
from marketgauge.method.overrides import method_with
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD
from marketgauge.plans.geography.exchange import export_and_verify_boundaries
from marketgauge.plans.intake.column_types import infer_column_types
from marketgauge.plans.intake.uploads import load_uploads, score_uploads
from marketgauge.plans.maps.base import BaseMap
from marketgauge.plans.maps.national import publish_national_maps
from marketgauge.plans.maps.pages import publish_atlas
from marketgauge.plans.maps.points import map_scores
from marketgauge.plans.maps.scale_bars import publish_scale_bars
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle
from marketgauge.plans.maps.wraparound import (
    unwrap_longitudes,
    publish_globe_labels,
    publish_wraparound_map,
)
from marketgauge.plans.scoring.history import round_score_backfill
from marketgauge.plans.scoring.markets import score_survey
from marketgauge.runtime.files import Folder
from marketgauge.runtime.session import build_session
from marketgauge.schemas import (
    INTERVIEWS_SCHEMA,
    MARKET_KEYS,
    ROUND_COLUMN,
    SchemaError,
)
from marketgauge.sources.csv_files import load_locations, load_scores, rename_admin_keys
from marketgauge.sources.geojson import read_boundary_layer, write_features
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import keyed_by
from marketgauge.sources.uploads import UploadStore, read_upload_files
from marketgauge.sources.wkb_tables import import_layer
from marketgauge.streaming.job import Survey


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a survey, given as CSV or Parquet, and write the score file."""
    score_survey(
        spark,
        options.survey,
        options.output,
        options.keys,
        options.method,
        not options.single_line,
    )


def uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of survey CSV files whose headers differ, and score each file on its own."""
    folder = Folder(spark, options.output)
    lines = read_upload_files(spark, options.files)
    write_table(lines.select("upload_id", "file").distinct(), folder, "upload_files")
    write_table(infer_column_types(lines), folder, "column_types")
    load_uploads(
        lines, UploadStore(folder / "uploads"), options.keys, options.method.naming
    )
    score_uploads(lines, folder, options.method, options.keys)


def maps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a score file and a market list into map layers, as Parquet and as GeoJSON."""
    folder = Folder(spark, options.output)
    style = resolve_map_style(spark, options)
    base_map = (
        BaseMap(spark.read.parquet(options.boundaries), style)
        if options.boundaries
        else None
    )
    weights = options.method.weights
    layers = map_scores(
        spark,
        options.scores,
        options.locations,
        options.output,
        style,
        options.keys,
        weights,
    )
    if base_map and options.on_globe:
        layers["base_map"] = publish_wraparound_map(base_map.boundaries, folder, style)
        layers["neighbour_labels"] = publish_globe_labels(
            layers["base_map"], folder, style
        )
        layers |= publish_scale_bars(
            unwrap_longitudes(base_map.boundaries), folder, style
        )
    elif base_map:
        layers |= {
            "base_map": base_map.publish_layers(folder),
            "neighbour_labels": base_map.publish_labels(folder),
        }
        layers |= publish_scale_bars(base_map.boundaries, folder, style)
    for name, layer in layers.items():
        write_features(layer, folder / "geojson", name)


def atlas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Draw each survey round's six maps as SVG pages, by state or national. Scores without a round are round 1."""
    scores = load_scores(spark, options.scores, options.keys)
    scores = (
        scores
        if ROUND_COLUMN in scores.columns
        else scores.withColumn(ROUND_COLUMN, F.lit(1))
    )
    locations = load_locations(spark, options.locations, options.keys)
    layers = spark.read.parquet(options.boundaries)
    folder = Folder(spark, options.output)
    style = resolve_map_style(spark, options)
    publish = (
        publish_national_maps
        if options.national
        else partial(publish_atlas, tidy_labels=options.tidy_labels)
    )
    publish(
        scores,
        locations,
        layers,
        folder,
        style,
        options.method.weights,
        options.on_globe,
    )


def boundaries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add one layer, as GeoJSON or well-known binary, to the table of boundaries, replacing that layer only."""
    folder = Folder(spark, options.output)
    if options.wkb_column:
        import_layer(
            spark.read.parquet(options.features),
            options.layer,
            folder,
            options.wkb_column,
        )
    else:
        layer = read_boundary_layer(spark, options.features, options.layer)
        write_table(layer, folder, "boundaries", ["layer"], merge=True)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the table of boundaries as well-known binary for a GIS, with a receipt of what loads from it."""
    folder = Folder(spark, options.output)
    write_table(
        export_and_verify_boundaries(spark.read.parquet(options.boundaries), folder),
        folder,
        "boundaries_wkb_receipt",
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the survey rounds that the score history still lacks."""
    rounds = range(options.rounds[0], options.rounds[1] + 1) if options.rounds else None
    round_score_backfill(
        spark, options.data, options.output, rounds, options.keys, options.method
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any listed job on a data folder, and write its result to results/<job>."""
    job = JOBS[options.job]
    taken = inspect.signature(job).parameters
    if options.method != STANDARD and "method" not in taken:
        raise SystemExit(f"marketgauge: {options.job} takes no --method")
    arguments = {
        name: getattr(options, name) for name in ("output", "method") if name in taken
    }
    with keyed_by(spark, options.keys):
        write_table(
            job(spark, options.data, **arguments),
            Folder(spark, options.output) / "results",
            options.job,
        )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox folder."""
    schema = (
        rename_admin_keys(spark.read.parquet(options.like), options.keys).schema
        if options.like
        else INTERVIEWS_SCHEMA
    )
    job = STREAMS[options.job](
        Folder(spark, options.output), Survey(schema, options.method, options.keys)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(
        Folder(spark, options.inbox), max_files=options.max_files, **trigger
    ).awaitTermination()


def resolve_map_style(spark: SparkSession, options: argparse.Namespace) -> MapStyle:
    style = MapStyle(options.home_country)
    return (
        style.with_rules(spark.read.parquet(options.label_rules))
        if options.label_rules
        else style
    )


def describe_jobs() -> str:
    lines = []
    for subject, jobs in JOBS_BY_CATEGORY.items():
        lines += [
            subject,
            *(
                f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def method_file(path: str) -> Method:
    try:
        return method_with(json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketgauge", description="Score marketplaces from vendor surveys."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the jobs.").set_defaults(action=None)

    def command(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument("--output", required=True, help="folder for the results")
        for argument in arguments:
            sub.add_argument(argument)
        return sub

    def adaptable(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        sub = command(action, *arguments)
        sub.add_argument(
            "--keys",
            nargs=3,
            default=MARKET_KEYS,
            help="the files' names for state, county and location",
        )
        sub.add_argument(
            "--method",
            type=method_file,
            default=STANDARD,
            help="JSON file with changes to the method",
        )
        return sub

    sub = adaptable(score, "survey")
    sub.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field has a line break, so files can be split",
    )
    adaptable(uploads, "files")

    sub = adaptable(maps, "scores", "locations")
    sub.add_argument(
        "--boundaries", help="Parquet table of polygons; adds the base map"
    )
    drawn = adaptable(atlas, "scores", "locations", "boundaries")
    drawn.add_argument(
        "--national",
        action="store_true",
        help="draw the whole country instead of each state",
    )
    drawn.add_argument(
        "--tidy-labels",
        action="store_true",
        help="move or hide labels on state pages too",
    )
    for sub in (sub, drawn):
        sub.add_argument(
            "--on-globe",
            action="store_true",
            help="for a country anywhere, also across 180°",
        )
        sub.add_argument(
            "--label-rules", help="Parquet table of replacements for names"
        )
        sub.add_argument(
            "--home-country",
            default=DEFAULT_STYLE.home_country,
            help="the area that gets no label",
        )

    sub = command(boundaries, "features")
    sub.add_argument("layer", choices=["base", "states", "counties"])
    sub.add_argument(
        "--wkb-column",
        help="read a Parquet table with this binary column, instead of GeoJSON",
    )
    command(export, "boundaries")

    sub = adaptable(backfill, "data")
    sub.add_argument(
        "--rounds", nargs=2, type=int, metavar=("FIRST", "LAST"), help="all by default"
    )

    sub = adaptable(run)
    sub.add_argument("job", choices=JOBS, metavar="job")
    sub.add_argument("data")

    sub = adaptable(stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("inbox")
    sub.add_argument(
        "--like",
        help="a Parquet survey whose columns, and so whose goods, the interviews have",
    )
    sub.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop when caught up',
    )
    sub.add_argument("--max-files", type=int, help="most files per batch")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if not options.action:
        print(describe_jobs())
        return
    try:
        options.action(build_session(options.master), options)
    except SchemaError as error:
        raise SystemExit(f"marketgauge: {error}") from error
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SystemExit(
            f"marketgauge: {error.getMessageParameters()['errorMessage']}"
        ) from error
