"""Command-line interface. Run with ``python -m stencilmart <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stencilmart.audience.job import (
    read_job_parameters,
    run_scoring_job,
    set_up_database,
    build_unclaimed_scoring,
)
from stencilmart.audience.scoring import Scoring
from stencilmart.audience.templated import TEMPLATE, TEN_RANK_FILES, run_templated_job
from stencilmart.audience.variants import backfill, score_markets
from stencilmart.modeling.outcomes import with_conversion_label
from stencilmart.modeling.refit import (
    model_from_fit,
    calibrated_audience,
    fit_calibration,
    fit_overall,
)
from stencilmart.plans.parameters import parse_annotated_bindings, read_bindings
from stencilmart.plans.scripts import run_script
from stencilmart.session import build_session
from stencilmart.sources.dataset import load_database_tables
from stencilmart.sources.jdbc import ExternalDatabase
from stencilmart.sources.tables import TableFamily
from stencilmart.streaming.jobs import JOBS, StreamingJobs
from stencilmart.templates.job import (
    TemplateFolders,
    export_scripts,
    render_one,
    run_named_render_job,
    run_render_job,
)
from stencilmart.warehouse.ingest import load_browses, build_load_report


def _set_up(spark: SparkSession, args: Namespace) -> None:
    set_up_database(
        TableFamily.create(spark, args.database, args.location), args.tables
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    audience = run_scoring_job(spark, args.parameters, args.recover, not args.no_intake)
    print(f"{audience.count()} audience rows are published")


def _score_template(spark: SparkSession, args: Namespace) -> None:
    audience = run_templated_job(
        spark, args.parameters, args.work, args.repeats, args.template
    )
    print(f"{audience.count()} audience rows are published")


def _build_scoring_from_args(
    spark: SparkSession, args: Namespace
) -> tuple[TableFamily, Scoring]:
    family, settings = read_job_parameters(spark, args.parameters)
    scoring = build_unclaimed_scoring(family, settings, args.batches)
    if scoring.claim.isEmpty():
        raise SystemExit(
            "no targets to score: none is pending, published or in a named batch"
        )
    return family, scoring


def _backfill(spark: SparkSession, args: Namespace) -> None:
    family, scoring = _build_scoring_from_args(spark, args)
    history = backfill(
        scoring, family.table("audience_history"), args.first, args.last, args.redo
    )
    print(f"the history has {history.count()} rows")


def _score_markets(spark: SparkSession, args: Namespace) -> None:
    family, scoring = _build_scoring_from_args(spark, args)
    for market, table in score_markets(scoring, family, args.markets).items():
        print(f"{market}: {table.read().count()} rows in {table.sql_name}")


def _refit(spark: SparkSession, args: Namespace) -> None:
    _, scoring = _build_scoring_from_args(spark, args)
    model = model_from_fit(
        fit_overall(with_conversion_label(scoring.scores(), scoring)).first()
    )
    if model is None:
        raise SystemExit("nothing to learn from: either no pair converted or all did")
    model.save(spark, args.model)
    print(model)


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    family, scoring = _build_scoring_from_args(spark, args)
    calibration = fit_calibration(with_conversion_label(scoring.scores(), scoring))
    print(
        f"the map has {family.table('calibration').replace(calibration).read().count()} scores"
    )


def _apply_calibration(spark: SparkSession, args: Namespace) -> None:
    family, scoring = _build_scoring_from_args(spark, args)
    audience = calibrated_audience(scoring, family.table("calibration").read())
    published = family.table("calibrated_audience").replace(audience)
    print(f"{published.read().count()} rows in {published.sql_name}")


def _stream(spark: SparkSession, args: Namespace) -> None:
    family, settings = read_job_parameters(spark, args.parameters)
    tables = load_database_tables(spark, family.database)
    folders = args.inbox, args.checkpoints
    jobs = StreamingJobs(family, settings, tables, *folders, args.every, args.max_files)
    JOBS[args.name](jobs).awaitTermination()


def _render(spark: SparkSession, args: Namespace) -> None:
    inputs = TemplateFolders(args.templates, args.parameters, args.repeats)
    scripts = (run_named_render_job if args.named else run_render_job)(
        spark, inputs, args.output
    )
    if args.files:
        export_scripts(scripts, args.files)
    print(f"{scripts.count()} scripts are rendered")


def _render_one(spark: SparkSession, args: Namespace) -> None:
    bindings = read_bindings(spark, args.parameters)
    print(
        render_one(spark, args.template, bindings, args.repeats, not args.lenient),
        end="",
    )


def _parse_binding(argument: str) -> tuple[str, str]:
    variable, value = argument.split("=", 1)
    return variable, value


def _print_rows(df: DataFrame) -> None:
    """Print a header and all rows as tab-separated values, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    formatted = renamed.selectExpr(
        *(f"coalesce(string({c}), 'NA')" for c in renamed.columns)
    )
    for row in formatted.toLocalIterator():
        print(*row, sep="\t")


def _run_script(spark: SparkSession, args: Namespace) -> None:
    def read_optional_bindings(path: str | None) -> list[tuple[str, str]]:
        return read_bindings(spark, path) if path else []

    values = parse_annotated_bindings(
        [*args.set, *read_optional_bindings(args.parameters)]
    )
    properties = dict(reversed(read_optional_bindings(args.jdbc_properties)))
    database = (
        ExternalDatabase(spark, args.jdbc_url, properties) if args.jdbc_url else None
    )
    result = run_script(
        spark, args.script, args.log, args.on_error, values, database, args.output
    )
    if result is not None and args.output is None:
        _print_rows(result)


def _load_extracts(spark: SparkSession, args: Namespace) -> None:
    family = TableFamily(spark, args.database)
    target = family.table(args.table)
    quarantine = family.table(f"{args.table}_quarantine")
    load_browses(args.extracts, target, quarantine, args.checkpoint)
    _print_rows(
        build_load_report(target, quarantine).orderBy("browse_date", ascending=False)
    )


def _list_stale_folders(spark: SparkSession, args: Namespace) -> None:
    for table in TableFamily(spark, args.database).existing_tables():
        for folder in table.stale_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stencilmart")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, help_text: str, *positional: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument)
        return command

    def add_rescoring_job(
        name: str, handler: Callable, help_text: str, *positional: str
    ) -> ArgumentParser:
        command = add_job(name, handler, help_text, "parameters", *positional)
        batches_help = "score these batches instead of the pending and published ones"
        command.add_argument(
            "--batches",
            nargs="+",
            type=int,
            default=(),
            metavar="ID",
            help=batches_help,
        )
        return command

    command = add_job(
        "set-up", _set_up, "make a database of Parquet tables", "database", "tables"
    )
    command.add_argument("--location", help="the folder for the tables that jobs write")

    command = add_job("score", _score, "run the daily scoring job", "parameters")
    command.add_argument(
        "--recover", action="store_true", help="take over a stopped run's claim"
    )
    command.add_argument(
        "--no-intake", action="store_true", help="take in no new requests"
    )

    command = add_job(
        "score-template", _score_template, "score from SQL", "parameters", "work"
    )
    command.add_argument("--template", default=TEMPLATE)
    command.add_argument("--repeats", nargs="*", default=TEN_RANK_FILES, metavar="FILE")

    command = add_rescoring_job("backfill", _backfill, "rebuild past audiences")
    command.add_argument("first", type=date.fromisoformat)
    command.add_argument("last", type=date.fromisoformat)
    command.add_argument(
        "--redo", action="store_true", help="replace finished dates too"
    )

    add_rescoring_job(
        "markets", _score_markets, "score several markets in one pass", "markets"
    )
    add_rescoring_job(
        "refit", _refit, "refit the model on the week after a run", "model"
    )
    add_rescoring_job(
        "calibrate", _calibrate, "store the purchase rates of the week after a run"
    )
    add_rescoring_job(
        "apply-calibration",
        _apply_calibration,
        "publish an audience with the stored rates",
    )

    command = add_job(
        "stream", _stream, "run a streaming job", "parameters", "inbox", "checkpoints"
    )
    command.add_argument("name", choices=JOBS)
    command.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files of a table per delivery"
    )

    folders = ("templates", "parameters", "repeats", "output")
    command = add_job(
        "render", _render, "render a script for every parameter set", *folders
    )
    command.add_argument(
        "--named", action="store_true", help="templates go by file name, not id"
    )
    command.add_argument(
        "--files", help="a folder for the scripts as one .sql file each"
    )

    command = add_job(
        "render-one", _render_one, "print one filled template", "template", "parameters"
    )
    command.add_argument("repeats", nargs="*", help="repeat tables 1, 2, ...")
    command.add_argument(
        "--lenient", action="store_true", help="allow leftover placeholders"
    )

    command = add_job(
        "run-script", _run_script, "run a SQL script statement by statement", "script"
    )
    command.add_argument(
        "--log", help="the folder for the log, which replaces the last one"
    )
    command.add_argument("--on-error", choices=["stop", "continue"], default="stop")
    command.add_argument(
        "--jdbc-properties", help="a parameter file of connection properties"
    )
    command.add_argument(
        "--output", help="a folder for the last reply, instead of printing it"
    )
    command.add_argument(
        "--set",
        action="append",
        type=_parse_binding,
        default=[],
        metavar="NAME[:TYPE]=VALUE",
    )
    engine_group = command.add_mutually_exclusive_group()
    engine_group.add_argument(
        "--parameters", help="a parameter file for the script's :name markers"
    )
    engine_group.add_argument(
        "--jdbc-url", help="run the script in this database instead of Spark"
    )

    arguments = ("extracts", "database", "table", "checkpoint")
    add_job("load-extracts", _load_extracts, "load new browse extracts", *arguments)
    add_job(
        "stale-folders",
        _list_stale_folders,
        "list table versions no longer in use",
        "database",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exceptions propagate and terminate the process."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    args.run(build_session(args.master, catalog_conf), args)
