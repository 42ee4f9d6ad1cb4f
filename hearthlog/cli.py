"""Load home-care exports, build the model and report on the workforce."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthlog.plans.publishing import REPORT_CONTROLS
from hearthlog.plans.stage_load import check_exports
from hearthlog.plans.warehouse import Warehouse
from hearthlog.queries.catalog import all_queries, build_query_arguments
from hearthlog.schemas import FEEDS
from hearthlog.session import build_session
from hearthlog.settings import Settings, read_settings
from hearthlog.sources.export_files import read_export_files
from hearthlog.sources.scratch import materialize_with_count
from hearthlog.sources.table_set import CSV_WITH_HEADER, PARQUET

EXIT_SUCCESS = 0
EXIT_INVALID_EXPORTS = 1
EXIT_MODEL_NOT_PUBLISHED = 3

_FEEDS = {feed.name: feed for feed in FEEDS}
_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV_WITH_HEADER)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthlog").setLevel(logging.INFO)
    return args.command(args)


def _check(args: argparse.Namespace) -> int:
    """List the CSV exports that would be rejected or lack a column, without loading any."""
    feed = _FEEDS[args.feed].written_in(args.settings.notation)
    records, exports = read_export_files(_create_session(args), args.paths)
    checked = exports.drop("list_no").join(check_exports(records, feed), "export_id")
    invalid, n_invalid = materialize_with_count(
        checked.filter("NOT loaded OR missing_columns != ''")
    )
    _output_result(invalid.orderBy("export_id"), args)
    return EXIT_INVALID_EXPORTS if n_invalid else EXIT_SUCCESS


def _load(args: argparse.Namespace) -> int:
    """Load CSV exports into the stage tables, in the order in which they are listed."""
    load_results = _open_warehouse(args).load_listed(args.caregivers, args.carelogs)
    load_results.drop("exit_status").orderBy("loaded", "list_no", "path").show(
        truncate=False
    )
    return load_results.selectExpr("max(exit_status)").first()[0] or EXIT_SUCCESS


def _model(args: argparse.Namespace) -> int:
    """Rebuild the model from the stage tables, and publish it if its keys pass validation."""
    warehouse = _open_warehouse(args)
    build = warehouse.rebuild_model()
    build.summary(warehouse.spark).show(truncate=False)
    return EXIT_SUCCESS if build.published else EXIT_MODEL_NOT_PUBLISHED


def _reports(args: argparse.Namespace) -> int:
    """Save the ten standard reports over the published model."""
    _open_warehouse(args).export_reports().show(truncate=False)
    return EXIT_SUCCESS


def _show(args: argparse.Namespace) -> int:
    """Print the first rows of each saved report."""
    warehouse = _open_warehouse(args)
    for name in REPORT_CONTROLS:
        print(name)
        warehouse.report(name).show(args.rows, truncate=False)
    return EXIT_SUCCESS


def _run(args: argparse.Namespace) -> int:
    """Load, rebuild the model and save the reports. A rejected export fails the run at the end."""
    load_status = _load(args)
    return _model(args) or _reports(args) or load_status


def _register(args: argparse.Namespace) -> int:
    """Register the model tables and marts in the configured catalog namespace."""
    _open_warehouse(args).register()
    return EXIT_SUCCESS


def _watch(args: argparse.Namespace) -> int:
    """Load each CSV export that lands in a folder, exactly once."""
    _open_warehouse(args).watch(
        _FEEDS[args.feed], args.folder, args.every
    ).awaitTermination()
    return EXIT_SUCCESS


def _settle(args: argparse.Namespace) -> int:
    """Merge the data loaded by watch into the stage tables, once no earlier export is pending."""
    _open_warehouse(args).settle()
    return EXIT_SUCCESS


def _unused(args: argparse.Namespace) -> int:
    """List the folders that no current table uses. Nothing is deleted."""
    for folder in _open_warehouse(args).unused_folders():
        print(folder)
    return EXIT_SUCCESS


def _sql(args: argparse.Namespace) -> int:
    """Run Spark SQL over the stage_*, model_* and mart_* tables of a warehouse."""
    warehouse = _open_warehouse(args)
    warehouse.create_views()
    return _output_result(warehouse.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> int:
    """Run a predefined query on a warehouse or a folder of Parquet input tables."""
    query = all_queries()[args.name]
    query_kwargs = build_query_arguments(query, args.settings.policy, dict(args.option))
    return _output_result(
        query(_create_session(args), args.data_dir, **query_kwargs), args
    )


def _list(_: argparse.Namespace) -> int:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return EXIT_SUCCESS


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.settings.spark)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = _create_session(args)
    settings = args.settings
    return Warehouse(
        spark, args.warehouse, settings.policy, settings.notation, settings.namespace
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.save(
            args.output, format=args.format, **_FORMATS[args.format].options
        )
    else:
        result.show(args.rows, truncate=False)
    return EXIT_SUCCESS


def _parse_settings_arg(path: str) -> Settings:
    try:
        return read_settings(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthlog", description=__doc__)
    parser.add_argument(
        "--settings",
        type=_parse_settings_arg,
        default=Settings(),
        help="TOML file with [policy], [notation] and [spark] tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "warehouse", help="folder of the stage, model and reports"
    )
    export_args = argparse.ArgumentParser(add_help=False)
    for feed in _FEEDS:
        export_args.add_argument(
            f"--{feed}", required=True, nargs="+", help="CSV files or folders"
        )
    display_args = argparse.ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    output_args = argparse.ArgumentParser(add_help=False, parents=[display_args])
    output_args.add_argument(
        "--output", help="new folder to write all rows to, instead of printing"
    )
    output_args.add_argument("--format", choices=_FORMATS, default=PARQUET.name)

    check = add_command("check", _check, output_args)
    check.add_argument("feed", choices=_FEEDS)
    check.add_argument("paths", nargs="+", help="CSV files or folders")
    add_command("load", _load, warehouse_args, export_args)
    add_command("model", _model, warehouse_args)
    add_command("register", _register, warehouse_args)
    add_command("reports", _reports, warehouse_args)
    add_command("show", _show, warehouse_args, display_args)
    add_command("run", _run, warehouse_args, export_args)
    watch = add_command("watch", _watch, warehouse_args)
    watch.add_argument("feed", choices=_FEEDS)
    watch.add_argument("folder", help="folder into which finished exports are moved")
    watch.add_argument(
        "--every", help='keep looking at this interval, such as "1 minute"'
    )
    add_command("settle", _settle, warehouse_args)
    add_command("unused", _unused, warehouse_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    query = add_command("query", _query, output_args)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="warehouse, or folder of the input tables")
    query.add_argument(
        "--option",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="a further argument of the query, such as: as_of 2025-03-03",
    )
    add_command("list", _list)
    return parser
