"""The command line: prepare datasets, run the reports, or run any job on the input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from gridtally.jobs import JOBS, JOBS_BY_SUBJECT
from gridtally.plans.ingest.combine import DATASET_PATTERNS, combine_exports
from gridtally.plans.ingest.convert import TYPED_FORMATS, convert_datasets
from gridtally.plans.ingest.incremental import ExportLoader
from gridtally.plans.points.compaction import FILE_MEGABYTES, compact_and_report
from gridtally.plans.reports.runner import (
    APIS,
    MODES,
    RESULT_NAMES,
    ReportOptions,
    run_reports,
)
from gridtally.session import get_session
from gridtally.sources.datasets import FORMATS, combined_folder
from gridtally.sources.exports import downloads_folder
from gridtally.sources.point_store import PointStore
from gridtally.streaming.exports import ExportIngest, read_downloads_stream

_DEFAULT_SHOW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad arguments end the program before Spark is started."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command is _report and not arguments["reports"]:
        parser.error("select --yearly, --monthly or both")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    command(**arguments)


def _combine(
    root: str, downloads: str | None, datasets: list[list[str]] | None
) -> None:
    """Merge the raw exports into one headerless CSV dataset per country."""
    patterns = dict(datasets or DATASET_PATTERNS)
    combine_exports(
        get_session(),
        downloads or downloads_folder(root),
        combined_folder(root),
        patterns,
    )


def _convert(root: str, formats: Sequence[str], by_country: bool) -> None:
    """Rewrite every combined CSV dataset as typed Parquet and Avro."""
    for file_format in formats:
        convert_datasets(get_session(), combined_folder(root), file_format, by_country)


def _load(root: str, downloads: str | None) -> None:
    """Load the exports that are new since the last run into the readings table."""
    ExportLoader(get_session(), root).run(downloads or downloads_folder(root))


def _watch(root: str, downloads: str | None, every: str | None) -> None:
    """Stream the download folder into a readings table, each export once."""
    spark = get_session()
    stream = read_downloads_stream(spark, downloads or downloads_folder(root))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    ExportIngest(spark, f"{root}/streams/exports").start(
        stream, **trigger
    ).awaitTermination()


def _report(show: int, **settings) -> None:
    """Run the yearly report, the monthly report or both on the stored datasets."""
    options = ReportOptions(**settings)
    for report, result in run_reports(get_session(), options).items():
        for name, table in result.tables.items() if show else ():
            print(f"{report} report, {name}")
            table.show(show, truncate=False)
        for phase, seconds in result.durations.items() if options.timed else ():
            print(f"{report} report, {phase}: {seconds:.3f} s")


def _compact(root: str, file_megabytes: float) -> None:
    """Condense the point store into few files, and list the folders that it no longer uses."""
    compact_and_report(PointStore.under(get_session(), root), file_megabytes)


def _list() -> None:
    """List the jobs that the run command knows."""
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            subject,
            *(f"  {job.__name__:<30}{_get_docstring_summary(job)}" for job in jobs),
        ]
    print("\n".join(lines))


def _run(
    job: Callable, data_dir: str, save_to: str | None, show: int, **parameters
) -> None:
    """Run one job on the input tables."""
    result = job(get_session(f"gridtally {job.__name__}"), data_dir, **parameters)
    if save_to:
        result.write.parquet(save_to)
        result = result.sparkSession.read.parquet(save_to)
    if show:
        result.show(show, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=summary,
            description=summary,
            parents=parents,
        )
        added.set_defaults(command=command)
        return added

    root = argparse.ArgumentParser(add_help=False)
    downloads = argparse.ArgumentParser(add_help=False)
    root.add_argument(
        "--root", required=True, help="folder or URI for datasets, results and points"
    )
    downloads.add_argument(
        "--downloads", help="folder of raw exports (default: ROOT/dataset/raw)"
    )

    add(_combine, root, downloads).add_argument(
        "--dataset",
        dest="datasets",
        action="append",
        nargs=2,
        metavar=("NAME", "PATTERN"),
        help="a dataset and the glob of its exports; may be repeated (default: italy and sweden)",
    )
    convert = add(_convert, root)
    convert.add_argument(
        "--formats", nargs="+", choices=TYPED_FORMATS, default=TYPED_FORMATS
    )
    convert.add_argument(
        "--by-country", action="store_true", help="give each country files of its own"
    )
    add(_load, root, downloads)
    add(_watch, root, downloads).add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, for example every '1 minute' (default: catch up and stop)",
    )
    _add_report_options(add(_report, root))
    add(_compact, root).add_argument(
        "--file-megabytes", type=float, default=FILE_MEGABYTES, help="size to aim for"
    )
    add(_list)
    jobs = add(_run).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(jobs.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    defaults = ReportOptions(root="")
    for report in RESULT_NAMES:
        option(
            f"--{report}",
            dest="reports",
            action="append_const",
            const=report,
            help=f"run the {report} report",
        )
    option(
        "--api",
        choices=APIS,
        default=defaults.api,
        help="sql answers from views; the others from DataFrames",
    )
    option(
        "--format", dest="file_format", choices=FORMATS, default=defaults.file_format
    )
    option(
        "--datasets",
        nargs="+",
        default=(),
        metavar="PATH",
        help="input (default: all in ROOT/dataset/combined)",
    )
    option(
        "--monthly-datasets",
        nargs="+",
        default=(),
        metavar="PATH",
        help="narrower input for the monthly report",
    )
    option(
        "--country",
        default=defaults.country,
        help="country of the monthly report (default: %(default)s)",
    )
    option(
        "--all-countries",
        dest="country",
        action="store_const",
        const=None,
        help="take the monthly input whole",
    )
    option(
        "--months",
        type=int,
        default=defaults.months,
        help="length of the top and bottom tables",
    )
    option(
        "--no-cache",
        dest="cache",
        action="store_false",
        help="compute each table from the input anew",
    )
    option(
        "--save", action="store_true", help="save the results as CSV under ROOT/results"
    )
    option(
        "--single-file", action="store_true", help="save each table as one ordered file"
    )
    option(
        "--publish",
        action="store_true",
        help="publish the results, and any timings, to ROOT/points",
    )
    option(
        "--timed",
        action="store_true",
        help="compute every table in full and time each phase",
    )
    option(
        "--mode",
        choices=MODES,
        default=defaults.mode,
        help="tag for timings: one machine or a cluster",
    )
    option(
        "--label",
        default=defaults.label,
        help="free tag for timings, such as the dataset size",
    )
    option(
        "--show",
        type=int,
        nargs="?",
        const=_DEFAULT_SHOW_ROWS,
        default=0,
        metavar="ROWS",
        help="print the tables",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Offer each of the job's own parameters that a command line can state as an option."""
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="folder or URI of the input tables",
    )
    parser.add_argument(
        "--save-to",
        metavar="PATH",
        help="a new folder for the returned rows, as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag, kinds = f"--{name.replace('_', '-')}", getattr(
            parameter.annotation, "__args__", [parameter.annotation]
        )
        if bool in kinds:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif kind := next((kind for kind in (str, float, int) if kind in kinds), None):
            count = "+" if isinstance(parameter.default, tuple) else None
            parser.add_argument(
                flag,
                type=kind,
                nargs=count,
                default=parameter.default,
                help="default: %(default)s",
            )
        if name == "field":
            parser.add_argument(
                "--all-fields",
                dest=name,
                action="store_const",
                const=None,
                help="mix all fields",
            )
