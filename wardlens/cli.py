"""Command-line interface that exposes each report and job as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wardlens.analyses import (
    demographics,
    diagnoses,
    headlines,
    providers,
    readmissions,
    revenue,
    stays,
)
from wardlens.hospital import Source
from wardlens.incremental import claim_history, closes, merges, refreshes
from wardlens.marts import encounters, finance, operations, population, treatments
from wardlens.marts import readmissions as readmission_marts
from wardlens.mining import (
    comorbidities,
    consolidation,
    duplicates,
    handovers,
    sketches,
)
from wardlens.models import charges, forecast, readmission_risk, segments, stay_length
from wardlens.plans import (
    analysis_pack,
    delivery_loads,
    export,
    headline_pack,
    layouts,
    stored_analyses,
    warehouse,
)
from wardlens.quality import audits
from wardlens.session import build_session
from wardlens.sources import catalog, deliveries
from wardlens.sources.csv_files import read_csv_dataset, write_csv
from wardlens.streaming import activity, alerts, billing, ingest
from wardlens.streaming.runner import AVAILABLE_NOW, Pace
from wardlens.synthetic import dataset

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    *(
        demographics,
        stays,
        readmissions,
        providers,
        revenue,
        diagnoses,
        headlines,
        catalog,
    ),
    *(
        audits,
        deliveries,
        warehouse,
        delivery_loads,
        analysis_pack,
        headline_pack,
        export,
        layouts,
        dataset,
    ),
    *(stored_analyses, closes, consolidation),
    *(encounters, finance, operations, population, readmission_marts, treatments),
    *(merges, refreshes, claim_history, ingest, activity, alerts, billing),
    *(
        duplicates,
        handovers,
        comorbidities,
        sketches,
        readmission_risk,
        stay_length,
        charges,
        segments,
        forecast,
    ),
]

# Keyword arguments for add_argument, keyed by the parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
    Collection[date] | None: {"nargs": "+", "type": date.fromisoformat},
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions taking ``(spark, source, ...)``, plus the synthetic data generator."""
    jobs = {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
    return jobs | {"write_synthetic_dataset": dataset.write_synthetic_dataset}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Hospital encounter analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder; *.csv gives CSV",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print if not saving",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark = build_session()
    if arguments.pop("csv", False):
        arguments["source"] = read_csv_dataset(spark, arguments["source"])
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("interval")
        )

    try:
        result = job(spark, **arguments)
    except audits.InvalidDataset as error:
        raise SystemExit(f"the data breaks the schema: {error}") from None
    if output_path is None:
        result.show(num_rows, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv(result, output_path)
    else:
        result.write.parquet(output_path)


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        nargs_kwargs = {} if parameter.default is parameter.empty else {"nargs": "?"}
        subparser.add_argument(
            parameter.name, help=f"the {parameter.name} folder", **nargs_kwargs
        )
        if parameter.annotation == Source:
            subparser.add_argument(
                "--csv", action="store_true", help="the source holds CSV, not Parquet"
            )
    elif parameter.annotation is Pace:
        subparser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
    else:
        flag = "--" + parameter.name.replace("_", "-")
        option_kwargs = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(flag, required=True, **option_kwargs)
        else:
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
