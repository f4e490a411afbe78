"""Command-line interface with one subcommand per job and the job's optional parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillroll.catalog import discover_jobs
from tillroll.errors import InputError, SetupError
from tillroll.plans.dashboard.slicers import Slicers
from tillroll.schema import CONTACT_COLUMNS
from tillroll.session import CHECKPOINT_DIR_KEY, build_session
from tillroll.sources.publish import write_table

log = logging.getLogger("tillroll")

Catalog = Mapping[str, Callable[..., DataFrame]]

# argparse settings for each parameter type other than a plain string.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
    Slicers | None: {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None, catalog: Catalog | None = None) -> int:
    """Run one job from the catalog (retail jobs by default). Return exit code 1 on an input or setup error."""
    catalog = catalog or discover_jobs()
    options = vars(build_parser(catalog).parse_args(argv))
    job, master, work_dir, save, show = (
        options.pop(name) for name in ("job", "master", "work_dir", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(master, {CHECKPOINT_DIR_KEY: work_dir} if work_dir else None)
    try:
        result_df = catalog[job](spark, **options)
    except (InputError, SetupError) as error:
        log.error("%s", error)
        return 1
    if save:
        result_df = write_table(result_df, f"{save}/{job}")
    if show:
        result_df.drop(*CONTACT_COLUMNS).show(show, truncate=40)
    return 0


def build_parser(catalog: Catalog | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tillroll", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (catalog or discover_jobs()).items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the whole result to FOLDER/JOB as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print, without contact details",
    )
    parser.add_argument(
        "--work-dir",
        help=f"a folder that all executors share, if {CHECKPOINT_DIR_KEY} isn't set",
    )
    parser.add_argument(
        "--master", help="the Spark master, if it isn't set by spark-submit"
    )
