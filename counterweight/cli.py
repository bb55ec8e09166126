"""The command line: list the jobs, run one of them, or study a table of your own."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from counterweight.operators.neighbors import SEARCHES
from counterweight.plans import (
    columns,
    evaluation,
    experiments,
    fidelity,
    generation,
    incremental,
    ingest,
    preparation,
    profiles,
    study,
    upload_experiments,
    uploads,
)
from counterweight.session import build_session
from counterweight.sources.outputs import OutputFolder
from counterweight.streaming import jobs as streams
from counterweight.synthesis.synthesizer import METHODS

_JOB_MODULES = (
    *(ingest, incremental, uploads, profiles, preparation, columns),
    *(
        generation,
        fidelity,
        evaluation,
        experiments,
        upload_experiments,
        study,
        streams,
    ),
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("counterweight").setLevel(logging.INFO)
    output_dir = options.pop("output", None)
    if command == "study":
        source = options.pop("source")
        result_df = study.Study(
            build_session(master), source, output_dir, study.StudySettings(**options)
        ).run()
    else:
        job = find_jobs()[options["job"]]
        settings = dict(options["set"])
        job_params = list(inspect.signature(job).parameters)[2:]
        if unknown := sorted(settings.keys() - set(job_params)):
            parser.error(
                f"{options['job']} has no setting '{unknown[0]}'; it has: {', '.join(job_params) or 'none'}"
            )
        if "output_dir" in job_params:
            settings.setdefault("output_dir", output_dir)
        result_df = job(build_session(master), options["data_dir"], **settings)
        if output_dir:
            result_df = OutputFolder(result_df.sparkSession, output_dir).write_table(
                "result", result_df
            )
    result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="counterweight", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a card-fraud data set"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    run_parser.add_argument(
        "--output", help="folder for the job's outputs and its table 'result'"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a job setting",
    )

    study_parser = subparsers.add_parser(
        "study",
        help="run all four phases on any table",
        argument_default=argparse.SUPPRESS,
    )
    study_parser.add_argument(
        "source",
        help="a Parquet table, or a CSV file or folder whose name ends in .csv",
    )
    study_parser.add_argument(
        "--output",
        required=True,
        help="folder for the outputs; name it again to resume",
    )
    study_parser.add_argument("--label", help="label column (default: Class)")
    study_parser.add_argument(
        "--minority", type=_value, help="label of the rare class (default: 1)"
    )
    study_parser.add_argument(
        "--majority",
        type=_value,
        help="label of the common class (default: every other label)",
    )
    study_parser.add_argument(
        "--row-id", help="unique integer column (default: number the rows)"
    )
    study_parser.add_argument(
        "--features", nargs="+", help="feature columns (default: all other columns)"
    )
    study_parser.add_argument("--time", help="time column (default: Time)")
    study_parser.add_argument("--amount", help="amount column (default: Amount)")
    study_parser.add_argument(
        "--missing-marks",
        nargs="*",
        help="cell texts that mean no value (default: NA, null and so on)",
    )
    study_parser.add_argument(
        "--count",
        type=int,
        help="rows to synthesize (default: as many as balance the classes)",
    )
    study_parser.add_argument(
        "--method", choices=METHODS, help="generative model (default: copula)"
    )
    study_parser.add_argument(
        "--effort", type=int, help="training passes or epochs (default: 300)"
    )
    study_parser.add_argument(
        "--components",
        type=int,
        help="Gaussians in the copula (default: what the rows support, to 8)",
    )
    study_parser.add_argument(
        "--search", choices=SEARCHES, help="how SMOTE finds neighbours (default: exact)"
    )
    study_parser.add_argument(
        "--test-share", type=float, help="share of rows held out (default: 0.2)"
    )
    study_parser.add_argument(
        "--trees", type=int, help="trees per forest (default: 100)"
    )
    study_parser.add_argument(
        "--max-depth", type=int, help="depth of a tree (default: 30, fully grown)"
    )
    study_parser.add_argument(
        "--max-bins", type=int, help="split points per feature (default: 32)"
    )
    study_parser.add_argument(
        "--seed", type=int, help="seed of all random draws (default: 42)"
    )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, _value(value)


def _value(text: str) -> Any:
    """Parse a value as JSON, such as a number or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
