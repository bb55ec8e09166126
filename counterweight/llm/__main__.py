"""Run one corpus job from the command line and store its result."""

import argparse
from collections.abc import Sequence

from counterweight.llm import jobs
from counterweight.session import build_session
from counterweight.sources.outputs import OutputFolder

JOBS = {
    job.__name__: job
    for job in (
        *(
            jobs.page_articles,
            jobs.document_languages,
            jobs.quality_scores,
            jobs.toxicity_scores,
        ),
        *(jobs.near_duplicate_groups, jobs.repeated_passages, jobs.benchmark_leaks),
        *(jobs.token_round_trip, jobs.document_token_counts, jobs.nearest_embeddings),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="counterweight.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, a table named after the job",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    OutputFolder(spark, options.output).write_table(
        options.job, JOBS[options.job](spark, options.data_dir)
    ).show()


if __name__ == "__main__":
    main()
