"""CLI that runs a corpus job on a data directory and writes the result to a new Parquet table."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loglantern.errors import InputError
from loglantern.llm import queries
from loglantern.plans.scratch import write_and_reload
from loglantern.session import get_session
from loglantern.sources import files

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "mix": queries.source_mix,
    "lines": queries.line_dedup,
    "embeddings": queries.embedding_dedup,
    "languages": queries.language_id,
    "near-duplicates": queries.minhash_dedup,
    "perplexity": queries.language_model_scores,
    "contamination": queries.benchmark_contamination,
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data_spans,
    "secrets": queries.secret_spans,
}


def run_command(
    parser: ArgumentParser,
    select_job: Callable[[Namespace], Job],
    argv: Sequence[str] | None = None,
) -> int:
    """Run the selected job, write its result and return an exit code. Fail fast if the output path exists."""
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session()
    try:
        if files.exists(spark, args.output):
            raise InputError(f"{args.output} exists already; name a new folder.")
        result = write_and_reload(select_job(args)(spark, args.data), args.output)
    except (InputError, AnalysisException) as error:
        print(str(error).splitlines()[0], file=sys.stderr)
        return 1
    print(f"Stored {result.count():,} rows in {args.output}.")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the `JOBS`."""
    parser = ArgumentParser(
        prog="loglantern.llm",
        description="Judge every document or embedding of a data folder.",
    )
    parser.add_argument("job", choices=JOBS)
    return run_command(parser, lambda args: JOBS[args.job], argv)
