"""Run a predefined corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect

from pyspark.sql import SparkSession

from clickweir.llm import queries

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "folder"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m clickweir.llm", description=__doc__
    )
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the corpus tables as <name>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName(f"clickweir {args.job}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    JOBS[args.job](spark, args.tables).write.parquet(args.output)
    spark.read.parquet(args.output).show()
