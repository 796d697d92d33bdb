"""Run one job and write its result: ``python -m cadence JOB INPUT OUTPUT [--format parquet|csv|json]``.

``JOB`` is the name of a function in ``cadence.plans`` whose arguments are the
session and a path: a folder of Parquet tables (``data_dir``) or the export,
CSV or text files the job reads. The output must not exist yet. Under
``spark-submit`` the session takes the cluster's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from .plans import clustering, corpus, primes, regression, retail, sales, weather

PATH_ARGUMENTS = ("data_dir", "export_path", "csv_path", "root")


def jobs() -> dict:
    """Every plan function taking ``(spark, <path>)``, by name."""
    found = {}
    for module in (retail, weather, sales, corpus, primes, regression, clustering):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            required = [p for p, v in signature.parameters.items() if v.default is inspect.Parameter.empty]
            returns_table = signature.return_annotation in ("DataFrame", DataFrame)
            takes_path = params[:1] == ["spark"] and len(params) > 1 and params[1] in PATH_ARGUMENTS
            if returns_table and takes_path and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("input", help="folder of Parquet tables, or the files the job reads")
    parser.add_argument("output", help="where to write the result; must not exist")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cadence-{args.job}").getOrCreate()
    result = available[args.job](spark, args.input)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
