"""Command line: run one job over a landing folder.

    python -m tarmac <job> <landing folder> [--as-of ISO] [--warehouse PATH]
                     [--output PATH] [--show N]

or, on a cluster, ``spark-submit --py-files tarmac.zip tarmac/__main__.py`` with
the same arguments.

The result is written as Parquet to ``--output`` (replacing it), or its first
rows are printed with ``--show``. Jobs that write the warehouse take
``--warehouse``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tarmac.jobs.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder of landed Parquet tables")
    parser.add_argument("--as-of", dest="as_of", help="run instant, ISO 8601 (UTC)")
    parser.add_argument("--warehouse", help="root folder of the warehouse tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    kwargs = {k: v for k, v in (("as_of", args.as_of), ("warehouse", args.warehouse)) if v and k in accepted}
    result = job(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
