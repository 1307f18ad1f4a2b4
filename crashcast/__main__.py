"""Command-line runner: ``python -m crashcast JOB BASE [OUTPUT] [--param value ...]``.

Runs one job over the tables stored under ``BASE`` (one Parquet dataset per
table) and either shows the first rows or writes the result to ``OUTPUT`` as
Parquet.  Parameters are passed as keyword arguments of the job's ``run_*``
function, for example ``--day 2025-07-15`` or ``--start 2025-01-01 --end 2025-07-31``.
"""

from __future__ import annotations

import argparse
import sys

from crashcast.plans import daily, fetch_log, hierarchy, ingest, places, quality, ranges, reports, settling, training
from crashcast.session import local_session
from crashcast.streaming import daily_counts, drift, ingest as stream_ingest

MODULES = [reports, daily, quality, training, hierarchy, settling, places, ranges, ingest, fetch_log, stream_ingest, daily_counts, drift]


def jobs() -> dict:
    """Every ``run_*`` function by job name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name[4:]] = getattr(module, name)
    return found


def _value(text: str):
    if text.isdigit():
        return int(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("base", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="local master such as local[8]; omit on a cluster")
    args, extra = parser.parse_known_args(argv)
    params = {}
    it = iter(extra)
    for key in it:
        if not key.startswith("--"):
            parser.error(f"unexpected argument {key!r}")
        params[key[2:].replace("-", "_")] = _value(next(it))
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"crashcast-{args.job}").getOrCreate()
    df = jobs()[args.job](spark, args.base, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
