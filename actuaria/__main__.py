"""Run one report from the command line and store its result.

    python -m actuaria sample_study --tables /data/claims_folder --out /data/out/sample_study
    python -m actuaria --list

The tables folder holds claims.parquet, claims_raw.parquet and
crosswalk.parquet.  The result is written as Parquet to --out, replacing
what is there; --show prints a few rows instead.

    python -m actuaria sample_study --tables /data/claims_folder --out /data/out/two-million \\
        --run two-million --n 2000000 --years 2021 2022

--run names the folder of stored tables and stream progress, so that a stopped
run can be started again.  --n, --seed, --years, --insurers and --regime change
the study.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from actuaria import reports
from actuaria.session import RUN, build_session, remove_scratch
from actuaria.study import Study


def report_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(reports, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == reports.__name__
    )


def study_changes(a: argparse.Namespace) -> dict:
    """The study parameters given on the command line."""
    given = {"n": a.n, "seed": a.seed, "years": a.years, "insurers": a.insurers, "regime": a.regime}
    given = {k: tuple(v) if isinstance(v, list) else v for k, v in given.items() if v is not None}
    return {k: None if v in ("all", ("all",)) else v for k, v in given.items()}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m actuaria", description=__doc__.splitlines()[0])
    p.add_argument("report", nargs="?", help="report name (see --list)")
    p.add_argument("--tables", help="folder with the claims, claims_raw and crosswalk tables")
    p.add_argument("--out", help="folder to write the result to (Parquet, replaced)")
    p.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    p.add_argument("--list", action="store_true", help="list the reports and what they answer")
    p.add_argument("--run", help="name of the run; the same name goes on with or rewrites its tables")
    p.add_argument("--n", type=int, help="people drawn per year")
    p.add_argument("--seed", help="seed text of the draw")
    p.add_argument("--years", type=int, nargs="+", help="report years")
    p.add_argument("--insurers", nargs="+", help="insurer codes, or 'all'")
    p.add_argument("--regime", help="regime code, or 'all'")
    a = p.parse_args(argv)
    if a.list:
        for n in report_names():
            doc = " ".join((getattr(reports, n).__doc__ or "").split())
            print(f"{n}: {doc}")
        return 0
    if a.report not in report_names() or not a.tables or not (a.out or a.show):
        p.print_usage(sys.stderr)
        return 2
    report = getattr(reports, a.report)
    changes = study_changes(a)
    if changes and "study" not in inspect.signature(report).parameters:
        print(f"{a.report} has no study parameters", file=sys.stderr)
        return 2
    own_session = SparkSession.getActiveSession() is None
    spark = build_session(master=a.master, app=f"actuaria-{a.report}")
    if a.run:
        spark.conf.set(RUN, a.run)
    try:
        df = report(spark, a.tables, study=Study(**{"n": reports.STUDY_N, "seed": reports.SEED} | changes)) if changes else report(spark, a.tables)
        if a.show:
            df.show(a.show, truncate=False)
        else:
            df.write.mode("overwrite").parquet(a.out)
    finally:
        spark.conf.unset(RUN)
        if own_session:
            remove_scratch(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
