"""Command line: run one job, or the full refresh from delivered CSV files.

    python -m querela list
    python -m querela run JOB --source DIR [--output PATH] [--show N]
    python -m querela refresh --csv DIR --warehouse DIR [--namespace NAME] [--sep ;] [--encoding UTF-8]

Without ``--master`` the session takes its master from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from querela.jobs import quality, reports, silver, star, steps


def available_jobs() -> dict:
    jobs = {}
    for module in (star, reports, quality, silver, steps):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "source_dir"]:
                    jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="querela", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over the tables in a source folder")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding complaint_rows.parquet and the other tables")
    run.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    run.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh", help="delivered CSV -> silver -> star -> wide table -> mart views")
    refresh.add_argument("--csv", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--namespace", default="mart")
    refresh.add_argument("--sep", default=";")
    refresh.add_argument("--encoding", default="UTF-8")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or inspect.getdoc(getattr(reports.reports, name, None)) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0

    from querela.session import build_session
    spark = build_session(app_name=f"querela-{args.command}", master=args.master)
    if args.command == "run":
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'python -m querela list'", file=sys.stderr)
            return 2
        result = jobs[args.job](spark, args.source)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    from querela.plans.warehouse import refresh_warehouse
    refresh_warehouse(spark, args.csv, args.warehouse, args.namespace, sep=args.sep,
                      encoding=args.encoding).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
