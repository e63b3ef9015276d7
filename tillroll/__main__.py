"""Run one job from the command line.

    spark-submit -m tillroll JOB FOLDER [--out PATH] [--show N]
    python -m tillroll JOB FOLDER [--out PATH] [--show N]

FOLDER holds the retail tables as Parquet. With ``--out`` the result is
written there as Parquet (replacing it); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll import jobs
from tillroll.session import get_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a retail analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder with retail_orders, retail_customers, retail_products Parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = get_session(f"tillroll-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job == "strict_enrichment" and "problem" in result.columns:
        raise SystemExit("order lines reference unknown customers or products")


if __name__ == "__main__":
    main()
