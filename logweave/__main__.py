"""Run one job from the command line and write its result.

    python -m logweave logweave.plans.access_reports:traffic_by_domain /data/tables \\
        --out /data/reports/traffic --format parquet

The job is any function of ``(spark, base_dir)`` returning a DataFrame, named as
``module:function``. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="logweave", description="Run a logweave job.")
    p.add_argument("job", help="module:function, for example logweave.plans.behaviors:hot_items_top3")
    p.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    p.add_argument("--out", help="write the result here instead of printing it")
    p.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    p.add_argument("--master", default=None, help="Spark master, for example local[8]")
    p.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = p.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    if not func_name:
        p.error("job must be given as module:function")
    job = getattr(importlib.import_module(module_name), func_name)

    from logweave.session import build_session
    spark = build_session(args.master, app_name=f"logweave {func_name}")
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
