"""Run one job by name and store its result.

    python -m feedloom JOB TABLES_DIR OUTPUT_DIR [--master local[8]]

JOB is the name of a job function (``listing_facts``, ``load_pending_feeds``,
...); TABLES_DIR holds one ``<table>.parquet`` per input table; the result is
written to OUTPUT_DIR as Parquet.  Set ``spark.checkpoint.dir`` (for example
with ``--conf`` through spark-submit) to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from feedloom.session import build_session

JOB_MODULES = (
    "feedloom.plans.listings", "feedloom.plans.prices", "feedloom.plans.ledger",
    "feedloom.plans.files", "feedloom.plans.loads", "feedloom.plans.configs",
    "feedloom.plans.calendar", "feedloom.plans.matching", "feedloom.streaming.jobs",
    "feedloom.streaming.record_lows", "feedloom.plans.products", "feedloom.plans.pair_matching", "feedloom.plans.table_rules",
)


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, tables_dir)."""
    for module_name in JOB_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedloom", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--store-dir", default=None, help="folder in which the job keeps its tables and progress from run to run")
    args = parser.parse_args(argv)
    spark = build_session(f"feedloom-{args.job}", master=args.master)
    job = find_job(args.job)
    if args.store_dir and "store_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} keeps nothing from run to run")
    result = job(spark, args.tables_dir, **({"store_dir": args.store_dir} if args.store_dir else {}))
    result.write.mode("overwrite").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
