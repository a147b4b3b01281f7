"""Command line: run one analysis and write or show its result.

    python -m blotter distance.weapon_distance_by_division /data/crime --out /data/results/weapons
    python -m blotter closure.closure_rate_top3 /data/crime --show 48

The job is named as ``<module>.<function>`` within ``blotter.plans``; every such function
takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from blotter.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in blotter.plans, e.g. age.age_band_counts")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per source table")
    parser.add_argument("--out", help="write the result here as Parquet; the folder must not exist yet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"blotter.plans.{module_name}"), function_name)
    spark = build_session(args.master, app_name=f"blotter {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
