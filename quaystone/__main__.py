"""Run one job from the command line and write its result as Parquet.

    python -m quaystone plans.retail_reports:monthly_quantity_change \\
        /data/tables /data/out/monthly_change [--master local[8]] [--conf k=v ...]

The job is named as ``module:function`` under the package; it is called with
the session and the folder of source tables, and its DataFrame is written to
the output folder (which must not exist yet).  Under ``spark-submit`` the
cluster's own settings apply and ``--master`` is left out.
"""

from __future__ import annotations

import argparse
import importlib

from quaystone.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quaystone")
    parser.add_argument("job", help="module:function under the quaystone package")
    parser.add_argument("tables_dir", help="folder holding the source tables")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra key=value settings")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"quaystone.{module_name}"), function_name)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"quaystone {args.job}", args.master, conf)
    job(spark, args.tables_dir).write.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
