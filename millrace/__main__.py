"""Run one job from the command line.

    python -m millrace factory.quality_reports_job /data/shop
    python -m millrace access_log.endpoint_share_job /data/shop --save /out/share --format parquet
    python -m millrace factory.defect_rate_job /data/shop --output-dir /reports/defects

The job is ``<module>.<function>`` under ``millrace.plans`` (or ``streaming.jobs.<function>``);
its result is shown, or written with ``--save``.  The Spark session comes from
``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, func_name = name.rpartition(".")
    package = "millrace" if module_name.startswith("streaming") else "millrace.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, func_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millrace", description="Run a millrace job over a data folder.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. factory.defect_rate_job")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--output-dir", help="where the job writes its own outputs (reports, quarantines)")
    parser.add_argument("--save", help="also write the returned rows to this path")
    parser.add_argument("--format", default="parquet", help="format for --save (parquet, csv, json)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"millrace {args.job}").getOrCreate()
    job = resolve(args.job)
    kwargs = {}
    if args.output_dir and "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = args.output_dir
    result = job(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.mode("errorifexists").format(args.format).save(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
