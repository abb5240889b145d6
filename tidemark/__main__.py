"""Run one job from the command line and write its result.

    zip -r tidemark.zip tidemark        # ships the package to the executors
    spark-submit --py-files tidemark.zip tidemark/__main__.py retention_7d \\
        --data-dir s3://bucket/tables --out s3://bucket/reports/retention_7d --format parquet
    python -m tidemark export_audit_csv --data-dir /data --param as_of=2024-03-15 --show 20

Jobs are the public functions of ``tidemark.plans.*`` that take
``(spark, data_dir, ...)``; ``--param name=value`` passes keyword parameters
(dates as ISO text, numbers as digits).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import analytics, archive, audit, objects, relay

MODULES = (analytics, audit, archive, relay, objects)


def jobs() -> dict:
    """Job name -> function: plan functions of ``(spark, data_dir)`` whose other parameters have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_optional and not name.startswith("stream_"):
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    table = jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    result = table[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
