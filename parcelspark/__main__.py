"""Run one job from the command line and write its result as Parquet.

    python -m parcelspark reports.yearly_trend /data/sales /out/yearly_trend
    spark-submit --py-files parcelspark.zip parcelspark/__main__.py \
        reports.yearly_trend /data/sales /out/yearly_trend
    python -m parcelspark requests.valuation_scoring /data/sales /out/estimates --model /models/price
    python -m parcelspark --list

A job is named ``<module>.<function>`` within ``parcelspark.plans``; it reads the
tables in the given folder.  The session is the one ``spark-submit`` provides
(or a local one), so cluster settings come from the submit command.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import parcelspark.plans as plans


def _jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"parcelspark.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and set(params[2:]) <= {"model_path"}:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelspark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job as <module>.<function>, e.g. reports.yearly_trend")
    parser.add_argument("folder", nargs="?", help="folder holding the sale tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--model", help="saved price model for valuation jobs; fitted anew if not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"model_path": args.model} if args.model else {}
    if options and "model_path" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} takes no saved model")
    spark = SparkSession.builder.appName(f"parcelspark {args.job}").getOrCreate()
    jobs[args.job](spark, args.folder, **options).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
