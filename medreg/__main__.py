"""Run one job from the command line, for example with spark-submit:

    spark-submit --py-files medreg.zip -m medreg refresh_all /data/registry
    python -m medreg lab_generic_ratio /data/registry --show 30
    python -m medreg overview_kpis /data/registry --out /data/reports/overview
    python -m medreg search_products /data/registry --param q=doliprane --param limit=50

The job's result is shown (``--show N`` rows) or written as JSON lines to
``--out``. What jobs write stays in ``--warehouse``, by default the folder
``<store>-warehouse`` beside the store, and later runs read it. The session comes from the environment (``spark-submit`` settings),
with the web UI off; the recommended runtime settings are applied on top.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from medreg import jobs
from medreg.session import configure
from medreg.sources.store import WAREHOUSE_CONF


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name not in ("open_store", "writable_store"))


# parameters that are counts; everything else (codes, search text) stays text
INT_PARAMS = {"limit", "offset", "top", "top_labos"}


def _parse_param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, int(value) if name in INT_PARAMS else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="medreg", description="Run one registry job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("store", help="store folder holding the tables and landed feed lines")
    parser.add_argument("--out", help="write the result as JSON lines to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, for example q=paracetamol or limit=50 (repeatable)")
    parser.add_argument("--warehouse", help="folder that keeps what jobs write, for later jobs on the same store (default: <store>-warehouse)")
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)
    spark = configure(SparkSession.builder.appName(f"medreg-{args.job}")
                      .config("spark.ui.enabled", "false").getOrCreate().newSession())
    if args.warehouse or not spark.conf.get(WAREHOUSE_CONF, None):
        spark.conf.set(WAREHOUSE_CONF, args.warehouse or f"{args.store.rstrip('/')}-warehouse")
    result = getattr(jobs, args.job)(spark, args.store, **params)
    if args.out:
        result.write.mode("errorifexists").json(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
