"""Command line: run one batch job over a folder of input tables.

    python -m adpulse --list
    python -m adpulse hot_items_top5_hourly /data/topics /data/out/hot_items

The result is written as parquet to the output folder (which must not exist);
``--show N`` prints N rows instead.
"""

from __future__ import annotations

import argparse
import sys

from adpulse.plans import attribution, audiences, clicks, messages, rules, sensors, shoppers, trending
from adpulse.session import build_session

MODULES = [messages, trending, shoppers, clicks, attribution, sensors, rules, audiences]


def batch_jobs() -> dict:
    """Public ``(spark, folder) -> DataFrame`` jobs of the plan modules."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if not hasattr(fn, "__code__"):
                continue
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            names = list(code.co_varnames[:2])
            if names == ["spark", "folder"] and required == 2 and fn.__annotations__.get("return") == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="parquet folder to write")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.folder or (not args.output and not args.show):
        parser.error("give a listed job, an input folder and an output folder (or --show N)")
    spark = build_session(f"adpulse-{args.job}")
    result = jobs[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
