"""Run one job from the command line.

    python -m reelstats refresh_all /data/catalogue
    python -m reelstats director_stats /data/catalogue --show 20
    python -m reelstats --list

The session is built from the environment (spark-submit settings); with
``--local N`` a local session with N cores is used instead. Jobs that write
put their outputs below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstats.config import build_session
from reelstats.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelstats", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--local", type=int, default=0, help="use a local session with N cores")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.root or args.job not in job_names():
        parser.error("give a job name from --list and the folder of tables")
    master = f"local[{args.local}]" if args.local else None
    spark = build_session(master=master, shuffle_partitions=max(args.local, 8),
                          cluster=args.cluster)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
