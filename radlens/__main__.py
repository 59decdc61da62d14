"""Run one job from the command line (also through ``spark-submit``).

    python -m radlens patient_timeline --source /data/imaging --output /out/timeline -p min_quality=80
    python -m radlens --list
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    from radlens.plans.catalogue import JOBS

    parser = argparse.ArgumentParser(prog="radlens", description="Run an imaging analytics job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--source", help="folder holding one Parquet table per feed")
    parser.add_argument("--output", help="write the result here as Parquet (default: show it)")
    parser.add_argument("-p", "--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. min_quality=80 or as_of=2025-12-24T00:00:00")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source:
        parser.error("give a known job and --source")
    params = dict(p.split("=", 1) for p in args.param)

    from radlens.session import build_session

    spark = build_session(f"radlens-{args.job}")
    result = JOBS[args.job](spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
