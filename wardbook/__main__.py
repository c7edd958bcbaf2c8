"""Run one register query or job from the command line.

    python -m wardbook QUERY DATA_DIR [--out FOLDER] [--master URL] [--show N]

QUERY is any function of ``wardbook.plans.jobs`` taking (spark, data_dir),
for example households_with_head, household_roster, insert_residents or
register_integrity_audit. Without --out the first rows are shown; with
--out the whole result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from wardbook.plans import jobs
from wardbook.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith(("_", "run_")) or name == "register":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wardbook", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"wardbook-{args.query}")
    result = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
        print(f"At most {args.show} rows are shown; --out writes all of them.")


if __name__ == "__main__":
    main()
