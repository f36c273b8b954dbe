"""Command line: run one job over a fleet root and write its result.

    python -m fleetops backups.backup_coverage <root> <output> [--now 2026-12-01T00:00]
    python -m fleetops --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from fleetops.plans.common import RUN_TIME_CONF
from fleetops.session import build_session

MODULES = ["backups", "capacity", "fleet", "history", "indexes", "schedules", "security"]


def jobs() -> dict[str, object]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"fleetops.plans.{name}")
        for attr, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not attr.startswith("_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            # Jobs that need an inventory frame besides the fleet root are
            # called from code, not from the command line.
            if ([p.name for p in params[:2]] == ["spark", "root"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[f"{name}.{attr}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetops", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--now", help="run time (ISO format); default: derived from the data")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(master=args.master)
    if args.now:
        spark.conf.set(RUN_TIME_CONF, dt.datetime.fromisoformat(args.now).isoformat())
    result = available[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
