"""Run one job from the command line.

    python -m patronage <job> <source_dir> [--master local[8]] [--rows 20]

``<job>`` is any function of ``patronage.plans.jobs``, ``patronage.plans.lineage``
or ``patronage.streaming.jobs`` that takes ``(spark, source_dir)``; the first
rows of its result are printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from patronage.plans import jobs, lineage
from patronage.session import build_session
from patronage.streaming import jobs as streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, lineage, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "source_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m patronage", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(master=args.master)
    known[args.job](spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
