"""Run one job from the command line.

    python -m tablegraph JOB FOLDER [--out PATH] [--show N]

JOB is the name of a job function in ``tablegraph.plans`` (for example
``category_spend_summary`` or ``bootstrap_graph_build``); FOLDER holds the
source tables as ``<table>.parquet``. With ``--out`` the result is written
as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tablegraph.plans import analytics, csv_jobs, exports, feeds, graph_algos, graph_jobs, loads
from tablegraph.session import cluster_session

MODULES = (graph_jobs, analytics, feeds, csv_jobs, exports, loads, graph_algos)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tablegraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    args = parser.parse_args(argv)
    spark = cluster_session(f"tablegraph-{args.job}", args.checkpoint_dir)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
