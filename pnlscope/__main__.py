"""Run one named query over a tables folder.

    python -m pnlscope whatif_totals /data/pnl --out /data/out/whatif_totals
    spark-submit --py-files pnlscope.zip -m pnlscope base_totals /data/pnl --show 20

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that folder, which must not exist yet.  ``--explain`` prints the physical plan.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pnlscope.plans import catalog
from pnlscope.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="pnlscope", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("folder", help="folder holding pnl_facts, pnl_messages, pnl_lines "
                                       "and drilldown_requests (one Parquet table each)")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running")
    args = parser.parse_args(argv)
    spark = build_session(f"pnlscope-{args.query}", master=args.master)
    result = queries[args.query](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
