"""Command line: build or refresh a store, or run one job and write its result.

Run with ``spark-submit`` (or ``python -m mercator`` for a local session)::

    python -m mercator build   --source /data/trade --store /shared/trade-store
    python -m mercator refresh --source /data/trade --store /shared/trade-store
    python -m mercator unused  --store /shared/trade-store    (folders of replaced tables, to be removed)
    python -m mercator run     --source /data/trade --job province_scorecard --out /shared/reports/scorecard
    python -m mercator run     --source /data/trade --job top_headings --filter hs_chapter=87 --filter trade_type=Export
    python -m mercator jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mercator.operators.filters import TradeFilter
from mercator.plans import analyses, build, jobs, refresh
from mercator.session import get_session
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources


def _jobs() -> dict:
    """Jobs by name: the functions that take (spark, source_dir)."""
    return {
        name: fn
        for module in (jobs, analyses)
        for name, fn in sorted(inspect.getmembers(module, inspect.isfunction))
        if not name.startswith("_") and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="mercator", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "refresh", "unused"):
        p = sub.add_parser(name)
        if name != "unused":
            p.add_argument("--source", required=True, help="folder with the landed data and dictionaries")
        p.add_argument("--store", required=True, help="shared folder for the fact and summary tables")
    run = sub.add_parser("run")
    run.add_argument("--source", required=True)
    run.add_argument("--job", required=True, choices=sorted(_jobs()))
    run.add_argument("--out", help="write the result here as Parquet (default: print up to 50 rows)")
    run.add_argument("--filter", action="append", default=[], metavar="KEY=VALUE", help="keep matching records only; may be repeated")
    sub.add_parser("jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, job in sorted(_jobs().items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    options = {}
    if args.command == "run" and args.filter:
        if "f" not in inspect.signature(_jobs()[args.job]).parameters:
            parser.error(f"{args.job} takes no filter")
        try:
            options["f"] = TradeFilter.from_texts(args.filter)
        except ValueError as problem:
            parser.error(str(problem))

    spark = get_session()
    if args.command == "build":
        build.build_store(TradeSources.load(spark, args.source), TradeStore(spark, args.store))
    elif args.command == "refresh":
        refresh.refresh(TradeSources.load(spark, args.source), TradeStore(spark, args.store))
    elif args.command == "unused":
        print("\n".join(TradeStore(spark, args.store).unused_folders()))
    else:
        result = _jobs()[args.job](spark, args.source, **options)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
