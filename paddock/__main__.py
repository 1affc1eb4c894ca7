"""Command-line entry point for running the pipeline as cluster jobs.

    python -m paddock full-refresh BRONZE ROOT [--source S] [--circuits-delivery D]
    python -m paddock ingest NAME INPUT OUTPUT [--source S] [--file-date D]
    python -m paddock load-deliveries NAME BRONZE TARGET
    python -m paddock gold {race-results,driver-standings,constructor-standings} ROOT

``spark-submit`` works the same way with ``paddock/__main__.py`` as the
application. The session comes from the submit settings; ``spark.checkpoint.dir``
must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from paddock.plans import incremental, pipeline
from paddock.plans.ingest import SPECS, ingest, ingest_circuits
from paddock.session import build_session

KEYED = {
    "results": incremental.results_table,
    "pit_stops": incremental.pit_stops_table,
    "qualifying": incremental.qualifying_table,
    "lap_times": incremental.lap_times_table,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="raw files to silver and gold tables")
    full.add_argument("bronze")
    full.add_argument("root")
    full.add_argument("--database", default="championship")
    full.add_argument("--source", default="")
    full.add_argument("--circuits-delivery", default=pipeline.GOLD_CIRCUITS_DELIVERY)
    one = sub.add_parser("ingest", help="one raw source to its silver table")
    one.add_argument("name", choices=sorted(SPECS))
    one.add_argument("input")
    one.add_argument("output")
    one.add_argument("--source", default="")
    one.add_argument("--file-date", default=None)
    load = sub.add_parser("load-deliveries", help="apply pending dated deliveries by key")
    load.add_argument("name", choices=sorted(KEYED))
    load.add_argument("bronze")
    load.add_argument("target")
    step = sub.add_parser("gold", help="one gold table from the tables already stored")
    step.add_argument("step", choices=["race-results", "driver-standings", "constructor-standings"])
    step.add_argument("root")
    step.add_argument("--database", default="championship")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"paddock-{args.command}")
    if args.command == "full-refresh":
        layers = pipeline.Layers(args.root.rstrip("/"), database=args.database)
        pipeline.full_refresh(spark, args.bronze.rstrip("/"), layers, args.source,
                              args.circuits_delivery).show(truncate=False)
    elif args.command == "gold":
        layers = pipeline.Layers(args.root.rstrip("/"), database=args.database)
        if args.step == "race-results":
            df = pipeline.write_race_results(spark, layers)
        else:
            df = pipeline.write_standings(spark, layers, args.step.split("-")[0])
        print(f"{args.step}: {df.count()} rows")
    elif args.command == "ingest":
        if args.name == "circuits":
            df = ingest_circuits(spark, args.input, args.output, args.source,
                                 args.file_date or pipeline.GOLD_CIRCUITS_DELIVERY)
        else:
            df = ingest(spark, SPECS[args.name], args.input, args.output, args.source, args.file_date)
        print(f"{args.name}: {df.count()} rows")
    else:
        table = KEYED[args.name](args.target.rstrip("/"))
        applied = incremental.apply_deliveries(spark, table, args.bronze.rstrip("/"))
        print(f"{args.name}: applied {len(applied)} deliveries")


if __name__ == "__main__":
    main()
