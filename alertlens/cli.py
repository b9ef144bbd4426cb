"""Command line: run one named job over a folder of landed tables.

    python -m alertlens.cli list
    python -m alertlens.cli run incident_map_cells --tables /data/landed --out /data/out/cells
    python -m alertlens.cli run geo_heatmap --tables /data/landed --show 20

or index the alert topic continuously with a saved model:

    python -m alertlens.cli index --tables /data/landed --model /shared/models/incident \\
        --servers broker:9092 --out /shared/index

With ``--pages FOLDER`` it also publishes the messages of search pages that
land there. ``--master`` and ``--checkpoint-dir`` set the session's master and shared
folder; on a cluster pass them through spark-submit instead.
"""

from __future__ import annotations

import argparse
import inspect

from alertlens.plans import dashboard, geo, index, model, pages, selection, text, training, wire

MODULES = [wire, text, geo, training, model, selection, index, dashboard, pages]


def jobs() -> dict:
    """Every public job of the plans modules: functions taking (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _index(spark, args) -> None:
    from alertlens.operators.model import load
    from alertlens.sources.bus import stream_kafka, stream_landed
    from alertlens.sources.pages import stream_pages
    from alertlens.streaming.jobs import start_collecting_and_indexing, start_indexing
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    places, model, checkpoints = geo.gazetteer(spark, args.tables), load(args.model), f"{args.out}/checkpoints"
    if args.pages:
        queries = start_collecting_and_indexing(stream_pages(spark, args.pages), places, model, args.out, checkpoints,
                                                args.servers, args.nodes, trigger)
    else:
        records = stream_kafka(spark, args.servers) if args.servers else stream_landed(spark, args.records)
        queries = start_indexing(records, places, model, args.out, checkpoints, args.nodes, trigger)
    for query in queries:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="alertlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the landed tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    service = sub.add_parser("index", help="turn the alert topic into index documents until stopped")
    service.add_argument("--tables", required=True, help="folder holding the gazetteer")
    service.add_argument("--model", required=True, help="folder of the saved classifier")
    service.add_argument("--servers", help="Kafka servers that hold the topic")
    service.add_argument("--records", help="folder in which bus records land, instead of Kafka")
    service.add_argument("--pages", help="folder in which search pages land (JSON lines); their messages are published to the topic first")
    service.add_argument("--out", required=True, help="shared folder for bulk files, records set aside and the progress made")
    service.add_argument("--nodes", help="send documents to this index instead of bulk files")
    service.add_argument("--every", default="180 seconds", help="time between batches")
    service.add_argument("--once", action="store_true", help="stop when all that has landed is indexed")
    for command in (run, service):
        command.add_argument("--master")
        command.add_argument("--checkpoint-dir")
    sub.add_parser("mapping", help="print the index's field types, to apply when it is created")
    args = parser.parse_args(argv)

    if args.command == "mapping":
        from alertlens.sinks.bulk import index_mapping
        print(index_mapping())
        return
    if args.command == "index" and (bool(args.records) == bool(args.servers or args.pages)):
        parser.error("index needs --servers, --records or --pages, and --records alone")
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return

    from alertlens.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "index":
        _index(spark, args)
        return
    df = jobs()[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
