"""Command line: run a batch job, prepare a trip file, or start a stream.

    python -m tripline list
    python -m tripline job NAME DATA_DIR OUT_DIR
    python -m tripline prepare RAW_CSV OUT_DIR
    python -m tripline replay RAW_CSV OUT_DIR
    python -m tripline compact STORE_DIR [--store trip_data_full]
    python -m tripline ingest (--topic-dir DIR | --kafka SERVERS) --out DIR --checkpoint DIR
                              [--sinks trip_data_full,trip_duration,quarantine] [--every '5 seconds'] [--batch N]
    python -m tripline live-panels --store-dir DIR --out DIR --checkpoint DIR [--every '2 seconds']

Streams run until stopped unless `--every` is omitted, in which case they
process what is available and stop.  `--batch` bounds a micro-batch to N files or Kafka
messages, so that a backlog is worked off in steps.  Batch results are written as Parquet.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from tripline import schemas
from tripline.plans import dashboard, feed_jobs, model_jobs, raw_jobs, store_jobs, stream_jobs
from tripline.sources import messages
from tripline.sources.tables import table_path
from tripline.session import use_utc
from tripline.streaming import compaction, ingest, live


def batch_jobs() -> dict:
    """Every job of the form job(spark, data_dir), by name."""
    jobs = {}
    for module in (store_jobs, feed_jobs, raw_jobs, model_jobs, stream_jobs, dashboard):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def _trigger(every):
    return {"processingTime": every} if every else {"availableNow": True}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripline")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("out_dir")
    prep = sub.add_parser("prepare")
    prep.add_argument("raw_csv")
    prep.add_argument("out_dir")
    replay = sub.add_parser("replay")
    replay.add_argument("raw_csv")
    replay.add_argument("out_dir")
    compact = sub.add_parser("compact")
    compact.add_argument("store_dir")
    compact.add_argument("--store", default=ingest.TRIP_SINK, choices=[ingest.TRIP_SINK, ingest.DURATION_SINK])
    ing = sub.add_parser("ingest")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--topic-dir")
    src.add_argument("--kafka")
    ing.add_argument("--topic", default="trip_msg")
    ing.add_argument("--out", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--sinks", default=",".join([ingest.TRIP_SINK, ingest.DURATION_SINK, ingest.QUARANTINE_SINK]))
    ing.add_argument("--every")
    ing.add_argument("--batch", type=int)
    ing.add_argument("--starting-offsets", default="latest")
    ing.add_argument("--panels", help="folder for live panel counts of the ingested trips")
    pan = sub.add_parser("live-panels")
    pan.add_argument("--store-dir", required=True)
    pan.add_argument("--out", required=True)
    pan.add_argument("--checkpoint", required=True)
    pan.add_argument("--every")
    return p


def main(argv=None, spark: SparkSession = None):
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return None
    spark = spark or SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "job":
        batch_jobs()[args.name](spark, args.data_dir).write.parquet(args.out_dir)
        return None
    if args.command == "prepare":
        raw_jobs.prepare_trip_file(spark, args.raw_csv, args.out_dir)
        return None
    if args.command == "replay":
        raw_jobs.replay_trip_file(spark, args.raw_csv, args.out_dir)
        return None
    if args.command == "compact":
        compaction.compact_store(spark, args.store_dir, ingest.sink_schema(args.store))
        return None
    if args.command == "ingest":
        most = {"maxOffsetsPerTrigger": args.batch} if args.batch else {}
        topic = (messages.topic_from_kafka(spark, args.kafka, args.topic, args.starting_offsets, **most) if args.kafka
                 else messages.topic_from_files(spark, args.topic_dir, args.batch))
        sinks = {name: table_path(args.out, ingest.SINK_TABLES[name]) for name in args.sinks.split(",")}
        query = ingest.start_ingest(topic, sinks, args.checkpoint, trigger=_trigger(args.every), panels_dir=args.panels)
    else:
        stream = spark.readStream.schema(schemas.TRIP_STORE).parquet(args.store_dir)
        query = live.start_live_panels(stream, args.out, args.checkpoint, trigger=_trigger(args.every))
    query.awaitTermination()
    return query


if __name__ == "__main__":
    main()
