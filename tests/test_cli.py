"""The command line, run in-process against the test session."""

from tripline import schemas
from tripline.__main__ import main
from tripline.sources import messages
from tripline.streaming import ingest


def test_job_writes_result(spark, sf001, scratch):
    main(["job", "trips_per_vendor", sf001, f"{scratch}/out"], spark=spark)
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_ingest_once_from_topic_files(spark, odd_dir, scratch):
    topic = spark.read.schema(schemas.TOPIC).parquet(f"{odd_dir}/trip_msg.parquet")
    topic.repartition(2).write.parquet(f"{scratch}/topic")
    main(["ingest", "--topic-dir", f"{scratch}/topic", "--out", f"{scratch}/stores",
          "--checkpoint", f"{scratch}/ckpt"], spark=spark)
    trips = ingest.read_sink(spark, f"{scratch}/stores/trip_data_full.parquet", ingest.TRIP_SINK)
    durations = ingest.read_sink(spark, f"{scratch}/stores/trip_duration_docs.parquet", ingest.DURATION_SINK)
    assert trips.count() == durations.count() == messages.decode_messages(topic).count()
    # The charts read what the ingest wrote.
    main(["job", "recent_duration_histogram", f"{scratch}/stores", f"{scratch}/chart"], spark=spark)
    assert spark.read.parquet(f"{scratch}/chart").count() > 0
