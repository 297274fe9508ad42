"""Trip messages: decoding JSON into typed trips, quarantining the rest, encoding.

On the wire every message is one JSON object with 12 fields whose values are
normally quoted strings.  Decoding reads them all as text with an explicit
schema and then converts each field with a strict grammar, so a quoted `"2"`
and a bare `2` both give 2, while `""`, `1.5` or `2147483648` in an integer
field reject the message instead of silently becoming NULL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import schemas
from tripline.functions.text import double_from_text, int_from_text
from tripline.functions.times import format_datetime, normalize_date_text, parse_datetime_text, whole_second

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(schemas.WIRE_MESSAGE.fields + [T.StructField(_CORRUPT, T.StringType())])
# Strict JSON: no single quotes, no NaN literals, no raw control characters.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def _convert(name: str, raw: Column) -> Column:
    if name in schemas.INT_FIELDS:
        return int_from_text(raw)
    if name in schemas.DOUBLE_FIELDS:
        return double_from_text(raw)
    if name in schemas.TIME_FIELDS:
        return parse_datetime_text(raw)
    return raw


def _convert_forgiving(name: str, raw: Column) -> Column:
    """As `_convert`, and times also as dates or epoch milliseconds."""
    return normalize_date_text(raw) if name in schemas.TIME_FIELDS else _convert(name, raw)


def parse_messages(topic: DataFrame, payload: str = "payload", forgiving: bool = False) -> DataFrame:
    """Every message with its typed fields and a reject_reason (NULL when accepted).

    Keeps the topic's own columns (partition, offset, ...) in front.  A message
    is accepted when the payload is a JSON object and every known field that is
    present and not null converts; unknown fields are ignored.  If `forgiving`, blank text in a number or
    time is a missing value, and times may have any spelling that `normalize_date_text` reads.
    """
    text = F.col(payload)
    msg = F.from_json(text, _PARSE_SCHEMA, _JSON_OPTIONS)
    parsed = topic.select(*topic.columns, msg.alias("_msg"))
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    # The parser stops after the first value, so text behind it must be ruled out.  If the first closing brace
    # ends the payload, there is none.  Otherwise, inside brackets the payload has to be one element, and as a
    # field it has to close its braces.
    options = {k: v for k, v in _JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    one_value = ((F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)) == 1)
                 & F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "m string", options).m.isNotNull())
    ends = F.locate("}", trimmed) == F.char_length(trimmed)
    is_object = (trimmed.startswith("{") & trimmed.endswith("}") & F.when(ends, F.lit(True)).otherwise(one_value)
                 & F.col("_msg").isNotNull() & F.col(f"_msg.{_CORRUPT}").isNull())
    checked = [F.coalesce(is_object, F.lit(False)).alias("_object")]
    for f in schemas.MESSAGE_FIELDS:
        raw = F.col(f"_msg.{f}")
        if forgiving and f not in schemas.TEXT_FIELDS:
            raw = F.when(raw.rlike(r"\S"), raw)
        checked.append((_convert_forgiving if forgiving else _convert)(f, raw).alias(f))
        checked.append(raw.isNotNull().alias(f"_has_{f}"))
    # Each field is converted exactly once per row: the conversions sit in one
    # struct under a one-element explode.  A filter is never pushed through a
    # generator, so filtering on reject_reason later cannot make Catalyst
    # inline (and repeat) the JSON parse or the conversions in the condition.
    conv = parsed.select(*topic.columns, F.explode(F.array(F.struct(*checked))).alias("_t"))
    reason = (F.when(text.isNull(), F.lit("null payload"))
              .when(~F.col("_t._object"), F.lit("not a JSON object")))
    for f in schemas.MESSAGE_FIELDS:
        if f not in schemas.TEXT_FIELDS:
            reason = reason.when(F.col(f"_t._has_{f}") & F.col(f"_t.{f}").isNull(), F.lit(f"bad {f}"))
    return conv.select(*topic.columns, *[F.col(f"_t.{f}").alias(f) for f in schemas.MESSAGE_FIELDS],
                       reason.alias("reject_reason"))


def decode_messages(topic: DataFrame, keep=("feed_partition", "feed_offset")) -> DataFrame:
    """Accepted messages as typed trip rows, with the `keep` columns in front."""
    parsed = parse_messages(topic)
    return parsed.where(F.col("reject_reason").isNull()).select(*keep, *schemas.MESSAGE_FIELDS)


def quarantine_messages(topic: DataFrame, keep=("feed_partition", "feed_offset", "payload")) -> DataFrame:
    """Messages that fail decoding, unchanged, with the first problem found."""
    parsed = parse_messages(topic)
    return parsed.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def encode_messages(trips: DataFrame) -> DataFrame:
    """Trips with a create_time as keyless JSON messages whose values are all text.

    The 12 keys come in the producer's order.  Integers print in plain
    decimal, doubles as the shortest text that reads back to the same value,
    times as `yyyy-MM-dd HH:mm:ss`, and NULL becomes the empty string.
    """
    def as_text(name):
        c = F.col(name)
        dtype = trips.schema[name].dataType
        t = format_datetime(c) if isinstance(dtype, T.TimestampType) else c.cast("string")
        return F.coalesce(t, F.lit("")).alias(name)

    return trips.select(F.to_json(F.struct(*[as_text(f) for f in schemas.MESSAGE_FIELDS])).alias("value"))


def stamp_create_time(raw: DataFrame, now=None) -> DataFrame:
    """Raw trips with an arrival time (whole seconds, one value per run) in front."""
    return raw.select(whole_second(now).alias("create_time"), *raw.columns)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "trip_msg") -> None:
    """Send each message without a key to a Kafka topic (needs the Kafka connector)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Offline publishing: the messages as text files, one message per line (new folder)."""
    messages.select("value").write.text(path)


def publish_in_order(messages: DataFrame, path: str) -> DataFrame:
    """Offline publishing as one topic partition (new folder): offsets follow the rows' order, from 0.

    `messages` must be sorted.  Each task numbers its own rows and adds the row counts of the tasks before
    it, so no task holds the whole topic.  The rows are stored under `path` and returned as the topic.
    """
    spark = messages.sparkSession
    task = F.shiftright("place", 33)
    messages.select("value", F.monotonically_increasing_id().alias("place")).write.parquet(f"{path}/sorted")
    placed = spark.read.schema("value string, place long").parquet(f"{path}/sorted")
    before, starts = 0, {}
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        starts[row.task], before = before, before + row["count"]
    counts = spark.createDataFrame(list(starts.items()), "task long, start long")
    offset = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    # One small row for each task that sorted.
    numbered = placed.join(F.broadcast(counts), task == F.col("task")).select(
        F.lit(0).alias("feed_partition"), offset.alias("feed_offset"), F.current_timestamp().alias("arrival_ts"), F.col("value").alias("payload"))
    numbered.write.parquet(f"{path}/topic")
    return spark.read.schema(schemas.TOPIC).parquet(f"{path}/topic")


def topic_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "trip_msg",
                     starting_offsets: str = "latest", **options) -> DataFrame:
    """A Kafka topic as a stream of (feed_partition, feed_offset, arrival_ts, payload).

    Extra `options` go to the Kafka source, e.g. `maxOffsetsPerTrigger` to
    bound a micro-batch or `minPartitions` to split a busy topic partition
    over more tasks than the topic has partitions.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    src = reader.options(**{k: str(v) for k, v in options.items()}).load()
    return src.select(F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("payload"))


def topic_from_files(spark: SparkSession, path: str, max_files_per_trigger=None) -> DataFrame:
    """A captured topic (Parquet files of partition, offset, arrival time, payload) as a stream."""
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _decode_sql() -> str:
    """Reference SQL (DuckDB) parsing every message of a table named trip_msg."""
    ws = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
    conv, bad = [], []
    for f in schemas.MESSAGE_FIELDS:
        raw = f"r_{f}"
        if f in schemas.INT_FIELDS:
            c = (f"CASE WHEN regexp_full_match({raw}, '\\s*[+-]?[0-9]+\\s*') "
                 f"THEN TRY_CAST({ws.format(raw)} AS INTEGER) END")
        elif f in schemas.DOUBLE_FIELDS:
            c = (f"CASE WHEN regexp_full_match({raw}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
                 f"THEN TRY_CAST({ws.format(raw)} AS DOUBLE) END")
        elif f in schemas.TIME_FIELDS:
            c = (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                 f"THEN try_strptime({raw}, '%Y-%m-%d %H:%M:%S') END")
        else:
            c = raw
        conv.append(f"{c} AS {f}")
        if f not in schemas.TEXT_FIELDS:
            bad.append(f"WHEN {raw} IS NOT NULL AND {c} IS NULL THEN 'bad {f}'")
    extract = ", ".join(f"CASE WHEN is_object THEN json_extract_string(payload, '$.{f}') END AS r_{f}"
                        for f in schemas.MESSAGE_FIELDS)
    return f"""
WITH m AS (SELECT feed_partition, feed_offset, payload,
                  coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT',
                           false) AS is_object
           FROM trip_msg),
r AS (SELECT *, {extract} FROM m)
SELECT feed_partition, feed_offset, payload, {", ".join(conv)},
       CASE WHEN payload IS NULL THEN 'null payload' WHEN NOT is_object THEN 'not a JSON object'
            {" ".join(bad)} END AS reject_reason
FROM r
"""


# Reference SQL over a table named trip_msg: every message parsed, the accepted
# ones, the quarantined ones, and charts built on the accepted ones.
PARSED_MESSAGES_SQL = _decode_sql()
DECODE_MESSAGES_SQL = (f"SELECT feed_partition, feed_offset, {', '.join(schemas.MESSAGE_FIELDS)} "
                       f"FROM ({PARSED_MESSAGES_SQL}) WHERE reject_reason IS NULL")
QUARANTINE_BAD_MESSAGES_SQL = (f"SELECT feed_partition, feed_offset, payload, reject_reason "
                               f"FROM ({PARSED_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL")
DURATION_VIEW_SQL = f"""
SELECT feed_partition, feed_offset, create_time, id,
       CAST(CAST(floor(trip_duration / 3600) AS BIGINT) AS VARCHAR) || ':'
       || CAST(CAST(floor((trip_duration - 3600 * floor(trip_duration / 3600)) / 60) AS BIGINT) AS VARCHAR) || ':'
       || CAST(CAST(trip_duration - 60 * floor(trip_duration / 60) AS BIGINT) AS VARCHAR) AS duration_formatted
FROM ({DECODE_MESSAGES_SQL})
"""
FEED_DURATION_HISTOGRAM_SQL = f"""
SELECT CAST(floor(trip_duration / 60) * 60 AS BIGINT) AS bucket, count(*) AS trip_count
FROM ({DECODE_MESSAGES_SQL}) WHERE trip_duration IS NOT NULL GROUP BY 1
"""
FEED_HOURLY_AVG_DURATION_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, CAST(avg(trip_duration) AS DOUBLE) AS avg_duration,
       count(*) AS trip_count
FROM ({DECODE_MESSAGES_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""
STREAM_DURATION_INGEST_SQL = f"SELECT create_time, id, duration_formatted FROM ({DURATION_VIEW_SQL})"
STREAM_FANOUT_SINKS_SQL = (f"SELECT 'trip_data_full' AS sink, count(*) AS row_count FROM ({DECODE_MESSAGES_SQL}) "
                           f"UNION ALL SELECT 'trip_duration', count(*) FROM ({DECODE_MESSAGES_SQL})")
