"""Operators over message-topic records in the Kafka envelope.

A record's ``value`` is the UTF-8 JSON of one flat reading.  Parsing runs in
the JVM: ``from_json`` against the 48 table columns after reading ``-`` in
key names as ``_``; each record yields one row, good or quarantined.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import complete_places, one_json_value
from obslake.schema import DEFAULT_TOPIC, PLACE, READING_TIME, TABLE_COLUMNS, TABLE_SCHEMA

# A '-' inside an object key made of word characters and dashes: followed by the
# rest of such a key, its closing quote and a colon.  Only such keys can name a
# table column once '-' reads as '_', and the lookahead fails at once on the
# dashes of dates and negative numbers.
KEY_DASH = r'-(?=[\w-]*"\s*:)'
CORRUPT = "_corrupt_record"
# Text columns are parsed as variants, which keep the JSON type: from_json would
# take a number or an object for text.
_TEXT = [f.name for f in TABLE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
PARSE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name in _TEXT else f.dataType) for f in TABLE_SCHEMA.fields]
    + [T.StructField(CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
# Words that from_json reads as numbers even where they are text.
_QUOTED_NUMBER = r':\s*"[+-]?(?:NaN|INF|Infinity)"'


def topic_records(topic_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic, each (partition, offset) once.

    A landed segment may appear twice, always with identical rows, so keeping
    any one copy per key is exact.  Deduplicating on the two key columns
    (rather than on whole rows) keeps the wide value out of the grouping key.
    """
    return topic_df.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def _typed_rows(records: DataFrame, text: Column) -> DataFrame:
    """Add ``row``, the 48 fields of each JSON object in ``text`` (NULL where a
    value has the wrong JSON type), and ``_wrong``: whether any value had."""
    # Parsed through a one-element explode: a filter on the parsed fields then
    # cannot be pushed below the parse, which would copy from_json into it.
    d = records.select("*", text.rlike(_QUOTED_NUMBER).alias("_quoted"), text.alias("_text"),
                       F.explode(F.array(F.from_json(text, PARSE_SCHEMA, _PARSE_OPTIONS))).alias("_raw"))
    fields, wrong = [], [F.col(f"_raw.{CORRUPT}").isNotNull()]
    for f in TABLE_SCHEMA.fields:
        value = F.col(f"_raw.{f.name}")
        if f.name in _TEXT:
            kind = F.schema_of_variant(value)
            wrong.append(~kind.isin("STRING", "VOID"))
            value = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        elif isinstance(f.dataType, T.DoubleType):
            as_text = F.col("_quoted") & F.col("_text").rlike(f'"{f.name}"\\s*:\\s*"')
            wrong.append(as_text)
            value = F.when(~as_text, value)
        fields.append(value.alias(f.name))
    bad = F.coalesce(reduce(or_, [F.coalesce(w, F.lit(False)) for w in wrong]), F.lit(False))
    return d.select(*records.columns, F.struct(*fields).alias("row"), bad.alias("_wrong"))


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``row`` (the parsed 48 fields), ``good`` and, for the rest, ``reason``.

    Reasons in order: null_value, empty_value, invalid_utf8, not_json (NaN is
    allowed), not_object, error_record, missing_required.
    """
    text = F.col("value").cast("string")
    norm = F.regexp_replace(text, KEY_DASH, "_")
    d = _typed_rows(records.select("*", F.is_valid_utf8(text).alias("_utf8"), norm.alias("_norm")), F.col("_norm"))
    good = (F.col("value").isNotNull() & F.col("_utf8")
            & F.col("row.location_name").isNotNull() & F.col(f"row.{READING_TIME}").isNotNull()
            & _nothing_after("_norm"))
    d = d.withColumn("good", F.coalesce(good, F.lit(False)))
    keys = F.from_json(F.col("_norm"), T.MapType(T.StringType(), T.StringType()))
    reason = (F.when(F.col("good"), None)
              .when(F.col("value").isNull(), "null_value")
              .when(F.length("value") == 0, "empty_value")
              .when(~F.col("_utf8"), "invalid_utf8")
              .when(~one_json_value("_norm"), "not_json")
              .when(keys.isNull(), "not_object")
              .when(F.map_contains_key(keys, "error_code"), "error_record")
              .otherwise("missing_required"))
    return d.withColumn("reason", reason).drop("_utf8", "_norm", "_wrong")


def _nothing_after(text: str) -> Column:
    """Whether a parsed object is all of ``text``.  Only text with more after its
    first closing brace is parsed a second time."""
    return F.when(F.col(text).rlike(r"\}\s*\S"), one_json_value(text)).otherwise(True)


def good_rows(parsed: DataFrame, extra: list[str] = ("partition", "offset"),
              columns: list[str] = TABLE_COLUMNS, broker_time: bool = False) -> DataFrame:
    """The table columns of good records (all 48 unless ``columns`` says
    otherwise), plus envelope columns; ``broker_time`` adds the record's
    envelope time as ``event_time``."""
    cols = [F.col(f"row.{c}").alias(c) for c in columns] + [F.col(c) for c in extra]
    if broker_time:
        cols.append(F.col("timestamp").alias("event_time"))
    return parsed.where("good").select(*cols)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rejected records with their reason and the raw value bytes."""
    return parsed.where(~F.col("good")).select("partition", "offset", "reason", F.col("value").alias("raw"))


def ingest_rows(topic_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The rows the ingest writes for a batch of envelope records."""
    return good_rows(parse_records(topic_records(topic_df, topic)))


def permissive_rows(topic_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per record, nothing quarantined, exact key names.

    Invalid UTF-8 bytes become U+FFFD; anything that is not a JSON object
    or has text after it gives all-NULL fields.  ``malformed`` marks those and
    records with a value of the wrong type.
    """
    r = topic_records(topic_df, topic)
    text = F.make_valid_utf8(F.col("value").cast("string"))
    d = _typed_rows(r.select("partition", "offset", text.alias("json")), F.col("json"))
    whole = F.col("json").rlike(r"^\s*\{") & _nothing_after("json")
    d = d.withColumn("_whole", F.coalesce(whole, F.lit(False)))
    return d.select(*[F.when(F.col("_whole"), F.col(f"row.{c}")).alias(c) for c in TABLE_COLUMNS],
                    "partition", "offset", (~F.col("_whole") | F.col("_wrong")).alias("malformed"))


def delivery_report(topic_df: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets delivered, their range, gaps and times."""
    g = topic_df.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return g.select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                    "first_time", "last_time")


def schema_drift_keys(topic_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Top-level JSON keys present in records, counted per record, and how each
    relates to the table columns: exact, normalised (``-`` as ``_``) or unknown."""
    text = F.col("value").cast("string")
    r = topic_records(topic_df, topic).where(F.is_valid_utf8(text)).select(text.alias("_text")).where(_nothing_after("_text"))
    m = F.from_json("_text", T.MapType(T.StringType(), T.StringType()))
    keys = r.select(F.explode(F.map_keys(m)).alias("json_key"))
    counts = keys.groupBy("json_key").agg(F.count(F.lit(1)).alias("records"))
    names = F.array(*[F.lit(c) for c in TABLE_COLUMNS])
    match = (F.when(F.array_contains(names, F.col("json_key")), "exact")
             .when(F.array_contains(names, F.replace(F.col("json_key"), F.lit("-"), F.lit("_"))), "normalised")
             .otherwise("unknown"))
    return counts.withColumn("match", match)


def late_messages_report(topic_df: DataFrame, topic: str = DEFAULT_TOPIC, stale_s: int = 3600,
                         chunk: int = 1 << 16) -> DataFrame:
    """Good records that carry stale readings or arrive out of time order.

    The running maximum of record time over lower offsets of a partition is
    computed per chunk of offsets and carried across chunks through a small
    table, so one topic partition never lands in one task.
    """
    p = parse_records(topic_records(topic_df, topic)).where("good")
    d = p.select("partition", "offset", F.col("row.location_name").alias("location_name"),
                 F.col(f"row.{READING_TIME}").alias("e"), "timestamp",
                 F.floor(F.col("offset") / chunk).alias("ck"))
    w = (Window.partitionBy("partition", "ck").orderBy("offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("before", F.max("timestamp").over(w))
    tails = d.groupBy("partition", "ck").agg(F.max("timestamp").alias("tmax"))
    wc = Window.partitionBy("partition").orderBy("ck").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select("partition", "ck", F.max("tmax").over(wc).alias("carry"))
    d = d.join(tails, on=["partition", "ck"], how="left")
    prior = F.greatest("before", "carry")
    lag = F.unix_seconds("timestamp") - F.col("e")
    out = d.select("partition", "offset", "location_name", lag.alias("lag_s"),
                   (lag > stale_s).alias("stale"),
                   F.coalesce(F.col("timestamp") < prior, F.lit(False)).alias("out_of_order"))
    return out.where(F.col("stale") | F.col("out_of_order"))


def new_places(incoming: DataFrame, table: DataFrame) -> DataFrame:
    """Places in incoming rows that the table does not hold yet, with how many
    distinct records carry each."""
    inc = complete_places(incoming)
    counts = inc.groupBy(*PLACE).agg(F.count_distinct("partition", "offset").alias("records"))
    known = complete_places(table).select(*PLACE).distinct()
    return counts.join(known, on=PLACE, how="left_anti")


def assign_offsets(records: DataFrame, partitions: int, order: str,
                   start: DataFrame | None = None, chunks: int | None = None) -> DataFrame:
    """Give records a topic ``partition`` and dense rising ``offset``s.

    Records are spread over ``partitions`` by a hash of ``order``.  Offsets
    continue each partition's previous end (``start``: partition, next_offset).
    Counting rows per (partition, chunk), prefix-summing that small table and
    numbering rows within each chunk keeps every task bounded.
    """
    chunks = chunks or max(1, records.rdd.getNumPartitions())
    d = records.withColumn("partition", F.pmod(F.xxhash64(order), F.lit(partitions)).cast("int"))
    d = d.withColumn("_ck", F.pmod(F.xxhash64(order, F.lit("chunk")), F.lit(chunks)))
    counts = d.groupBy("partition", "_ck").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy("partition").orderBy("_ck").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("partition", "_ck", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_before"))
    if start is not None:
        counts = counts.join(start, on="partition", how="left")
        base = F.coalesce(F.col("next_offset"), F.lit(0))
    else:
        base = F.lit(0)
    counts = counts.select("partition", "_ck", (base + F.col("_before")).alias("_base"))
    d = d.join(counts, on=["partition", "_ck"], how="inner")
    idx = F.row_number().over(Window.partitionBy("partition", "_ck").orderBy(order)) - 1
    return d.withColumn("offset", (F.col("_base") + idx).cast("long")).drop("_ck", "_base")
