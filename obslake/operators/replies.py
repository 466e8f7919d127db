"""Operators over recorded provider replies (one row per HTTP fetch).

A reply is usable when the fetch got status 200 and a JSON object without a
top-level ``error`` key whose ``location.name`` is present.  Shape checks run
in the JVM (``try_parse_json``); only the flattening of usable bodies uses a
Python helper, in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.functions.columns import END_MARK, complete_places, in_list, strip_ws
from obslake.functions.jsonflat import explode_leaves, flat_json, normalised_flat_json
from obslake.functions.text import DEFAULT_BASE_URL, form_encode, nonblank, redact_keys, request_url
from obslake.operators.sequences import fill_forward
from obslake.schema import (
    DEFAULT_TOPIC, PLACE, POLL_TIME, READING_COLUMNS, READING_SCHEMA, READING_TIME, TABLE_COLUMNS,
)

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def _shape(resp: DataFrame) -> DataFrame:
    """Add JSON shape columns of ``body``: valid, object, top-level ``error``,
    ``error.code`` and ``location.name``."""
    # In a list with an end mark, so that text after the value is an error.
    v = F.try_parse_json(in_list("body"))
    is_json = F.coalesce(F.try_variant_get(v, "$[1]", "string") == END_MARK, F.lit(False))
    name = F.try_variant_get(v, "$[0].location.name", "variant")
    is_obj = is_json & F.col("body").rlike(_JSON_OBJECT_START)
    keys = F.json_object_keys("body")
    return resp.select(
        "*",
        is_json.alias("_json"),
        is_obj.alias("_obj"),
        (is_obj & F.coalesce(F.array_contains(keys, "error"), F.lit(False))).alias("_err"),
        F.when(is_json, F.try_variant_get(v, "$[0].error.code", "int")).alias("_code"),
        F.when(is_obj & (F.schema_of_variant(name) == "STRING"), name.cast("string")).alias("_name"),
    )


def classify_replies(resp: DataFrame) -> DataFrame:
    """Every fetch with ``good``, the first failure ``reason`` and ``error_code``.

    Reasons in order: no_reply, http_error, empty_body, not_json, not_object,
    api_error, no_location.
    """
    s = _shape(resp)
    status = F.col("status")
    reason = (F.when(status.isNull(), "no_reply")
              .when(status != 200, "http_error")
              .when(~nonblank("body"), "empty_body")
              .when(~F.col("_json"), "not_json")
              .when(~F.col("_obj"), "not_object")
              .when(F.col("_err"), "api_error")
              .when(F.col("_name").isNull() | (F.col("_name") == ""), "no_location"))
    code = F.when(reason.isin("http_error", "api_error"), F.col("_code"))
    out = s.select(*resp.columns, reason.alias("reason"), code.cast("int").alias("error_code"))
    return out.withColumn("good", F.col("reason").isNull())


def flatten_replies(resp: DataFrame) -> DataFrame:
    """The 47 typed reading columns of each status-200 object reply without an
    ``error`` key; ``-`` in names reads as ``_``, wrong JSON types give NULL."""
    s = _shape(resp).where((F.col("status") == 200) & F.col("_obj") & ~F.col("_err"))
    parsed = F.from_json(normalised_flat_json(F.col("body")), READING_SCHEMA)
    return s.select("response_id", parsed.alias("r")).select(
        "response_id", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])


def flatten_replies_dynamic(resp: DataFrame) -> DataFrame:
    """One row per leaf of every body that is a JSON object, any status: the
    joined path and the leaf as JSON text."""
    s = _shape(resp).where(F.col("_obj"))
    return s.select("response_id", explode_leaves(F.col("body")))


def reply_records(resp: DataFrame, topic: str = DEFAULT_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Split replies into topic records and quarantine.

    Records hold the flat body as UTF-8 JSON with nulls kept and ``timestamp``
    set to the request time in UTC; quarantine holds the response id, the
    reason and the status, never the error text, which may carry the key.
    """
    c = classify_replies(resp)
    stamp = F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss")
    good = c.where("good").select(
        "response_id", F.lit(None).cast("binary").alias("key"),
        F.encode(flat_json(F.col("body"), stamp), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"), F.col("requested_at").alias("timestamp"))
    bad = c.where(~F.col("good")).select("response_id", "place_id", "requested_at", "status",
                                        "reason", "error_code")
    return good, bad


def redact_api_keys(resp: DataFrame) -> DataFrame:
    """Transport errors with every ``key=`` value replaced by ``***``."""
    return resp.where(F.col("error").isNotNull()).select(
        "response_id", redact_keys("error").alias("error_redacted"))


def request_urls(places: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The request URL of each enabled place with a query; no column holds a key."""
    kept = places.where(F.col("enabled") & nonblank("query"))
    q = form_encode(strip_ws("query"))
    return kept.select("place_id", q.alias("q")).withColumn("url", request_url(F.col("q"), base))


def api_error_summary(resp: DataFrame) -> DataFrame:
    """Daily fetch outcomes by reason (``ok`` for good replies)."""
    c = classify_replies(resp).withColumn("reason", F.coalesce("reason", F.lit("ok")))
    return c.groupBy(F.to_date("requested_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("fetches"), F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.count_distinct("place_id").alias("places"))


def fetch_latency_percentiles(resp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of round-trip time per UTC day."""
    r = resp.where(F.col("elapsed_ms").isNotNull())
    q = r.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("q"))
    return q.select("day", "fetches", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p95_ms"))


def places_without_good_reply(places: DataFrame, resp: DataFrame) -> DataFrame:
    """Enabled places none of whose fetches gave a usable reply."""
    c = classify_replies(resp)
    per = c.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("good").cast("int")).alias("any_good"),
        F.max(F.struct("requested_at", "response_id", "status")).alias("last"))
    j = places.where(F.col("enabled")).join(per, on="place_id", how="left")
    j = j.where(F.coalesce(F.col("any_good"), F.lit(0)) == 0)
    return j.select("place_id", "query", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("last.status").alias("last_status"))


def asof_table_reading(replies: DataFrame, table: DataFrame) -> DataFrame:
    """For each flattened reply, the latest table reading of its place at or
    before the reply's reading time (an as-of join).

    Table readings and replies are merged into one sequence per place and the
    latest table reading is carried forward, bucket by bucket, so a hot place
    is spread over many tasks.
    """
    asked = complete_places(replies).where(F.col(READING_TIME).isNotNull())
    # Only places that replies name, and readings no later than the newest
    # reply, can be found; the epoch bound reaches the table scan.
    newest = asked.agg(F.max(READING_TIME).alias("m")).collect()[0]["m"]
    t = complete_places(table).where(F.col(READING_TIME).isNotNull())
    if newest is not None:
        t = t.where(F.col(READING_TIME) <= newest)
    t = t.join(asked.select(*PLACE).distinct(), on=PLACE, how="left_semi")
    t = t.groupBy(*PLACE, READING_TIME).agg(F.max("current_temp_c").alias("tt"))
    t = t.select(*PLACE, F.col(READING_TIME).alias("e"), F.lit(0).alias("kind"),
                 F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("double").alias("rt"),
                 F.struct(F.col(READING_TIME).alias("e"), F.col("tt").alias("t")).alias("mark"))
    r = asked.select(
        *PLACE, F.col(READING_TIME).alias("e"), F.lit(1).alias("kind"), "response_id",
        F.col("current_temp_c").alias("rt"),
        F.lit(None).cast("struct<e:bigint,t:double>").alias("mark"))
    seq = t.unionByName(r).withColumn("bk", F.floor(F.col("e") / 86400))
    f = fill_forward(seq, PLACE, ["e", "kind"], "mark", "bk", "last")
    return f.where(F.col("kind") == 1).select(
        "response_id", F.col("e").alias(READING_TIME), F.col("last.e").alias("table_epoch"),
        F.col("last.t").alias("table_temp_c"), F.col("rt").alias("reply_temp_c"))


def backfill_rows(table: DataFrame, replies: DataFrame, resp: DataFrame) -> DataFrame:
    """Reply rows to add to the table: complete poll identity not yet in the
    table, one per identity (smallest response id), as full table rows."""
    ident = PLACE + [POLL_TIME]
    stamp = resp.select("response_id", F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
    cand = replies.join(stamp, on="response_id", how="inner")
    for c in ident:
        cand = cand.where(F.col(c).isNotNull())
    first = cand.groupBy(*ident).agg(F.min("response_id").alias("response_id"))
    cand = cand.join(first, on=ident + ["response_id"], how="left_semi")
    have = table.select(*ident).where(" AND ".join(f"{c} IS NOT NULL" for c in ident))
    # Only table polls inside the replies' poll-time range can match; the
    # range (one small row) is pushed to the table scan so other files are skipped.
    span = cand.agg(F.min(POLL_TIME).alias("lo"), F.max(POLL_TIME).alias("hi")).collect()[0]
    if span["lo"] is not None:
        have = have.where(F.col(POLL_TIME).between(span["lo"], span["hi"]))
    new = cand.join(have.distinct(), on=ident, how="left_anti")
    return new.select(*TABLE_COLUMNS)
