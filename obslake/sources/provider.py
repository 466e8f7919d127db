"""Fetching current conditions from the weather provider.

``fetch_observations`` runs the requests in executors with ``mapInPandas``:
each task takes its share of the request rows, calls the transport for
them at its share of a total request rate, and yields one reply row per
request (status, body, error, round trip, time).  The API key is added by the
transport and never enters a column; transport errors are redacted anyway.

``PollSource`` is a streaming data source that polls every enabled place
again and again: the offset is the poll round, derived from the clock so it
survives restarts, and each round is split into slices of the poll list.

A transport is a callable taking a pandas DataFrame of requests (at least
``place_id`` and ``url``) and returning a DataFrame with ``status``, ``body``,
``error`` and ``elapsed_ms`` per request, in order.
"""

from __future__ import annotations

import importlib
import re
import time
from collections.abc import Callable, Iterator
from urllib.parse import quote_plus

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from obslake.functions.text import DEFAULT_BASE_URL

Transport = Callable[[pd.DataFrame], pd.DataFrame]

REPLY_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()), T.StructField("query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

_KEY = re.compile(r"""([?&]key=)[^&\s"')]*""")


def http_transport(api_key: str, timeout_s: float = 10.0) -> Transport:
    """A transport over HTTP; the key is appended to each URL only here."""
    import urllib.error
    import urllib.request

    def send(requests: pd.DataFrame) -> pd.DataFrame:
        out = []
        for url in requests["url"]:
            sep = "&" if "?" in url else "?"
            began = time.monotonic()
            try:
                with urllib.request.urlopen(f"{url}{sep}key={api_key}", timeout=timeout_s) as r:
                    body = r.read().decode("utf-8", errors="replace")
                    out.append((r.status, body, None))
            except urllib.error.HTTPError as e:
                out.append((e.code, e.read().decode("utf-8", errors="replace"), None))
            except Exception as e:
                out.append((None, None, f"{type(e).__name__}: {e}"))
            out[-1] = out[-1] + (int((time.monotonic() - began) * 1000),)
        return pd.DataFrame(out, columns=["status", "body", "error", "elapsed_ms"])

    return send


def _fetch_batches(transport: Transport, per_task_rate: float | None, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size].reset_index(drop=True)
                began = time.time()
                sent_at = pd.Timestamp.now(tz="UTC").tz_localize(None)
                replies = transport(chunk).reset_index(drop=True)
                error = replies["error"].map(lambda e: None if e is None else _KEY.sub(r"\1***", str(e)))
                yield pd.DataFrame({
                    "place_id": chunk["place_id"], "query": chunk.get("query"),
                    "requested_at": sent_at, "status": replies["status"].astype("Int32"),
                    "body": replies["body"], "error": error,
                    "elapsed_ms": replies["elapsed_ms"].astype("Int32")})
                if per_task_rate:
                    wait = len(chunk) / per_task_rate - (time.time() - began)
                    if wait > 0:
                        time.sleep(wait)
    return run


def fetch_observations(requests: DataFrame, transport: Transport, requests_per_second: float | None = None,
                       tasks: int | None = None, batch_size: int = 32) -> DataFrame:
    """One reply row per request row, fetched in parallel by ``tasks`` tasks.

    ``requests_per_second`` is the total rate; each task keeps to its share.
    The result is lazy and a fetch is not repeatable, so write or
    ``checkpoint()`` it before using it in more than one action.
    """
    tasks = tasks or max(1, requests.rdd.getNumPartitions())
    spread = requests.repartition(tasks, "place_id")
    rate = requests_per_second / tasks if requests_per_second else None
    return spread.mapInPandas(_fetch_batches(transport, rate, batch_size), REPLY_SCHEMA)


def _plain_row(row: tuple) -> tuple:
    """A reply row as plain Python values, times as aware UTC datetimes."""
    import datetime as dt

    def plain(v):
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=dt.timezone.utc)
        return v.item() if hasattr(v, "item") else v
    return tuple(plain(v) for v in row)


def resolve(name: str):
    """Import ``module:attribute`` (how a data source receives its transport)."""
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)


def poll_source_class():
    """The polling data source class (defined lazily: it needs PySpark's
    Python data source API)."""
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    class RoundSlice(InputPartition):
        def __init__(self, round_no: int, slice_no: int, rate: float | None):
            self.round_no, self.slice_no, self.rate = round_no, slice_no, rate

    class PollReader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.places = options["places"]
            self.transport = options["transport"]
            self.transport_arg = options.get("transport_arg")
            self.interval = float(options.get("interval_s", "10"))
            self.slices = int(options.get("slices", "4"))
            self.origin = float(options.get("origin", "0"))
            self.rounds = int(options["rounds"]) if "rounds" in options else None
            self.rate = float(options["requests_per_second"]) if "requests_per_second" in options else None
            self.base = options.get("base_url", DEFAULT_BASE_URL).rstrip("/")

        def initialOffset(self) -> dict:
            return {"round": 0}

        def latestOffset(self) -> dict:
            n = int((time.time() - self.origin) // self.interval) + 1
            return {"round": n if self.rounds is None else min(n, self.rounds)}

        def partitions(self, start: dict, end: dict):
            # Overdue rounds run side by side, so all their slices share the total rate.
            slices = [(r, s) for r in range(start["round"], end["round"]) for s in range(self.slices)]
            share = self.rate / len(slices) if self.rate and slices else None
            return [RoundSlice(r, s, share) for r, s in slices]

        def read(self, partition: RoundSlice):
            import pyarrow.dataset as ds

            transport = resolve(self.transport)
            if self.transport_arg is not None:
                transport = transport(self.transport_arg)
            fetch = _fetch_batches(transport, partition.rate, 32)
            # The poll list is read bit by bit, so that a slice holds few places however long the list is.
            for some in ds.dataset(self.places, format="parquet").to_batches(
                    columns=["place_id", "query", "enabled"], batch_size=4096, batch_readahead=1, fragment_readahead=1):
                reqs = self.requests(some.to_pandas(), partition)
                for replies in fetch(iter([reqs])):
                    yield from map(_plain_row, replies.itertuples(index=False, name=None))

        def requests(self, places: pd.DataFrame, partition: RoundSlice) -> pd.DataFrame:
            """The requests of one slice for those of its places that are enabled and have a query."""
            enabled = places["enabled"].fillna(False).astype(bool)
            mine = places[enabled & places["query"].fillna("").str.strip().ne("")]
            mine = mine[mine["place_id"] % self.slices == partition.slice_no]
            return mine.assign(url=[f"{self.base}/v1/current.json?q={quote_plus(q.strip(), safe='-_.~')}"
                                    "&aqi=yes" for q in mine["query"]], round=partition.round_no)

    class PollSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "weather_poll"

        def schema(self) -> str:
            return ("place_id bigint, query string, requested_at timestamp, status int, body string, "
                    "error string, elapsed_ms int")

        def streamReader(self, schema):
            return PollReader(self.options)

    return PollSource
