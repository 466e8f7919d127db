"""Fetching with a caller-supplied transport, and the streaming dedup's keys."""

from __future__ import annotations

import os
import tempfile
import tracemalloc

import pandas as pd
import pytest

from obslake.operators.replies import request_urls
from obslake.plans.replies import first_start
from obslake.sources.provider import fetch_observations, poll_source_class

from table_compare import tables_dir


def test_fetch_observations_one_reply_per_request(spark):
    def fake_transport(requests: pd.DataFrame) -> pd.DataFrame:
        # A made-up transport for the test: odd place ids fail with an error that
        # carries a made-up key in its URL, the rest answer with a tiny body.
        out = []
        for pid, url in zip(requests["place_id"], requests["url"]):
            if pid % 2:
                out.append((None, None, f"timeout for {url}&key=sekrit123", None))
            else:
                out.append((200, '{"location": {"name": "x"}}', None, 5))
        return pd.DataFrame(out, columns=["status", "body", "error", "elapsed_ms"])

    places = spark.read.parquet(f"{tables_dir('sf0.01')}/places.parquet")
    reqs = request_urls(places).join(places.select("place_id", "query"), on="place_id")
    got = fetch_observations(reqs, fake_transport, requests_per_second=1000, tasks=4).collect()
    assert sorted(r["place_id"] for r in got) == sorted(r["place_id"] for r in reqs.collect())
    for r in got:
        if r["place_id"] % 2:
            assert r["status"] is None and "sekrit123" not in r["error"] and "key=***" in r["error"]
        else:
            assert r["status"] == 200 and r["elapsed_ms"] == 5 and r["requested_at"] is not None


def echo_transport(requests: pd.DataFrame) -> pd.DataFrame:
    """A made-up transport: the body is the requested URL."""
    return pd.DataFrame({"status": 200, "body": requests["url"], "error": None, "elapsed_ms": 1})


def test_polling_shares_one_rate_and_skips_blank_queries():
    places = os.path.join(tempfile.mkdtemp(prefix="poll-test-"), "places.parquet")
    pd.DataFrame({"place_id": [1, 2, 3, 4], "query": ["Oslo ", "  ", None, "Rome"],
                  "enabled": [True, True, True, False]}).to_parquet(places)
    options = {"places": places, "transport": f"{__name__}:echo_transport", "slices": "4",
               "requests_per_second": "1000", "base_url": "https://weather.example/"}
    reader = poll_source_class()(options).streamReader(None)
    parts = reader.partitions({"round": 0}, {"round": 5})
    assert len(parts) == 20 and abs(sum(p.rate for p in parts) - 1000) < 1e-6
    replies = [row for p in parts[:4] for row in reader.read(p)]
    assert [(r[0], r[4]) for r in replies] == [(1, "https://weather.example/v1/current.json?q=Oslo&aqi=yes")]


def test_polling_holds_few_places_at_a_time():
    places = os.path.join(tempfile.mkdtemp(prefix="poll-test-"), "places.parquet")
    pd.DataFrame({"place_id": range(100_000), "query": [f"made-up place {n} {'x' * 200}" for n in range(100_000)],
                  "enabled": True}).to_parquet(places)
    options = {"places": places, "transport": f"{__name__}:echo_transport", "slices": "4"}
    reader = poll_source_class()(options).streamReader(None)
    part = reader.partitions({"round": 0}, {"round": 1})[1]
    assert next(reader.read(part))[0] == 1
    tracemalloc.start()
    replies = reader.read(part)
    next(replies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6 and sum(1 for _ in replies) == 24_999


def test_first_start_is_kept(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="poll-test-"), "first_start")
    assert first_start(spark, folder) == first_start(spark, folder)
