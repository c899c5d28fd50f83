"""Fetching through made-up functions that fail at times, and going on after a stop."""

from __future__ import annotations

import os
import time

import pytest

from threadscope.operators.fetching import fetch_pages, fetch_with_retries

SCHEMA = "platform string, url string, note string"


def flaky(log):
    """Answers by the number in the url: how many tries fail first, each in its own way. Notes every call."""
    def fetch(request, attempt):
        with open(f"{log}/{os.getpid()}", "a") as file:
            file.write(f"{request['url']} {attempt} {time.time()}\n")
        failures = int(request["url"].rpartition("/")[2] or 0) % 5
        if attempt > failures:
            return 200, f"page {request['url']} {request['note']}", None
        if attempt == 1:
            raise TimeoutError("no answer")
        return (503, "busy", "busy") if attempt == 2 else (200, None, "no body")
    return fetch


def calls(log):
    return sorted(line.split() for name in os.listdir(log) for line in open(f"{log}/{name}"))


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log").mkdir()
    return str(tmp_path / "log")


def test_one_page_or_failure_for_each_request(spark, tmp_path, log):
    rows = [("a", f"http://x/{i}", "n") for i in range(130)]
    requests = spark.createDataFrame([*rows, ("a", None, "n")], SCHEMA)
    # a url that is null makes this function raise every time
    got = fetch_pages(requests, flaky(log), f"{tmp_path}/store", max_tries=3, pause=0, parallel=3).collect()
    by_url = {r.url: r for r in got}
    assert len(got) == 131 and by_url[None][2:5] == (False, 3, None)
    for i in range(130):
        tries = i % 5 + 1
        want = (True, tries, 200, f"page http://x/{i} n", None) if tries <= 3 else (False, 3, 200, None, "no body")
        assert by_url[f"http://x/{i}"][2:] == want
    assert len(calls(log)) == sum(min(i % 5 + 1, 3) for i in range(130)) + 3


def test_stored_pages_are_not_fetched_again(spark, tmp_path, log):
    requests = spark.createDataFrame([(p, f"http://x/{i}", "n") for p in "ab" for i in range(150)], SCHEMA)
    store = f"{tmp_path}/store"

    def stops(request, attempt):  # the process ends in the middle of its work, as if its machine were lost
        if request["url"] == "http://x/77" and not os.path.exists(f"{log}/stopped"):
            open(f"{log}/stopped", "w").close()
            raise SystemExit(1)
        return flaky(log)(request, attempt)

    with pytest.raises(Exception):
        fetch_pages(requests, stops, store, max_tries=1, pause=0, parallel=1)
    before = sum(name.endswith(".parquet") for name in os.listdir(store))
    assert before > 0
    first = calls(log)
    assert fetch_pages(requests, stops, store, max_tries=1, pause=0, parallel=1).count() == 300
    again = len(calls(log)) - len(first)
    assert again == 300 - 50 * before
    assert fetch_pages(requests, stops, store, max_tries=1, pause=0, parallel=4).count() == 300
    assert len(calls(log)) == len(first) + again


def test_pause_and_lanes(spark, tmp_path, log):
    requests = spark.createDataFrame([("a", f"http://x/{5 * i}", "n") for i in range(12)], SCHEMA)
    fetch_pages(requests, flaky(log), f"{tmp_path}/store", pause=0.1, parallel=4, per_platform=1)
    at = sorted(float(call[2]) for call in calls(log))
    assert min(b - a for a, b in zip(at, at[1:])) >= 0.1  # one lane for the platform
    assert fetch_pages(requests.limit(0), flaky(log), f"{tmp_path}/none").count() == 0


def test_no_tries_is_an_error():
    with pytest.raises(ValueError):
        fetch_with_retries({}, None, 0, lambda: None)
