"""Fetching pages through a caller's function: paced, tried again a bounded number of times, stored once.

Requests are dealt out to lanes. A lane fetches one page after the other with a pause between
tries, so the number of lanes bounds the fetches that run at once, in total and for each site.

Outcomes are stored in packets of a few requests as soon as they are known. A packet's name comes
from its requests, so a task that is run again finds what it had stored and goes on from there, and
two tasks with the same work leave one copy. A new run over the same store fetches only what the store
doesn't hold.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.session import cut_lineage
from threadscope.sources.folders import open_folder
from threadscope.sources.tables import read_or_empty

REQUEST = ["platform", "url"]
PACKET = 50
OUTCOME = pa.schema([("platform", pa.string()), ("url", pa.string()), ("ok", pa.bool_()), ("n_tries", pa.int32()),
                     ("status", pa.int32()), ("html", pa.string()), ("error", pa.string())])
OUTCOME_COLUMNS = "platform string, url string, ok boolean, n_tries int, status int, html string, error string"

#: ``fetch(request, attempt)`` returns status, html and error of the attempt (1 for the first).
Fetch = Callable[[dict, int], tuple[int | None, str | None, str | None]]


def fetch_with_retries(request: dict, fetch: Fetch, max_tries: int, wait: Callable[[], None]) -> dict:
    """The outcome of the first good try (status 200 and a page), or of the last one allowed.

    A function that raises has failed that try; its message is the error."""
    for attempt in range(1, max_tries + 1):
        wait()
        try:
            status, html, error = fetch(request, attempt)
        except Exception as failure:
            status, html, error = None, None, str(failure) or type(failure).__name__
        ok = status == 200 and html is not None
        if ok or attempt == max_tries:
            return {"platform": request["platform"], "url": request["url"], "ok": ok, "n_tries": attempt,
                    "status": status, "html": html, "error": error}
    raise ValueError("max_tries must be at least 1")


def fetch_pages(requests: DataFrame, fetch: Fetch, store: str, max_tries: int = 3, pause: float = 1.0,
                parallel: int = 16, per_platform: int | None = None) -> DataFrame:
    """Fetches every request that ``store`` doesn't hold yet and returns the outcomes of all.

    ``requests`` has a row per different ``platform`` and ``url``; further columns reach the function as
    they are. At most ``parallel`` fetches run at once, and at most ``per_platform`` of one
    platform (by default, no limit of its own). Each waits ``pause`` seconds after the one before
    it in its lane. An empty table fetches nothing.
    """
    spark = requests.sparkSession
    files, root = open_folder(store)
    files.create_dir(root)
    known = read_or_empty(spark, store, OUTCOME_COLUMNS).select(*[F.col(c).alias(f"_{c}") for c in REQUEST])
    same = F.col("platform").eqNullSafe(F.col("_platform")) & F.col("url").eqNullSafe(F.col("_url"))
    lane = F.pmod(F.xxhash64("url"), F.lit(per_platform or parallel))
    waiting = (requests.join(known, same, "left_anti").withColumn("_lane", lane)
               .repartition(parallel, "platform", "_lane").drop("_lane").sortWithinPartitions(*REQUEST))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(store)
        first = True

        def wait() -> None:
            nonlocal first
            if not first:
                time.sleep(pause)
            first = False

        for batch in batches:
            for start in range(0, batch.num_rows, PACKET):
                packet = batch.slice(start, PACKET).to_pylist()
                names = json.dumps([[request[c] for c in REQUEST] for request in packet])
                path = f"{root}/{hashlib.sha256(names.encode()).hexdigest()}.parquet"
                if files.get_file_info(path).is_file:
                    continue
                outcomes = [fetch_with_retries(request, fetch, max_tries, wait) for request in packet]
                unfinished = f"{root}/_{uuid.uuid4().hex}"
                pq.write_table(pa.Table.from_pylist(outcomes, OUTCOME), unfinished, filesystem=files)
                files.move(unfinished, path)
                yield pa.RecordBatch.from_pydict({"fetched": pa.array([len(outcomes)], pa.int64())})

    cut_lineage(waiting.mapInArrow(run, "fetched bigint"))
    asked = requests.select(*[F.col(c).alias(f"_{c}") for c in REQUEST])
    return read_or_empty(spark, store, OUTCOME_COLUMNS).join(asked, same, "left_semi")


# ---- a crawl replayed from stored fetches ----------------------------------------------------

def replayed_requests(tasks: DataFrame, pages: DataFrame, max_tries: int = 3) -> DataFrame:
    """Every request of a task list or of stored fetches, with its first stored fetches in ``answers``."""
    order = Window.partitionBy(*REQUEST).orderBy("fetched_at", "page_id")
    answers = (pages.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= max_tries)
               .groupBy(*REQUEST).agg(F.array_sort(F.collect_list(F.struct("_k", "status", "html", "error"))).alias("answers")))
    planned = tasks.select(*REQUEST).distinct().withColumn("answers", F.lit(None).cast(answers.schema["answers"].dataType))
    return planned.unionByName(answers).groupBy(*REQUEST).agg(F.first("answers", ignorenulls=True).alias("answers"))


def replayed_fetch(request: dict, attempt: int) -> tuple[int | None, str | None, str | None]:
    """Answers a try as the stored fetch of the same number went, or else as the last one did."""
    answers = request["answers"]
    if not answers:
        return None, None, "not stored"
    answer = answers[min(attempt, len(answers)) - 1]
    return answer["status"], answer["html"], answer["error"]


# ---- results stated as DuckDB SQL, over views named after the tables ----

FETCH_PAGES_WITH_RETRIES_SQL = """
WITH f AS (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY platform, url) AS n,
                  status = 200 AND html IS NOT NULL AS good
           FROM fetched_pages WINDOW w AS (PARTITION BY platform, url ORDER BY fetched_at, page_id)),
last AS (SELECT platform, url, coalesce(min(k) FILTER (good AND k <= 3), least(3, max(n))) AS k,
                coalesce(min(k) FILTER (good AND k <= 3), 3) AS n_tries, coalesce(bool_or(good AND k <= 3), false) AS ok
         FROM f GROUP BY ALL),
asked AS (SELECT platform, url FROM crawl_tasks UNION SELECT platform, url FROM fetched_pages)
SELECT platform, url, coalesce(ok, false) AS ok, CAST(coalesce(n_tries, 3) AS INTEGER) AS n_tries, status, html,
       CASE WHEN last.k IS NULL THEN 'not stored' ELSE error END AS error
FROM asked LEFT JOIN last USING (platform, url) LEFT JOIN f USING (platform, url, k)"""
