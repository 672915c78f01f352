"""Fetching documents from the results service as a Spark job.

Every host has a few lanes.  A request goes to one lane of its host, all of a lane
to one task, and a lane sends one request after the other.  So no host gets more
than ``per_host`` requests at a time, however many tasks run, and one that answers
slowly holds up only its own lanes.  Each request is tried ``1 + retries`` times on
rate limits, server errors and transport failures, with a growing pause, or with the
one that the server asks for.  A server that answers so is left alone for that time.
Where nothing arrives at all, the lane goes on and tries such requests again together
after the pause, so that an unreachable host costs a few pauses, not one a request.  Every request's last outcome is kept: status (null when
nothing arrived), body and error text.

A fetch has side effects, so callers should write its result once (see
:func:`fetch_once`) instead of running actions on the lazy plan repeatedly.
The transport is a plain function ``url -> (status, body, error)`` and can be
replaced, for example to read recorded answers in tests.  It may add a fourth value,
the seconds to wait before the host is asked again.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

Transport = Callable[[str], tuple]
RETRYABLE = {429, 500, 502, 503, 504}
RESPONSE_FIELDS = "status int, body string, error string, fetched_at timestamp"


def seconds_to_wait(retry_after: str | None) -> float | None:
    """A Retry-After header, which holds seconds or a date, in seconds from now; None if it says nothing."""
    if not retry_after:
        return None
    try:
        if retry_after.strip().isdigit():
            return float(retry_after)
        return max(0.0, parsedate_to_datetime(retry_after).timestamp() - time.time())
    except ValueError:
        return None


def http_transport(timeout: float = 30.0) -> Transport:
    """GET with a JSON Accept header through the standard library."""
    def get(url: str) -> tuple:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as failure:
            body = failure.read().decode("utf-8", errors="replace") if failure.fp else None
            return failure.code, body or None, f"HTTP {failure.code}", seconds_to_wait(failure.headers.get("Retry-After"))
        except Exception as failure:
            return None, None, str(getattr(failure, "reason", failure))
    return get


def _send_all(urls: list[str | None], transport: Transport, retries: int, pause: float, longest_wait: float) -> list[tuple]:
    """The last outcome of every request of a lane, sent one after the other."""
    def now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc)

    outcomes = [(None, None, "no url", now())] * len(urls)
    tries, waiting = [0] * len(urls), [place for place, url in enumerate(urls) if url is not None]
    while waiting:
        unreached, longest = [], 0.0
        for place in waiting:
            while True:
                *outcome, wait = (*transport(urls[place]), None)[:4]
                outcomes[place] = (*outcome, now())
                tries[place] += 1
                if outcome[0] is not None and outcome[0] not in RETRYABLE or tries[place] > retries:
                    break
                told, wait = wait is not None, pause * 2 ** (tries[place] - 1) if wait is None else wait
                if wait > longest_wait:
                    break
                if outcome[0] is None and not told:
                    unreached.append(place)
                    longest = max(longest, wait)
                    break
                time.sleep(wait)
        waiting = unreached
        time.sleep(longest)
    return outcomes


def fetch(requests: DataFrame, transport: Transport | None = None, tasks: int = 8, per_host: int = 4,
          retries: int = 1, pause: float = 0.5, longest_wait: float = 120.0) -> DataFrame:
    """Send every request (rows with a ``url``) and add ``status, body, error, fetched_at``.

    A host that asks for more than ``longest_wait`` seconds of patience is not asked
    again for that request; its answer is recorded, and a later run sends it anew.
    """
    transport = transport or http_transport()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
    schema += ", " + RESPONSE_FIELDS

    def send_in_turn(rows: pd.DataFrame) -> pd.DataFrame:
        answers = _send_all(list(rows["url"]), transport, retries, pause, longest_wait)
        return rows.drop(columns=["_host", "_lane"]).assign(
            status=pd.array([a[0] for a in answers], dtype="Int32"), body=[a[1] for a in answers],
            error=[a[2] for a in answers], fetched_at=pd.to_datetime([a[3] for a in answers], utc=True))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lanes = [rows for _, rows in batch.groupby(["_host", "_lane"])]
            with ThreadPoolExecutor(max_workers=max(1, len(lanes))) as pool:
                for answered in as_completed([pool.submit(send_in_turn, rows) for rows in lanes]):
                    yield answered.result()

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "//([^/]*)", 1))
    lanes = requests.withColumns({"_host": host, "_lane": F.pmod(F.xxhash64("url"), F.lit(per_host))})
    return lanes.repartition(tasks, "_host", "_lane").mapInPandas(fetch_partition, schema)


def fetch_once(requests: DataFrame, staging_root: str, **options) -> DataFrame:
    """Fetch and write the responses once to a staging table; return that table."""
    spark = requests.sparkSession
    path = posixpath.join(staging_root, f"fetched-{uuid.uuid4().hex}")
    fetched = fetch(requests, **options)
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.schema(fetched.schema).parquet(path)
