"""The paged sales API as a Spark data source.

``spark.read.format("sales_api")`` fetches, on executors, every page of
every requested (source, day) and returns one row per HTTP answer in the same shape as the stored answer log
(``api_responses``): retries and error answers included.  The answer log
is then turned into raw records by the same rules as a stored log
(:class:`reelhouse.sources.api_log.AnswerLog`), so live fetching and
replaying share one definition of success, retries and re-fetches.

Options:

* ``endpoint``: ``http(s)://...`` (pages are ``GET endpoint?date=<ds>&page=<n>``
  with an ``Authorization`` header) or a folder of page files
  ``<folder>/<ds>/<page>.json`` (a missing file answers 404; a
  ``<page>.retry`` file lists transient statuses answered before the page).
* ``source``: the feed name recorded with each answer (default ``src1``);
  ``sources``, a JSON array of names, asks for every day of each.
* ``dates``: comma-separated ``YYYY-MM-DD`` days.
* ``lanes`` (default 1) tasks that share a day.  Its last page is not known
  beforehand, so each lane takes every ``lanes``-th page and goes on until
  its own first 404; answers past the day's first 404 mean nothing.
* ``shortPage`` (default 0): a page of fewer records ends the day as well.
* ``maxRetries`` (default 3) transient retries per page, after 1, 2, 4 ... up
  to 30 seconds; a request without an answer counts as status 503, so an
  unreachable day fails alone and the other days go on; ``maxPages``
  (default 100000) pages per day before giving up.
* ``tokenEnv``: name of the executor environment variable holding the
  token (default ``AUTH_TOKEN``); the token never travels in options.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Code that runs in Python workers travels with the task, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_SCHEMA = (
    "response_id long, source string, ds string, run_started_at timestamp_ntz, page int, attempt int, "
    "status int, body string, received_at timestamp_ntz"
)
UNREACHABLE = 503  # recorded when no answer came at all
NOT_FOUND_BODY = json.dumps({"detail": "Not Found"})


#: Asks for one page: (source, ds, page, attempt) gives a status and a body.
Send = Callable[[str, str, int, int], tuple[int, str]]


#: So many tasks, if there is work for them, before a task gets more than one lane; and the most lanes of a task.
TASKS, LANES_A_TASK = 200, 64


class LanePartition(InputPartition):
    """Lanes (source, ds, lane) for one task: each has the pages ``lane``, ``lane + lanes``, ... of a day."""

    def __init__(self, work: list[tuple[str, str, int]], started: dt.datetime):
        super().__init__((work, started))
        self.work, self.started = work, started


def is_transient(status: int) -> bool:
    """Whether the same request may succeed later."""
    return status == 429 or status >= 500


def _is_short(body: str, size: int) -> bool:
    try:
        records = json.loads(body) if size else None
    except ValueError:
        return False
    return isinstance(records, list) and len(records) < size


def _answer_id(source: str, ds: str, started: dt.datetime, page: int, attempt: int) -> int:
    key = f"{source}|{ds}|{started.isoformat()}|{page}|{attempt}".encode()
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "big", signed=True)


def _file_answer(folder: str, ds: str, page: int, attempt: int) -> tuple[int, str]:
    base = os.path.join(folder, ds, str(page))
    if os.path.exists(base + ".retry"):
        with open(base + ".retry", encoding="utf-8") as fh:
            transient = [int(x) for x in fh.read().replace(",", " ").split()]
        if attempt <= len(transient):
            return transient[attempt - 1], json.dumps({"detail": "try again"})
    if os.path.exists(base + ".json"):
        with open(base + ".json", encoding="utf-8") as fh:
            return 200, fh.read()
    return 404, NOT_FOUND_BODY


def _http_answer(endpoint: str, token: str | None, ds: str, page: int) -> tuple[int, str]:
    query = urllib.parse.urlencode({"date": ds, "page": page})
    request = urllib.request.Request(f"{endpoint}?{query}", headers={"Authorization": token or ""})
    try:
        with urllib.request.urlopen(request, timeout=60) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException) as err:  # refused, timed out or cut off
        return UNREACHABLE, json.dumps({"detail": f"no answer: {err}"})


class SalesApiReader(DataSourceReader):
    def __init__(self, options: dict, send: Send | None = None):
        self.endpoint = options.get("endpoint", "")
        if not self.endpoint and send is None:
            raise ValueError("option 'endpoint' is required")
        remote = self.endpoint.startswith(("http://", "https://"))
        self.sources = json.loads(options["sources"]) if "sources" in options else [options.get("source", "src1")]
        self.dates = [d.strip() for d in options.get("dates", "").split(",") if d.strip()]
        if not self.dates:
            raise ValueError("option 'dates' is required")
        for d in self.dates:
            dt.date.fromisoformat(d)
        self.lanes = int(options.get("lanes", "1"))
        self.short_page = int(options.get("shortPage", "0"))
        self.max_retries = int(options.get("maxRetries", "3"))
        self.max_pages = int(options.get("maxPages", "100000"))
        self.wait = float(options.get("retryWait", "1" if remote else "0"))
        self.token_env = options.get("tokenEnv", "AUTH_TOKEN")
        self.send = send or (self._ask_api if remote else self._ask_folder)

    def partitions(self):
        started = dt.datetime.now(dt.UTC).replace(tzinfo=None)  # lanes and repeated tasks belong to one run
        work = [(source, d, lane) for source in self.sources for d in self.dates for lane in range(1, self.lanes + 1)]
        tasks = max(min(len(work), TASKS), -(-len(work) // LANES_A_TASK))
        return [LanePartition(work[i::tasks], started) for i in range(tasks)]  # lanes of a day go to different tasks

    def _ask_api(self, source: str, ds: str, page: int, attempt: int) -> tuple[int, str]:
        return _http_answer(self.endpoint, os.environ.get(self.token_env), ds, page)

    def _ask_folder(self, source: str, ds: str, page: int, attempt: int) -> tuple[int, str]:
        return _file_answer(self.endpoint.removeprefix("file://"), ds, page, attempt)

    def read(self, partition: LanePartition):
        for source, ds, lane in partition.work:
            yield from self._read_lane(source, ds, lane, partition.started)

    def _read_lane(self, source: str, ds: str, lane: int, started: dt.datetime):
        for page in range(lane, self.max_pages + 1, self.lanes):
            for attempt in range(1, self.max_retries + 2):
                if attempt > 1:
                    time.sleep(min(self.wait * 2 ** (attempt - 2), 30))
                status, body = self.send(source, ds, page, attempt)
                received = dt.datetime.now(dt.UTC).replace(tzinfo=None)
                yield (
                    _answer_id(source, ds, started, page, attempt),
                    source, ds, started, page, attempt, status, body, received,
                )
                if not is_transient(status):
                    break
            if status != 200 or _is_short(body, self.short_page):
                return
        raise RuntimeError(f"{source} {ds}: more than {self.max_pages} pages")


class SalesApiDataSource(DataSource):
    """``format("sales_api")``: one row per answer of the paged sales API."""

    @classmethod
    def name(cls) -> str:
        return "sales_api"

    def schema(self) -> str:
        return ANSWER_SCHEMA

    send: Send | None = None

    def reader(self, schema) -> SalesApiReader:
        return SalesApiReader(self.options, type(self).send)


def register(spark, send: Send | None = None) -> None:
    """Make ``format("sales_api")`` available in this session.

    With ``send`` requests go through that function, for instance an HTTP
    client with its own sign-in; it travels with the tasks.
    """
    own = {} if send is None else {"send": staticmethod(send)}
    spark.dataSource.register(type("SalesApiDataSource", (SalesApiDataSource,), own) if own else SalesApiDataSource)
