"""Fetching the out-of-stock API as a Spark job: one answer per (shop, date), with a new token where one is asked for.

The fetch takes three steps over DataFrames of requests: ask for all pairs' data,
ask for a token for each pair that got a 401, and ask again for the pairs that
got one. How requests are answered is a parameter: over HTTP from the executors
(``over_http``), or from recorded calls (``from_recording``). Each step's answers
are written before the next one begins, so lost executors don't send them again.
The result has the layout of the recorded ``stock_feed`` responses, so the same
validation and landing jobs apply.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.json_text import text_field
from reelstat.operators.maintenance import assign_keys
from reelstat.session import cut_lineage

PAIR = ["shop_id", "request_date"]
REQUEST = [*PAIR, "endpoint", "auth_header"]
ANSWER_SCHEMA = ("shop_id bigint, request_date date, endpoint string, auth_header string, answered_at timestamp, "
                 "http_status int, body string")

Answers = Callable[[DataFrame], DataFrame]
"""Takes requests (``REQUEST``) and returns them with ``answered_at``, ``http_status`` and ``body``; NULL means no answer."""


class FeedTimeout(Exception):
    """Raised by a transport when a request isn't answered."""


class TokenRefused(Exception):
    """Raised by a transport when a token request is answered without a token."""

    def __init__(self, status: int, body: str):
        super().__init__(f"{status}: {body[:200]}")
        self.status, self.body = status, body


class HttpTransport:
    """Transport over HTTP: token by POST of credentials, then GET with the date in a JSON body."""

    def __init__(self, base_url: str, username: str, password: str, timeout: float = 10.0):
        self.base_url, self.username, self.password, self.timeout = base_url.rstrip("/"), username, password, timeout

    def _call(self, method: str, endpoint: str, payload: dict, headers: dict) -> tuple[int, str]:
        request = urllib.request.Request(f"{self.base_url}/{endpoint}", json.dumps(payload).encode(),
                                         {"Content-Type": "application/json", **headers}, method=method)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode("utf-8", "replace")
        except OSError as exc:
            raise FeedTimeout(str(exc)) from exc

    def token(self) -> str:
        status, body = self._call("POST", "auth", {"username": self.username, "password": self.password}, {})
        try:
            token = json.loads(body)["access_token"]
        except (ValueError, KeyError, TypeError):
            token = None
        if not isinstance(token, str):
            raise TokenRefused(status, body)
        return token

    def get(self, shop_id: int, date: str, token: str | None) -> tuple[int, str]:
        headers = {"Authorization": f"JWT {token}"} if token else {}
        return self._call("GET", "out_of_stock", {"date": date, "shop_id": shop_id}, headers)


def _send(transport, endpoint: str, shop_id: int, date: str, auth_header: str | None) -> tuple[int | None, str | None]:
    try:
        if endpoint == "auth":
            return 200, json.dumps({"access_token": transport.token()})
        return transport.get(shop_id, date, auth_header.removeprefix("JWT ") if auth_header else None)
    except FeedTimeout:
        return None, None
    except TokenRefused as refusal:
        return refusal.status, refusal.body


def over_http(make_transport: Callable[[], object], tasks: int = 8) -> Answers:
    """Answers from the live API; ``tasks`` caps how many requests run at once, each task with its own transport."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            sent = [_send(transport, r.endpoint, int(r.shop_id), f"{r.request_date:%Y-%m-%d}", r.auth_header) for r in batch.itertuples()]
            yield batch.assign(answered_at=pd.Timestamp.now(tz="UTC"), http_status=pd.array([s for s, _ in sent], "Int32"),
                               body=[b for _, b in sent])

    return lambda requests: requests.select(*REQUEST).repartition(tasks).mapInPandas(send, ANSWER_SCHEMA)


def from_recording(calls: DataFrame) -> Answers:
    """Answers from recorded calls: the earliest call equal to the request, or none."""
    first = (calls.groupBy(*REQUEST).agg(F.min_by(F.struct("answered_at", "http_status", "body"), "call_id").alias("answer")))

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.select(*REQUEST).alias("asked")
        same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"first.{c}")) for c in REQUEST]
        return asked.join(first.alias("first"), same, "left").select("asked.*", "answer.*")

    return answer


def fetch_in_steps(pairs: DataFrame, answers: Answers) -> DataFrame:
    """The final answer for each distinct (shop_id, request_date) of ``pairs``.

    Only a 401 leads to a token request, and only a token to a second data
    request, whose answer is final. If the token request isn't answered, neither
    is the pair; if it brings no token, the 401 is final. A pair that failed or
    timed out leaves the others alone. Status and body are NULL without an answer.
    """
    def ask(requests: DataFrame, endpoint: str, auth_header) -> DataFrame:
        return cut_lineage(answers(requests.select(*PAIR, F.lit(endpoint).alias("endpoint"), auth_header.cast("string").alias("auth_header"))))

    first = ask(pairs.select(*PAIR).distinct(), "out_of_stock", F.lit(None))
    logins = ask(first.where(F.col("http_status") == 401), "auth", F.lit(None)).withColumn("token", text_field(F.col("body"), "access_token"))
    again = ask(logins.where(F.col("http_status").isNotNull() & F.col("token").isNotNull()), "out_of_stock",
                F.concat(F.lit("JWT "), F.col("token")))
    reply = ["answered_at", "http_status", "body"]
    lost = logins.where(F.col("http_status").isNull())
    second = again.unionByName(lost.drop("token")).select(*PAIR, F.struct(*reply).alias("second"))
    final = F.coalesce("second", F.struct(*reply))
    return (first.join(second, PAIR, "left")
            .select(*PAIR, F.coalesce(final["answered_at"], "answered_at", F.current_timestamp()).alias("fetched_at"),
                    final["http_status"].alias("http_status"), F.when(final["http_status"].isNotNull(), final["body"]).alias("body")))


def number_responses(fetched: DataFrame, after: int = 0) -> DataFrame:
    """Fetched answers in the layout of ``stock_feed``, with unique ids from ``after`` + 1 on, in order of fetching."""
    return (assign_keys(fetched, ["fetched_at", *PAIR], after, "response_id")
            .select("response_id", *PAIR, "fetched_at", "http_status", "body"))


def fetch_responses(requests_df: DataFrame, make_transport: Callable[[], object], tasks: int = 8, after: int = 0) -> DataFrame:
    """Raw responses of the live API for every (shop_id, request_date) row."""
    return number_responses(fetch_in_steps(requests_df, over_http(make_transport, tasks)), after)


def request_dates(spark: SparkSession, shops: list[int], dates: list[dt.date] | None = None,
                  run_date: dt.date | None = None) -> DataFrame:
    """Requests for the listed dates (a backfill), else for the run date, else for today (UTC)."""
    if not dates:
        dates = [run_date or dt.datetime.now(dt.timezone.utc).date()]
    return spark.createDataFrame([(s, d) for s in shops for d in dates], "shop_id bigint, request_date date")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests that failed: a second 401 or any status other than 200 and 404 (timeouts are reported apart)."""
    return (responses.where(F.col("http_status").isNotNull() & ~F.col("http_status").isin(200, 404))
            .select("shop_id", "request_date", "http_status"))


FETCHED_RESPONSES_SQL = r"""
WITH first_call AS (
  SELECT shop_id, request_date, endpoint, auth_header, http_status, body FROM feed_call
  QUALIFY row_number() OVER (PARTITION BY shop_id, request_date, endpoint, auth_header ORDER BY call_id) = 1),
pairs AS (SELECT DISTINCT shop_id, request_date FROM feed_call WHERE endpoint = 'out_of_stock'),
asked AS (
  SELECT p.shop_id, p.request_date, d.http_status, d.body, a.http_status AS auth_status,
         CASE WHEN json_valid(a.body) AND json_type(a.body, '$.access_token') = 'VARCHAR' THEN json_extract_string(a.body, '$.access_token') END AS token
  FROM pairs p
  LEFT JOIN first_call d ON d.shop_id = p.shop_id AND d.request_date = p.request_date AND d.endpoint = 'out_of_stock' AND d.auth_header IS NULL
  LEFT JOIN first_call a ON a.shop_id = p.shop_id AND a.request_date = p.request_date AND a.endpoint = 'auth' AND a.auth_header IS NULL)
SELECT q.shop_id, q.request_date,
       CASE WHEN q.http_status IS DISTINCT FROM 401 THEN q.http_status WHEN q.auth_status IS NULL THEN NULL
            WHEN q.token IS NULL THEN 401 ELSE r.http_status END AS http_status,
       CASE WHEN q.http_status IS DISTINCT FROM 401 THEN q.body WHEN q.auth_status IS NULL THEN NULL
            WHEN q.token IS NULL THEN q.body ELSE r.body END AS body
FROM asked q LEFT JOIN first_call r
  ON r.shop_id = q.shop_id AND r.request_date = q.request_date AND r.endpoint = 'out_of_stock' AND r.auth_header = 'JWT ' || q.token
"""
"""Final status and body per pair that ``stock_feed_http_fetch`` returns."""
