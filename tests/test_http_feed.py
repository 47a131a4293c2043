"""The API fetch job, played back against a transport that answers from a fixed script."""

import datetime as dt

import pytest
from reelstat.sources import http_feed


def scripted_transport():
    # Responses made up for the test: shop 1 needs a token, shop 2 is not found, shop 3 errors,
    # shop 4 times out, shop 5 is refused twice.
    class Scripted:
        def __init__(self):
            self.tokens = 0

        def token(self):
            self.tokens += 1
            return f"t{self.tokens}"

        def get(self, shop_id, date, token):
            if shop_id == 1:
                if token is None:
                    return 401, "Unauthorized"
                return 200, '[{"product_id": 9, "date": "%s"}]' % date
            if shop_id == 2:
                return 404, "Not found"
            if shop_id == 3:
                return 500, "Server error"
            if shop_id == 4:
                raise http_feed.FeedTimeout("slow")
            return 401, "Unauthorized"
    return Scripted()


def test_run_date_default(spark):
    rows = http_feed.request_dates(spark, [7], run_date=dt.date(2024, 2, 29)).collect()
    assert [(r.shop_id, r.request_date) for r in rows] == [(7, dt.date(2024, 2, 29))]


def test_each_pair_fails_alone(spark):
    # API calls made up for the test: each shop asks for one day and is refused at first.
    day, at = dt.date(2024, 6, 1), dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)
    tokens = {1: (200, '{"access_token": "a"}'), 2: (None, None), 3: (500, "down"), 4: (200, '{"access_token": 7}'),
              5: (200, '{"access_token": "e"} and more'), 6: (200, '{"access_token": "f"}'), 7: (200, "['access_token']")}
    calls = [(0, 1, day, "out_of_stock", "JWT a", at, 200, "late answer"), (40, 1, day, "out_of_stock", "JWT a", at, 404, "repeated by hand")]
    for shop, (status, body) in tokens.items():
        calls += [(2 * shop + 1, shop, day, "out_of_stock", None, at, 401, "refused"), (2 * shop + 2, shop, day, "auth", None, at, status, body)]
    df = spark.createDataFrame(calls, "call_id long, shop_id long, request_date date, endpoint string, auth_header string, "
                                      "answered_at timestamp, http_status int, body string")
    found = http_feed.fetch_in_steps(df, http_feed.from_recording(df)).collect()
    assert {r.shop_id: (r.http_status, r.body) for r in found} == {
        1: (200, "late answer"), 2: (None, None), 3: (401, "refused"), 4: (401, "refused"), 5: (401, "refused"), 6: (None, None), 7: (401, "refused")}


def test_live_token_failures_stay_with_their_pair(spark):
    # Answers made up for the test: shop 1's token request is refused and shop 2's isn't answered.
    class Flaky:
        def __init__(self):
            self.shop = None

        def get(self, shop_id, date, token):
            self.shop = shop_id
            return (401, "Unauthorized") if shop_id < 3 else (200, "[]")

        def token(self):
            raise http_feed.TokenRefused(403, "locked") if self.shop == 1 else http_feed.FeedTimeout("slow")

    requests = http_feed.request_dates(spark, [1], [dt.date(2024, 6, 1)])
    assert http_feed.fetch_responses(requests, Flaky, tasks=1).first().http_status is None
    both = http_feed.request_dates(spark, [3, 4], [dt.date(2024, 6, 1)])
    assert [r.http_status for r in http_feed.fetch_responses(requests.union(both), Flaky, tasks=1).orderBy("shop_id").collect()] == [None, 200, 200]
