"""Alert delivery: one JSON POST per alert upsert, sent with retries, outcomes kept.

Requests are built with Spark expressions. Sending runs in ``mapInPandas`` over
requests partitioned by alert key and sorted by batch within each task, so one
key's alerts go out in order while keys are spread over many tasks. The
transport, the clock and the token source are injected: the bearer token is
looked up at send time and never stored in a column.
"""

from __future__ import annotations

import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockpulse.functions.time import utc_date
from stockpulse.operators.stock import ON_HAND_KEY

ALERT_PATH = "/alerts/low-stock"
ALERT_FIELDS = [*ON_HAND_KEY, "on_hand", "min_stock", "shortfall", "severity", "detected_at"]


def alert_requests(changelog: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """One POST per alert upsert; withdrawals are not posted. Nulls are written, never omitted."""
    upserts = changelog.filter(F.col("change") == "upsert")
    body = F.to_json(F.struct(*[F.col(c) for c in ALERT_FIELDS[:-1]],
                              F.unix_millis("detected_at").alias("detected_at")),
                     {"ignoreNullFields": "false"})
    return upserts.select(batch_col, *ON_HAND_KEY, F.lit("POST").alias("method"), F.lit(ALERT_PATH).alias("path"),
                          F.lit("application/json").alias("content_type"), body.alias("body"))


@dataclass(frozen=True)
class RetryPolicy:
    """Retry server errors (status 500 and above) with jittered exponential backoff."""

    max_retries: int = 5
    base_backoff_s: float = 3.0
    max_backoff_s: float = 60.0
    connect_timeout_s: float = 30.0
    request_timeout_s: float = 30.0

    def backoff(self, attempt: int, rng: random.Random) -> float:
        cap = min(self.max_backoff_s, self.base_backoff_s * (2 ** (attempt - 1)))
        return rng.uniform(cap / 2, cap)


class HttpTransport:
    """Posts over HTTP(S); returns the status code, or 599 for a network failure."""

    def __init__(self, base_url: str, token_env: str | None = None):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env

    def __call__(self, method: str, path: str, content_type: str, body: str, timeout: float,
                 idempotency_key: str) -> int:
        headers = {"Content-Type": content_type, "Idempotency-Key": idempotency_key}
        if self.token_env:
            token = os.environ.get(self.token_env)
            if token:
                headers["Authorization"] = f"Bearer {token}"
        req = urllib.request.Request(self.base_url + path, data=body.encode("utf-8"), method=method,
                                     headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as exc:
            return exc.code
        except (urllib.error.URLError, TimeoutError, OSError):
            return 599


@dataclass
class Sender:
    """Sends the requests of one task in order, retrying, and reports one outcome per request."""

    transport: Callable[..., int]
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    sleep: Callable[[float], None] = time.sleep
    seed: int = 0

    def send_all(self, requests: pd.DataFrame, batch_col: str) -> pd.DataFrame:
        out = []
        for rec in requests.itertuples(index=False):
            key = "|".join(str(getattr(rec, c)) for c in ON_HAND_KEY)
            idem = f"{key}|{getattr(rec, batch_col)}"
            # Seeded by request, so waits don't depend on the order in which keys arrive.
            rng = random.Random(f"{self.seed}|{idem}")
            attempts, status, waited = 0, None, 0.0
            while True:
                attempts += 1
                status = self.transport(rec.method, rec.path, rec.content_type, rec.body,
                                        self.policy.request_timeout_s, idem)
                if status < 500 or attempts > self.policy.max_retries:
                    break
                pause = self.policy.backoff(attempts, rng)
                waited += pause
                self.sleep(pause)
            ok = 200 <= status < 300
            out.append({**{c: getattr(rec, c) for c in [batch_col, *ON_HAND_KEY]},
                        "attempts": attempts, "status": int(status), "delivered": ok,
                        "error": None if ok else f"HTTP {status} after {attempts} attempt(s)",
                        "backoff_s": float(waited)})
        return pd.DataFrame(out, columns=[batch_col, *ON_HAND_KEY, "attempts", "status", "delivered", "error",
                                          "backoff_s"])


def deliver(requests: DataFrame, sender: Sender, parallelism: int, batch_col: str = "batch_date") -> DataFrame:
    """Send every request; failures are reported as outcomes and later alerts still go out.

    At most ``parallelism`` tasks send at once. They get each key's requests in order, so they have
    nothing to sort however many there are.
    """
    schema = (f"{batch_col} {requests.schema[batch_col].dataType.simpleString()}, "
              + ", ".join(f"{c} string" for c in ON_HAND_KEY)
              + ", attempts int, status int, delivered boolean, error string, backoff_s double")
    request = F.struct(batch_col, *[c for c in requests.columns if c not in (batch_col, *ON_HAND_KEY)])
    keys = requests.groupBy(*ON_HAND_KEY).agg(F.sort_array(F.collect_list(request)).alias("requests"))
    ordered = keys.repartition(parallelism, *ON_HAND_KEY).select(*ON_HAND_KEY, F.inline("requests"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield sender.send_all(pdf, batch_col)

    return ordered.mapInPandas(run, schema)


MAX_ATTEMPTS = 6


def delivery_report(posts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per day of posting, alerts posted, retried, delivered, failed and still pending.

    An alert is delivered once any attempt got an answer of 200 to 299. It has failed if another
    answer below 500 came, which is never retried, or if all attempts are used up. Attempts count on
    the day of their post; copies of an attempt count once, and attempts of unknown posts don't count.
    """
    code = F.col("status_code")
    tried = attempts.dropDuplicates(["attempt_id"]).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(code.between(200, 299), F.lit(False))).alias("answered"),
        F.max(F.coalesce((code < 500) & ~code.between(200, 299), F.lit(False))).alias("refused"))
    n, answered, refused = (F.coalesce(c, F.lit(d)) for c, d in (("n", 0), ("answered", False), ("refused", False)))
    failed = ~answered & (refused | (n >= MAX_ATTEMPTS))
    total = lambda condition: F.count(F.when(condition, 1))
    return (posts.join(tried, "post_id", "left").groupBy(utc_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posted"), total(n > 1).alias("retried"), total(answered).alias("delivered"),
        total(failed).alias("failed"), total(~answered & ~failed).alias("pending")))


def alerts_to_resend(alerts: DataFrame, posts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts in force whose last post no attempt delivered, with that post.

    Refused, unanswered and never attempted posts are all undelivered. An alert never posted is left out.
    """
    last = posts.groupBy("warehouse_code", "sku").agg(F.max(F.struct("posted_at", "post_id")).getField("post_id").alias("last_post_id"))
    delivered = attempts.where(F.col("status_code").between(200, 299)).select(F.col("post_id").alias("last_post_id"))
    return (alerts.join(last, ["warehouse_code", "sku"]).join(delivered, "last_post_id", "left_anti")
            .select(*alerts.columns, "last_post_id"))
