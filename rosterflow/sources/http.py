"""Execute a DataFrame of HTTP requests on the executors."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.session import get_shuffle_partitions

RESPONSE_SCHEMA = (
    "request_id bigint, run_id bigint, url string, status int, body string"
)
LIVE_REQUESTS_PER_SECOND = 1.0
LIVE_TIMEOUT_SECONDS = 10.0

# A transport opens one connection per task. The connection takes a request row and returns a status and
# body, or raises OSError if there is no response.
Connection = Callable[[dict], tuple[int, str | None]]
Transport = Callable[[], AbstractContextManager[Connection]]


@dataclass(frozen=True)
class Endpoint:
    """The API client used by the producer.

    ``requests_per_second`` is the rate limit across all tasks; None disables throttling. ``context`` must
    have at most one row per ``request_id``; its columns are passed to the transport with the request.
    """

    transport: Transport
    requests_per_second: float | None = None
    context: DataFrame | None = None

    @classmethod
    def live(
        cls,
        requests_per_second: float | None = LIVE_REQUESTS_PER_SECOND,
        timeout_seconds: float = LIVE_TIMEOUT_SECONDS,
    ) -> "Endpoint":
        """Create an endpoint that makes real HTTP calls. Requires ``requests`` on the executors."""
        return cls(partial(_open_http_connection, timeout_seconds), requests_per_second)

    @classmethod
    def recorded(
        cls, responses: DataFrame, requests_per_second: float | None = None
    ) -> "Endpoint":
        """Create an endpoint that replays recorded ``responses`` without network access."""
        recorded_responses = (
            responses.filter("status IS NOT NULL")
            .select("request_id", "status", "body")
            .distinct()
        )
        return cls(
            partial(nullcontext, _get_recorded_response),
            requests_per_second,
            recorded_responses,
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send one GET request per row of ``request_id``, ``run_id`` and ``url``, without retries.

        Adds ``status`` and ``body``; both are null after a transport failure. The result is lazy and
        every action resends the requests, so materialize it before use.
        """
        spark = requests.sparkSession
        # Requests are small but slow to execute, so input size is a poor basis for partitioning.
        requests = requests.select("request_id", "run_id", "url").repartition(
            get_shuffle_partitions(spark), "request_id"
        )
        if self.context is not None:
            requests = requests.join(self.context, "request_id", "left")
        pause = 0.0
        if self.requests_per_second:
            num_partitions = min(
                math.ceil(self.requests_per_second),
                spark.sparkContext.defaultParallelism,
            )
            requests = requests.repartition(num_partitions)
            pause = num_partitions / self.requests_per_second
        return requests.mapInArrow(
            partial(_fetch_partition, self.transport, pause), RESPONSE_SCHEMA
        )


def _fetch_partition(
    transport: Transport, pause: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_request_time = time.monotonic()
    with transport() as send_request:
        for batch in batches:
            statuses, bodies = [], []
            for request in batch.to_pylist():
                if pause:
                    time.sleep(max(0.0, next_request_time - time.monotonic()))
                    next_request_time = time.monotonic() + pause
                try:
                    status, body = send_request(request)
                except OSError:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
            responses = batch.select(["request_id", "run_id", "url"])
            responses = responses.append_column(
                "status", pa.array(statuses, pa.int32())
            )
            yield responses.append_column("body", pa.array(bodies, pa.string()))


@contextmanager
def _open_http_connection(timeout_seconds: float) -> Iterator[Connection]:
    import requests

    with requests.Session() as session:

        def send_request(request: dict) -> tuple[int, str]:
            response = session.get(request["url"], timeout=timeout_seconds)
            return response.status_code, response.text

        yield send_request


def _get_recorded_response(request: dict) -> tuple[int, str | None]:
    if request["status"] is None:
        raise ConnectionError("No answer was recorded for this request.")
    return request["status"], request["body"]
