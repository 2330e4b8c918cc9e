"""Fetch pages from the supplier API on the executors.

Pagination is sequential because each page links to the next, so fetches are parallelized across
meters. Tasks only download; Spark validates and loads the stored responses afterwards.

The service is configured through the Spark session:

    spark.wattledger.service.root         for example https://api.supplier.example
    spark.wattledger.service.connections  maximum concurrent requests (default: 16)
"""

import json
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from wattledger.functions.addresses import SERVICE_ROOT

CONFIG_PREFIX = "spark.wattledger.service"
API_KEY_ENV_VAR = "WATTLEDGER_API_KEY"

# Takes a URL and returns the response body, or None if there was no response.
Transport = Callable[[str], str | None]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("meter_id", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("url", pa.string()),
        ("body", pa.string()),
    ]
)
_RESPONSE_SPARK_SCHEMA = "fetch_id bigint, meter_id bigint, fetched_at timestamp_ntz, url string, body string"
_PAGES_PER_BATCH = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def https_transport(retries: int = 5, timeout: float = 60.0) -> Transport:
    """Create a keep-alive HTTPS client that retries throttled or failed requests with backoff.

    The API key is sent as the basic authentication username. It is read from the executor's
    environment, so it never appears in a query plan, serialized task or table.
    """
    import requests

    if API_KEY_ENV_VAR not in os.environ:
        raise RuntimeError(f"set {API_KEY_ENV_VAR} in the environment of the executors")
    client = requests.Session()
    client.auth = (os.environ[API_KEY_ENV_VAR], "")
    retry_policy = requests.adapters.Retry(
        retries,
        backoff_factor=1.0,
        status_forcelist=(429, 500, 502, 503, 504),
        raise_on_status=False,
    )
    client.mount("https://", requests.adapters.HTTPAdapter(max_retries=retry_policy))

    def get(url: str) -> str | None:
        try:
            response = client.get(url, timeout=timeout, allow_redirects=False)
        except requests.RequestException:
            return None
        if response.status_code == 401:
            raise PermissionError(f"the service refused the key in {API_KEY_ENV_VAR}")
        return response.text

    return get


@dataclass(frozen=True)
class Service:
    """A supplier API client with a base URL, connection limit and per-task transport factory."""

    root: str = SERVICE_ROOT
    connections: int = 16
    connect: Callable[[], Transport] = https_transport

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Service":
        """Build a Service from the session config."""
        root = spark.conf.get(f"{CONFIG_PREFIX}.root", None)
        if not root or not root.startswith("https://"):
            raise ValueError(
                f"set {CONFIG_PREFIX}.root to the https:// address of the service"
            )
        return cls(
            root,
            int(spark.conf.get(f"{CONFIG_PREFIX}.connections", str(cls.connections))),
        )

    def fetch(self, requests_df: DataFrame, start_id: int = 1) -> DataFrame:
        """Fetch all pages for each (`meter_id`, `url`) and return one row per response.

        IDs begin at `start_id` and increase in pagination order. Every action on the result calls
        the API again, so write it once and read it back.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            transport = self.connect()
            responses = (
                {**request, "url": url, "body": body, "fetched_at": _utc_now()}
                for batch in batches
                for request in batch.to_pylist()
                for url, body in self._walk(transport, request["url"])
            )
            for chunk in batched(responses, _PAGES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), _RESPONSE_ARROW_SCHEMA)

        next_id = monotonically_increasing_id() + start_id
        return (
            requests_df.repartition(self.connections, "meter_id", "url")
            .select("meter_id", "url", next_id.alias("fetch_id"))
            .mapInArrow(fetch_partition, _RESPONSE_SPARK_SCHEMA)
            .select(next_id.alias("page_id"), "*")
        )

    def _walk(
        self, transport: Transport, url: str | None
    ) -> Iterator[tuple[str, str | None]]:
        """Follow `next` links, stopping at a cycle or, to protect the API key, an external URL."""
        visited = set()
        while (
            url and url not in visited and url.startswith(self.root.rstrip("/") + "/")
        ):
            visited.add(url)
            body = transport(url)
            yield url, body
            url = _parse_next_link(body)


def _parse_next_link(body: str | None) -> str | None:
    try:
        link = json.loads(body)["next"]
    except (ValueError, TypeError, KeyError):
        return None
    return link if isinstance(link, str) else None


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
