"""Transports for the weather service.

A transport takes rows with a `location_id` and a `request` struct of query parameters. It returns
the same rows with `http_status` and `body` in place of the request.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import requests
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.schemas import HOURLY_MEASURES
from meteoseries.sources.remote import Response, Sender, require_web_address, send_each

Transport = Callable[[DataFrame], DataFrame]


def build_weather_requests(
    locations: DataFrame, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a request for the hourly measures in UTC for each row that has both coordinates.

    `date_columns` are sent as query parameters and kept in the output. Without them, responses start from today.
    """
    query_params = F.struct(
        "latitude",
        "longitude",
        F.lit(",".join(HOURLY_MEASURES)).alias("hourly"),
        F.lit("UTC").alias("timezone"),
        *date_columns,
    )
    valid_locations = locations.dropna(subset=["latitude", "longitude"])
    return valid_locations.select(
        "location_id",
        "latitude",
        "longitude",
        *date_columns,
        query_params.alias("request"),
    )


@dataclass(frozen=True)
class HttpTransport:
    """Sends one GET request to `url` per row. A timeout or connection error gives a null response for that row only."""

    url: str
    timeout_seconds: float = 30
    concurrency: int = 8
    open_session: Callable[[], requests.Session] = requests.Session

    def __post_init__(self):
        require_web_address(self.url)

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        return send_each(requests_df, self.connect, self.concurrency)

    @contextmanager
    def connect(self) -> Iterator[Sender]:
        with self.open_session() as session:

            def send_request(query_params: dict) -> Response:
                try:
                    response = session.get(
                        self.url, params=query_params, timeout=self.timeout_seconds
                    )
                except requests.RequestException:
                    return None, None
                return response.status_code, response.text

            yield send_request


@dataclass(frozen=True)
class ReplayTransport:
    """Replays each location's latest saved payload. A location without one is treated as a timeout."""

    payloads: DataFrame

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        latest_response = F.max_by(
            F.struct("http_status", "body"), F.struct("fetched_at", "payload_id")
        )
        latest_df = self.payloads.groupBy("location_id").agg(
            latest_response.alias("response")
        )
        responses_df = latest_df.select("location_id", "response.*").filter(
            F.col("http_status").isNotNull()
        )
        return requests_df.drop("request").join(responses_df, "location_id", "left")
