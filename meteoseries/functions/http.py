"""Error classification for stored HTTP responses, based on the `http_status` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"


def transport_error() -> Column:
    """Return the error code for a failed request, whose body is unusable, or null if the request succeeded."""
    status = F.col("http_status")
    return F.when(status.isNull(), NO_RESPONSE).when(status >= 400, HTTP_ERROR)
