"""HTTP response status checks."""

from pyspark.sql import Column


def request_failed(http_status: Column) -> Column:
    """Return whether the response is missing or has a 4xx or 5xx status; never null."""
    return http_status.isNull() | http_status.between(400, 599)
