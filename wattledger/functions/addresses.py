"""URL builders for the supplier API's meter consumption endpoint."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, url_encode

from wattledger.functions.times import format_utc

SERVICE_ROOT = "https://api.supplier.example"


def request_path(meter_point: Column, meter_serial: Column) -> Column:
    """Build the endpoint path for a meter's readings; null if either argument is null."""
    return concat(
        lit("/v1/electricity-meter-points/"),
        meter_point,
        lit("/meters/"),
        meter_serial,
        lit("/consumption/"),
    )


def request_url(
    path: Column, root: str = SERVICE_ROOT, **period_params: Column
) -> Column:
    """Build the first-page URL, with optional UTC `period_from` and `period_to` parameters."""
    url = concat(lit(root.rstrip("/")), path)
    for separator, (name, timestamp) in zip("?&", period_params.items()):
        url = concat(url, lit(f"{separator}{name}="), url_encode(format_utc(timestamp)))
    return url
