"""Parse exchange rates from the logged responses of a rate service.

`rate_to_usd` is in currency units per US dollar. A response is valid if its status is below 400
and its body is a JSON object with a non-empty `conversion_rates` object. Any other response is
replaced by the full set of fallback rates, which are never mixed with rates from the service.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import constant_map
from martwright.functions.parsing import to_number
from martwright.schemas import RATE_PAYLOAD_SCHEMA
from martwright.settings import FALLBACK_RATES
from martwright.sources.documents import parse_json


def log_rate_call(
    spark: SparkSession, url: str, log_path: str, timeout: float = 10
) -> None:
    """Call the rate service once and append the result to a Parquet log, even on failure."""
    now = datetime.now(UTC)
    try:
        with urlopen(url, timeout=timeout) as response:
            status, body = response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        status, body = error.code, None
    except (OSError, HTTPException):
        status, body = None, None
    record = (int(now.timestamp() * 1e6), now.replace(tzinfo=None), status, body)
    spark.createDataFrame([record], RATE_PAYLOAD_SCHEMA).write.parquet(
        log_path, "append"
    )


def parse_rate_history(
    payloads: DataFrame, fallback: Mapping[str, float] = FALLBACK_RATES
) -> DataFrame:
    """Return one row per response and currency. Non-numeric rates become null."""
    return _parse_rates(payloads, fallback, ["fetch_id", "fetched_at"])


def get_latest_rates(
    payloads: DataFrame, fallback: Mapping[str, float] = FALLBACK_RATES
) -> DataFrame:
    """Return the latest response's rates, or the fallback rates if it is invalid or missing."""
    response = F.max_by(
        F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")
    )
    return _parse_rates(
        payloads.agg(response.alias("latest")).select("latest.*"), fallback, []
    )


def _parse_rates(
    responses: DataFrame, fallback: Mapping[str, float], keys: list[str]
) -> DataFrame:
    body = parse_json(F.col("body"), "struct<conversion_rates: map<string, string>>")
    response_rates = F.when(F.col("http_status") < 400, body["conversion_rates"])
    is_fallback = ~F.coalesce(F.size("answered") > 0, F.lit(False))
    fallback_map = constant_map({code: repr(rate) for code, rate in fallback.items()})
    rates = F.when(is_fallback, fallback_map).otherwise(F.col("answered"))
    return (
        responses.withColumn("answered", response_rates)
        .select(
            *keys,
            is_fallback.alias("is_fallback"),
            F.posexplode(rates).alias("position", "currency_code", "text"),
        )
        .groupBy(*keys, "currency_code", "is_fallback")
        .agg(F.max_by(to_number(F.col("text")), "position").alias("rate_to_usd"))
        .select(*keys, "currency_code", "rate_to_usd", "is_fallback")
    )
