"""Streaming job that maintains current exchange rates from API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.cleaning import clean_without_dedup
from martwright.operators.relational import latest_per_key
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.snapshots import SnapshotStore
from martwright.sources.rates import parse_rate_history
from martwright.streaming.runner import StreamRunner

CURRENT_RATES = "current_rates"


def start_current_rates(
    payloads: DataFrame,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Upsert each currency's latest valid rate into `CURRENT_RATES`, ignoring failed API calls."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        fetched_df = parse_rate_history(batch_df).filter("NOT is_fallback")
        valid_df = clean_without_dedup(
            fetched_df, settings.rules("exchange_rates")
        ).select("currency_code", "rate_to_usd", "fetch_id", "fetched_at")
        state = store.latest()
        combined_df = state.read(CURRENT_RATES, like=valid_df).unionByName(valid_df)
        state.replace(
            CURRENT_RATES,
            latest_per_key(combined_df, ["currency_code"], ["fetched_at", "fetch_id"]),
        )
        state.commit(batch_id)

    return runner.for_each_batch(payloads, upsert)
