"""Exchange-rate preparation, the rate-key guard and the exact-day lookup side.

Rates are keyed by (UTC day, currency): their size is bounded by the calendar
and the number of currencies, not by order volume.  The guard's one
aggregation job also measures the number of keys, and the lookup side is
broadcast only when that measured count is under ``BROADCAST_MAX_KEYS``;
above it the join is left to the planner (sort-merge, with AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import normalize_currency, parse_day, parse_double
from ordersmith.schemas import EXCHANGE_RATES
from ordersmith.sources.raw import require_columns

# About 40 bytes per key: 2 million keys stay under 100 MB per executor.
BROADCAST_MAX_KEYS = 2_000_000
GUARD_SAMPLE_KEYS = 5


class DuplicateRateKeysError(ValueError):
    """Two usable rates share a (day, currency) key."""


def usable_rates(raw: DataFrame, *keep: str) -> DataFrame:
    """Rows with an instant date, a non-empty currency and a rate above 0 (keys may repeat), and columns to ``keep``."""
    require_columns(raw, EXCHANGE_RATES)
    parsed = raw.select(
        parse_day(F.col("date")).alias("rate_date"),
        normalize_currency(F.col("currency")).alias("currency_key"),
        parse_double(F.col("rate_to_usd")).alias("rate"),
        *keep,
    )
    return parsed.filter(
        F.col("rate_date").isNotNull()
        & F.col("currency_key").isNotNull()
        & (F.col("currency_key") != F.lit(""))
        & F.col("rate").isNotNull()
        & (F.col("rate") > 0)
    )


def rate_key_guard(raw: DataFrame) -> DataFrame:
    """Keys held by more than one usable rate, with their count ``n``."""
    return (
        usable_rates(raw).groupBy("rate_date", "currency_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_rate_keys(raw: DataFrame) -> int:
    """Fail naming up to five repeated keys in sorted order; else return the key count."""
    keyed = usable_rates(raw).groupBy("rate_date", "currency_key").agg(F.count(F.lit(1)).alias("n"))
    stats = keyed.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("repeated"),
    ).first()
    if stats["repeated"]:
        sample = (
            keyed.filter(F.col("n") > 1).orderBy("rate_date", "currency_key")
            .limit(GUARD_SAMPLE_KEYS).collect()
        )
        names = [{"rate_date": str(r["rate_date"]), "currency_key": r["currency_key"]} for r in sample]
        raise DuplicateRateKeysError(
            f"Duplicate exchange-rate keys ({stats['repeated']} keys): {names}"
        )
    return int(stats["keys"])


def valid_rates(raw: DataFrame, check: bool = True) -> DataFrame:
    """Usable daily rates, unique per (rate_date, currency_key); fails on repeated keys."""
    if check:
        check_rate_keys(raw)
    return usable_rates(raw)


def lookup_side(raw: DataFrame) -> DataFrame:
    """Checked rates ready to join on (``_day``, ``_cur``), broadcast when the key count allows."""
    n_keys = check_rate_keys(raw)
    side = usable_rates(raw).select(
        F.col("rate_date").alias("_day"), F.col("currency_key").alias("_cur"), F.col("rate").alias("_rate")
    )
    return F.broadcast(side) if n_keys <= BROADCAST_MAX_KEYS else side
