"""Cleaning of landed vendor bars: NaN to NULL, trading dates, sanity rules.

All steps are narrow (no shuffle): they fuse into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import trading_date
from ..functions.numbers import nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
MEASURE_COLUMNS = PRICE_COLUMNS + ("volume",)
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
               "run_id", "fetched_at")

# Reject reasons, in the order they are tested.
# What the raw price table's types hold: decimal(18,6) prices, decimal(38,0) volumes.
MAX_SYMBOL = 16
PRICE_LIMIT = 10 ** 12
VOLUME_LIMIT = 1e38
REJECT_REASONS = ("close_missing", "high_low_missing", "high_below_low",
                  "volume_missing", "volume_negative")


def nulled_nan(df: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Turn NaN into NULL in the given float columns (those present)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def bar_sanity(high: Column | str = "high", low: Column | str = "low",
               volume: Column | str = "volume") -> Column:
    """``low <= high`` and ``volume >= 0``, false when any of them is NULL."""
    h = F.col(high) if isinstance(high, str) else high
    lo = F.col(low) if isinstance(low, str) else low
    v = F.col(volume) if isinstance(volume, str) else volume
    return F.coalesce((lo <= h) & (v >= 0), F.lit(False))


def reject_reason() -> Column:
    """The first cleaning rule a (NaN-free) bar breaks, or NULL when it is kept."""
    return (F.when(F.col("close").isNull(), REJECT_REASONS[0])
            .when(F.col("high").isNull() | F.col("low").isNull(), REJECT_REASONS[1])
            .when(F.col("high") < F.col("low"), REJECT_REASONS[2])
            .when(F.col("volume").isNull(), REJECT_REASONS[3])
            .when(F.col("volume") < 0, REJECT_REASONS[4]))


def valid_bars(vendor_bars: DataFrame) -> DataFrame:
    """Every vendor row, NaN nulled, flagged with ``keep`` by the bar sanity rule alone."""
    df = nulled_nan(vendor_bars)
    return df.select("symbol", "bar_date", "open", "high", "low", "close", "volume",
                     "fetched_at", bar_sanity().alias("keep"))


def clean_bars(vendor_bars: DataFrame) -> DataFrame:
    """Load-ready bars: trading date parsed, NaN nulled, rows failing the rules dropped.

    A row stays when close is present, high and low are present with
    ``low <= high`` and volume is present and non-negative.  Open and adjusted
    close may stay NULL; close is not range-checked.  Repeated rows stay.
    """
    df = nulled_nan(vendor_bars)
    kept = df.filter(F.col("close").isNotNull() & bar_sanity())
    return kept.select("symbol", trading_date("bar_date").alias("date"), "open", "high", "low",
                       "close", "adj_close", "volume", "run_id", "fetched_at")


def measurable_bars(clean: DataFrame) -> DataFrame:
    """Clean bars whose high, low, close and volume fit the raw price table's types.

    Applied before the newest delivery is chosen, so that a senseless new close never erases a good
    older one.  Open and adjusted close may be missing, so one that doesn't fit is stored as NULL; NULL keys
    stay for the data tests to find.
    """
    fits = F.abs("volume") < VOLUME_LIMIT
    for price in ("high", "low", "close"):
        fits = fits & (F.abs(price) < PRICE_LIMIT)
    return clean.filter(fits)


def refusal() -> Column:
    """The first rule of the raw price table's contract that a clean bar breaks, or NULL when it is storable."""
    too_big = F.lit(False)
    for price in PRICE_COLUMNS:
        too_big = too_big | F.coalesce(F.abs(price) >= PRICE_LIMIT, F.lit(False))
    return (F.when(F.col("date").isNull(), "date_not_null")
            .when(F.col("symbol").isNull(), "symbol_not_null")
            .when(F.char_length("symbol") > MAX_SYMBOL, "symbol_max_16")
            .when(too_big, "price_range")
            .when(F.abs("volume") >= VOLUME_LIMIT, "volume_range"))


def storable_bars(clean: DataFrame) -> DataFrame:
    """Clean bars that the raw price table can hold: keys present and short, values in range.

    Loads apply it before they choose the newest delivery, so a bad new row never replaces a
    good older one.  ``quarantined_bars`` keeps the refused rows.
    """
    return clean.filter(refusal().isNull())


def quarantined_bars(vendor_bars: DataFrame) -> DataFrame:
    """Every landed bar that loads refuse, as landed, with its reason and whether it was made good.

    ``resolved`` is true if a storable bar of the same symbol and date was fetched later.  Copies of one
    bar all stay.  The join sees refused rows and, of the others, the latest fetch per symbol and date.
    """
    landed = F.struct(*vendor_bars.columns).alias("landed")
    judged = nulled_nan(vendor_bars.withColumn("landed", landed)).withColumn("date", trading_date("bar_date"))
    judged = judged.withColumn("reason", F.coalesce(reject_reason(), refusal()))
    good = judged.filter("reason is null").groupBy("symbol", "date").agg(F.max("fetched_at").alias("last_good"))
    refused = judged.filter("reason is not null").select("landed", "reason", "symbol", "date")
    return refused.join(good, ["symbol", "date"], "left").select(
        "landed.*", "reason", F.coalesce(F.col("last_good") > F.col("landed.fetched_at"), F.lit(False)).alias("resolved"))


def clean_bars_with_order(vendor_bars: DataFrame) -> DataFrame:
    """``clean_bars`` plus the vendor date text, which breaks ties between deliveries."""
    df = nulled_nan(vendor_bars)
    kept = df.filter(F.col("close").isNotNull() & bar_sanity())
    return kept.select("symbol", trading_date("bar_date").alias("date"), "open", "high", "low",
                       "close", "adj_close", "volume", "run_id", "fetched_at", "bar_date")


def bar_rejects(vendor_bars: DataFrame) -> DataFrame:
    """Quarantine report: each dropped row with the first rule it breaks."""
    df = nulled_nan(vendor_bars)
    return (df.select("symbol", "bar_date", "run_id", "fetched_at", reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def trading_dates(vendor_bars: DataFrame) -> DataFrame:
    """Each distinct vendor date text with its trading date."""
    return (vendor_bars.select("bar_date").distinct()
            .select("bar_date", trading_date("bar_date").alias("date")))
