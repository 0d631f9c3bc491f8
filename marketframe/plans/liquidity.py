"""Traded volume of assets over all their quotes and exchanges, in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.functions.columns import as_date, midnight, time_id_key, ts_lit, utc_day
from marketframe.operators.aggregates import VOLUME_SINCE
from marketframe.operators.filters import filter_timeframe


def asset_rates(daily: DataFrame, times: DataFrame, unit: str = "BTC") -> DataFrame:
    """``asset, open_time, rate``: what one unit of each asset in ``times`` was last worth in ``unit``.

    The asset's latest daily close in ``unit`` at or before the time counts; without
    any, one over the latest close of ``unit`` in that asset. Rates are looked up for
    the distinct times of an asset, a number bounded by the calendar.
    """
    closes = daily.where("close_price > 0")
    order = time_id_key("open_time", "id", id_descending=True)
    direct = closes.where(F.col("quote") == unit).select(F.col("base").alias("asset"), "open_time", "close_price", F.lit("direct").alias("way"), order.alias("o"))
    inverse = closes.where(F.col("base") == unit).select(F.col("quote").alias("asset"), "open_time", "close_price", F.lit("inverse").alias("way"), order.alias("o"))
    known = (direct.union(inverse).groupBy("asset", "open_time")
             .agg(*[F.max_by(F.when(F.col("way") == way, F.col("close_price").cast("double")), F.when(F.col("way") == way, F.col("o"))).alias(way) for way in ("direct", "inverse")]))
    so_far = Window.partitionBy("asset").orderBy("open_time").rowsBetween(Window.unboundedPreceding, 0)
    at = times.distinct().join(known, ["asset", "open_time"], "full")
    rate = F.coalesce(F.last("direct", True).over(so_far), 1 / F.last("inverse", True).over(so_far))
    return at.select("asset", "open_time", F.when(F.col("asset") == unit, 1.0).otherwise(rate).alias("rate"))


def asset_liquidity(bars: DataFrame, pairs: DataFrame, currencies: DataFrame, since=VOLUME_SINCE, unit: str = "BTC") -> DataFrame:
    """Assets by mean daily volume in ``unit``: ``rank, asset, avg_btc_volume, priced_days, unpriced_bars``.

    Currencies sharing a symbol are one asset. Of bars stored more than once under one
    exchange, symbol and time the lowest id counts. A day's volume is the sum over all
    bars that a rate is known for; assets with none have no average and no rank.
    """
    names = currencies.select("id", F.col("symbol").alias("asset"))
    known = (pairs.select(F.col("id").alias("market_pair_id"), "exchange_id", "symbol", "base_currency_id", "quote_currency_id")
             .join(names.toDF("base_currency_id", "base"), "base_currency_id").join(names.toDF("quote_currency_id", "quote"), "quote_currency_id"))
    daily = filter_timeframe(bars, "1d").select("market_pair_id", "id", "open_time", "close_price", "volume").join(known, "market_pair_id")
    once = daily.groupBy("exchange_id", "symbol", "open_time").agg(*[F.min_by(c, "id").alias(c) for c in ("base", "quote", "close_price", "volume")], F.min("id").alias("id"))
    traded = once.where(F.col("open_time") >= ts_lit(midnight(as_date(since))))
    rates = asset_rates(once, traded.select(F.col("quote").alias("asset"), "open_time"), unit)
    priced = traded.join(rates.withColumnRenamed("asset", "quote"), ["quote", "open_time"], "left")
    worth = F.col("volume").cast("double") * F.col("rate")
    days = priced.groupBy("base", utc_day("open_time").alias("day")).agg(F.sum(worth).alias("total"), F.count_if(F.col("rate").isNull()).alias("unpriced"))
    assets = days.groupBy(F.col("base").alias("asset")).agg(F.avg("total").alias("avg_btc_volume"), F.count("total").alias("priced_days"), F.sum("unpriced").alias("unpriced_bars"))
    # One row per asset is ranked, not the bars behind it.
    place = F.row_number().over(Window.orderBy(F.col("avg_btc_volume").desc_nulls_last(), "asset"))
    rank = F.when(F.col("avg_btc_volume").isNotNull(), place).cast("bigint").alias("rank")
    return assets.select(rank, "asset", "avg_btc_volume", "priced_days", "unpriced_bars")
