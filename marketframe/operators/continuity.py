"""Checks of stored histories against time: holes between bars, and coarse bars against finer ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe import schemas
from marketframe.functions.columns import TIMEFRAME_MILLIS

PRICES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def _after(time: str, steps: str) -> Column:
    """``time`` plus ``steps`` bars of the row's timeframe."""
    return F.expr(f"if(timeframe = '1M', {time} + make_ym_interval(0, int({steps})),"
                  f" timestamp_micros(unix_micros({time}) + ({steps}) * step))")


def missing_stretches(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Holes inside stored histories: one row per two neighbouring bars with bars missing between them.

    After each bar the next is due one timeframe later. Columns:
    ``market_pair_id, symbol, timeframe, first_missing, last_missing,
    missing_bars, start_ms, end_ms``. Neighbours are found within each month,
    then across months from one row per month, so a pair with a long minute
    history is not sorted in one task.
    """
    series = ["market_pair_id", "timeframe"]
    times = (bars.where(F.col("timeframe").isin(list(schemas.TIMEFRAMES))).select(*schemas.BAR_KEY).distinct()
             .withColumn("month", F.trunc("open_time", "month")))
    within = times.withColumn("next", F.lead("open_time").over(Window.partitionBy(*series, "month").orderBy("open_time")))
    starts = times.groupBy(*series, "month").agg(F.min("open_time").alias("first"))
    later = starts.select(*series, "month", F.lead("first").over(Window.partitionBy(*series).orderBy("month")).alias("later"))
    micros = F.create_map(*[F.lit(x) for code, ms in TIMEFRAME_MILLIS.items() for x in (code, ms * 1000)])
    both = (within.join(later, [*series, "month"]).withColumn("next", F.coalesce("next", "later"))
            .where("next is not null").withColumn("step", micros[F.col("timeframe")]))
    months = "(12 * (year(next) - year(open_time)) + month(next) - month(open_time))"
    due = F.expr(f"if(timeframe = '1M', {months} - int(open_time + make_ym_interval(0, int({months})) >= next),"
                 " (unix_micros(next) - unix_micros(open_time) - 1) div step)")
    holes = (both.withColumn("missing_bars", due.cast("bigint")).where("missing_bars > 0")
             .withColumns({"first_missing": _after("open_time", "1"), "last_missing": _after("open_time", "missing_bars")}))
    names = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return holes.join(names, "market_pair_id", "left").select(
        "market_pair_id", "symbol", "timeframe", "first_missing", "last_missing", "missing_bars",
        F.unix_millis("first_missing").alias("start_ms"), F.unix_millis("last_missing").alias("end_ms"))


def reconcile_timeframes(bars: DataFrame) -> DataFrame:
    """Compare daily bars with 4-hour ones, and weekly and monthly bars with daily ones.

    Columns: ``market_pair_id, timeframe, open_time, found_bars, expected_bars,
    differing``; the last names the values that finer bars do not add up to.
    Of copies of a bar the one with the lowest id counts. A coarse bar meets
    finer ones through the one or two calendar slots of its length that it
    touches, so the join stays an equality join spread over pairs and slots.
    """
    kept = (bars.where(F.col("timeframe").isin("4h", "1d", "1w", "1M")).groupBy(*schemas.BAR_KEY)
            .agg(*[F.min_by(c, "id").alias(c) for c in PRICES]))

    def slot(timeframe: str, time: str) -> str:
        day = f"unix_date(to_date({time}))"
        return f"case {timeframe} when '1d' then {day} when '1w' then {day} div 7 else unix_date(trunc({time}, 'month')) end"

    length = F.expr("case timeframe when '1d' then open_time + interval 1 day when '1w' then open_time + interval 7 days"
                    " else open_time + interval 1 month end")
    coarse = (kept.where("timeframe <> '4h'").withColumn("until", length)
              .withColumn("slot", F.explode(F.array_distinct(F.array(
                  F.expr(slot("timeframe", "open_time")), F.expr(slot("timeframe", "(until - interval 1 microsecond)")))))))
    finer = (kept.where("timeframe in ('4h', '1d')")
             .withColumn("whole", F.explode(F.expr("if(timeframe = '4h', array('1d'), array('1w', '1M'))")))
             .select("market_pair_id", F.col("whole").alias("timeframe"), F.expr(slot("whole", "open_time")).alias("slot"),
                     F.col("open_time").alias("at"), *[F.col(c).alias(f"fine_{c}") for c in PRICES]))
    met = coarse.join(finer, ["market_pair_id", "timeframe", "slot"]).where("at >= open_time and at < until")
    summed = met.groupBy(*schemas.BAR_KEY, *PRICES).agg(
        F.count("*").alias("found_bars"), F.min_by("fine_open_price", "at").alias("open"), F.max("fine_high_price").alias("high"),
        F.min("fine_low_price").alias("low"), F.max_by("fine_close_price", "at").alias("close"), F.sum("fine_volume").alias("total"))
    against = zip(("open", "high", "low", "close", "volume"), PRICES, ("open", "high", "low", "close", "total"), strict=True)
    differing = F.array_compact(F.array(*[F.when(~F.col(own).eqNullSafe(F.col(fine)), F.lit(name)) for name, own, fine in against]))
    expected = F.expr("bigint(case timeframe when '1d' then 6 when '1w' then 7 else day(last_day(open_time)) end)")
    return summed.select(*schemas.BAR_KEY, "found_bars", expected.alias("expected_bars"), differing.alias("differing"))
