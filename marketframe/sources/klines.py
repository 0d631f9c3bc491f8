"""Landed kline responses: rejects, klines and decoded bars.

A landed response is one row: the request envelope (symbol, timeframe, page
number, HTTP status, fetch time) and the raw body. A good body is a JSON
array of klines, each a positional array: 0 open time (epoch ms), 1-4 open,
high, low, close, 5 base-asset volume, 6 close time (epoch ms), 7
quote-asset volume, 8 trade count, then fields not read here.

Bodies are parsed with a declared schema (every field as text), so numbers
keep the digits they were sent with and each field is cast on its own. The
last kline of every response is either the still-open bar or the overlap
with the next page of a backward paging run; it is never a finished bar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.columns import epoch_ms_to_second, epoch_ms_to_time, time_id_key
from marketframe.operators.windows import drop_page_tail

ENVELOPE = ["response_id", "symbol", "timeframe", "page_no", "status", "fetched_at"]
VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]
DATA_TYPE = "OHLCV"
OK_STATUS = 200
# Kline positions read by the decoders.
OPEN_TIME, OPEN, HIGH, LOW, CLOSE, CLOSE_TIME, QUOTE_VOLUME = 0, 1, 2, 3, 4, 6, 7


def parsed_body() -> Column:
    """The body as ``array<array<string>>``; null when it is empty or the whole of it is not a JSON array.

    Numbers keep the digits they were sent with. The parser keeps those of whole
    numbers by itself, so only bodies with other bare numbers have these put in quotes
    first. An array that holds no klines is empty.
    """
    body = F.btrim("body", F.lit(" \t\r\n"))
    number = r"(?<![\w.+-])-?[0-9]+[.eE][0-9.eE+-]*"
    # Without escaped quotes, every second part between quotes lies outside strings.
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    parts = F.transform(F.split(plain, '"', -1), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, number, '"$0"')).otherwise(part))
    exact = F.when(body.rlike(r"[\[,]\s*-?[0-9]+[.eE]"), F.array_join(parts, '"')).otherwise(body)
    klines = F.from_json(exact, schemas.KLINE_BODY)
    no_klines = F.when(F.from_json(body, "array<string>").isNotNull(), F.from_json(F.lit("[]"), schemas.KLINE_BODY))
    return F.when(body.startswith("[") & body.endswith("]"), F.coalesce(klines, no_klines))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id: re-delivered copies are identical rows.

    Only responses that came more than once are moved to find their copies; their ids
    come from a scan of the id column.
    """
    repeated = responses.groupBy("response_id").count().where("count > 1").select("response_id")
    once = responses.join(repeated, "response_id", "left_anti")
    copies = responses.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"])
    return once.unionByName(copies).select(*responses.columns)


def split_failed_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct responses into (good, rejects).

    A reject has reason ``status`` when the status is not 200, otherwise
    ``body`` when the body is null, empty or not a JSON array (an error
    object, HTML). Status 200 with ``[]`` is good and yields no bars. The two
    sides partition the distinct responses. Good rows carry ``klines``, the
    parsed body. The rejects are judged where each body is read, in one parse, and
    only their narrow envelope is de-duplicated.
    """
    # Exploding the reason, rather than filtering on it, keeps Spark from parsing again for the filter.
    reason = F.when(F.col("status") != OK_STATUS, F.array(F.lit("status"))).when(parsed_body().isNull(), F.array(F.lit("body")))
    rejects = responses.select(*ENVELOPE, F.explode(reason).alias("reason")).dropDuplicates(["response_id"])
    good = distinct_responses(responses).where(F.col("status") == OK_STATUS).withColumn("klines", parsed_body())
    return good.where(F.col("klines").isNotNull()).drop("body"), rejects


def explode_klines(responses: DataFrame) -> DataFrame:
    """One row per kline with its 0-based ``position``, the ``page_size`` of its body and its ``fields``.

    A response without klines has one row without a position, and no ``page_size``
    either if it failed. Each body is parsed once.
    """
    parsed = responses.select(*ENVELOPE, F.when(F.col("status") == OK_STATUS, parsed_body()).alias("klines"))
    return parsed.select(*ENVELOPE, F.when(F.col("klines").isNotNull(), F.size("klines")).cast("bigint").alias("page_size"),
                         F.posexplode_outer("klines").alias("position", "fields")).withColumn("position", F.col("position").cast("bigint"))


def landed_klines(responses: DataFrame) -> DataFrame:
    """All that the loads need of landed responses in typed, narrow rows: see :func:`explode_klines`, decoded.

    Rows that already have this form pass as they are, so a load can write them once
    and take rejects, counts and bars from the written table.
    """
    return responses if "page_size" in responses.columns else decode_bar_fields(explode_klines(responses)).drop("fields")


def rejected_responses(landed: DataFrame) -> DataFrame:
    """The rejects of :func:`split_failed_responses`, from landed klines."""
    reason = F.when(F.col("status") != OK_STATUS, "status").otherwise("body")
    return landed.where("page_size is null").select(*ENVELOPE, reason.alias("reason")).dropDuplicates(["response_id"])


def read_kline_pages(responses: DataFrame) -> DataFrame:
    """Every kline of every good, distinct response, with page, position and page size."""
    klines = explode_klines(distinct_responses(responses)).where("position is not null")
    return klines.select("response_id", "symbol", "timeframe", "page_no", "fetched_at",
                         "position", "page_size", "fields")


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _ms(i: int) -> Column:
    return _field(i).try_cast("bigint")


def decode_bar_fields(klines: DataFrame) -> DataFrame:
    """Typed bar columns of each kline: prices ``decimal(38,20)``, volume (field 7) ``decimal(28,8)``.

    Times keep their milliseconds. A value that does not parse or fit is null.
    """
    return klines.withColumns({
        "data_type": F.lit(DATA_TYPE),
        "open_price": _field(OPEN).try_cast(schemas.PRICE),
        "high_price": _field(HIGH).try_cast(schemas.PRICE),
        "low_price": _field(LOW).try_cast(schemas.PRICE),
        "close_price": _field(CLOSE).try_cast(schemas.PRICE),
        "volume": _field(QUOTE_VOLUME).try_cast(schemas.VOLUME),
        "open_time": epoch_ms_to_time(_ms(OPEN_TIME)),
        "close_time": epoch_ms_to_time(_ms(CLOSE_TIME)),
    })


def klines_to_bars(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Decode every kline of good responses (the last included) for every pair named by its symbol."""
    klines = decode_bar_fields(explode_klines(distinct_responses(responses)).where("position is not null"))
    ids = pairs.select(F.col("id").alias("market_pair_id"), "symbol")
    return (klines.join(ids, "symbol")
            .select("response_id", "position", "market_pair_id", "data_type", "timeframe",
                    "open_price", "high_price", "low_price", "close_price", "volume",
                    "open_time", "close_time"))


def klines_to_float_bars(responses: DataFrame) -> DataFrame:
    """Six-field float form of every kline: whole-second open time, then OHLC and field 7 as doubles."""
    klines = explode_klines(distinct_responses(responses)).where("position is not null")
    return klines.select(
        "response_id", "position",
        epoch_ms_to_second(_ms(OPEN_TIME)).alias("open_time"),
        *[_field(i).try_cast("double").alias(n) for i, n in
          ((OPEN, "open"), (HIGH, "high"), (LOW, "low"), (CLOSE, "close"), (QUOTE_VOLUME, "volume"))])


def finished_klines(responses: DataFrame, timeframe: str | None = None) -> DataFrame:
    """Finished klines of good responses (each response's last kline dropped), decoded.

    ``responses`` may also be landed klines. ``timeframe`` keeps responses of one
    timeframe only. Columns: the envelope, ``position`` and the decoded bar columns.
    """
    src = responses if timeframe is None else responses.where(F.col("timeframe") == timeframe)
    return drop_page_tail(landed_klines(src))


def usable_bar() -> Column:
    """Whether a decoded bar has both times and every price and volume; others cannot be stored."""
    usable = F.lit(True)
    for c in ("open_time", "close_time", *VALUE_COLUMNS):
        usable = usable & F.col(c).isNotNull()
    return usable


def concat_pages(batches: dict[str, DataFrame]) -> DataFrame:
    """Finished klines of separately landed batches in one feed, each marked with its batch's name.

    Bars that several responses or batches hold stay as often as they occur; only
    a response delivered again within its batch counts once. Copies go after
    decoding, so no raw body is shuffled.
    """
    feeds = [(finished_klines(responses).where(usable_bar())
              .dropDuplicates(["response_id", "position", "symbol", "timeframe"])
              .select(F.lit(name).alias("batch"), "response_id", "position", "symbol", "timeframe",
                      "open_time", "close_time", *VALUE_COLUMNS))
             for name, responses in batches.items()]
    return reduce(DataFrame.unionByName, feeds)


def collapse_copies(bars: DataFrame, key) -> DataFrame:
    """One row per ``key``: among differing copies the latest ``fetched_at``, then higher response id.

    Each column takes its value from the winning copy through ``max_by`` on
    one packed (fetch time, response id) key, so the aggregate runs as a
    hash aggregate with map-side partials; copies collapse before the
    shuffle, and the key, which includes the open time, spreads even a hot
    pair over many reducers. Copies sharing fetch time and response id are
    the same delivery, so every column picks from the same copy.
    """
    value_cols = [c for c in ("open_price", "high_price", "low_price", "close_price", "volume",
                              "close_time", "fetched_at", "response_id") if c not in key]
    order = time_id_key("fetched_at", "response_id")
    picked = bars.withColumn("_order", order).groupBy(*key).agg(
        *[F.max_by(c, "_order").alias(c) for c in value_cols])
    return picked.withColumn("data_type", F.lit(DATA_TYPE))


def stitch_pages(responses: DataFrame, timeframe: str | None = None) -> DataFrame:
    """Merge overlapping, backward-paged responses into one bar per symbol, timeframe and open time.

    Each page loses its last kline (the page overlap or the open bar), so
    the earliest bar of a run comes from the second-to-last page, once.
    """
    finished = finished_klines(responses, timeframe)
    merged = collapse_copies(finished, ["symbol", "timeframe", "open_time"])
    return merged.select("symbol", "data_type", "timeframe", "open_price", "high_price",
                         "low_price", "close_price", "volume", "open_time", "close_time")


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Load report per symbol and timeframe: good responses, finished klines and distinct bars.

    ``klines`` counts every finished kline, overlaps between responses included;
    ``bars`` counts their distinct open times. One pass reduces each body to its open
    times; these are grouped first, which also drops responses delivered again.
    """
    landed = explode_klines(responses).where("page_size is not null").select(
        "symbol", "timeframe", "response_id", "position", (F.col("position") < F.col("page_size") - 1).alias("finished"), _ms(OPEN_TIME).alias("open_ms"))
    # Each good response has exactly one row that is not finished: its last kline, or the one of an empty body.
    facts = landed.select("symbol", "timeframe", F.coalesce("finished", F.lit(False)).alias("finished"), "response_id", "position", "open_ms").distinct()
    bars = facts.groupBy("symbol", "timeframe", F.when(F.col("finished"), F.col("open_ms")).alias("open_ms")).agg(
        F.count_if(~F.col("finished")).alias("responses"), F.count_if("finished").alias("klines"))
    return bars.groupBy("symbol", "timeframe").agg(
        F.sum("responses").alias("responses"), F.sum("klines").alias("klines"), F.count("open_ms").alias("bars"))
