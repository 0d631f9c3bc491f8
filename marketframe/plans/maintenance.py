"""Table maintenance: create, clear, migrate, deduplicate and check the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe import schemas
from marketframe.plans.store import MarketStore
from marketframe.sources.tables import MarketTables, check_schema

COLUMN_LISTING = "table_name string, column_name string, ordinal bigint, data_type string, nullable boolean"


def create_tables(store: MarketStore, templates: dict[str, DataFrame] | None = None) -> DataFrame:
    """Create the four stored tables where absent; existing tables and rows stay untouched.

    ``templates`` (optional) are tables whose column names, order and types
    the new tables must have; they are checked against the declared schemas.
    Returns one row per column of the four tables at the location.
    """
    spark = store.spark
    for name in schemas.STORED_TABLES:
        declared = store.stored_schema(name)
        if templates and name in templates:
            check_schema(templates[name].schema, schemas.STORED_TABLES[name], f"template {name}")
        if store.exists(name):
            continue
        empty = spark.createDataFrame([], declared).write.mode("ignore")
        if name == "ohlcv":
            write_columns(store)
            store.start_summary()
        else:
            empty.parquet(store.path(name))
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), f.nullable)
            for name, schema in schemas.STORED_TABLES.items()
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, COLUMN_LISTING)


def write_columns(store: MarketStore) -> None:
    """A file without rows in a month of its own, so that any reader sees an empty bar table's columns."""
    bars = store.spark.createDataFrame([], schemas.OHLCV)
    bars.write.mode("append").parquet(f"{store.path('ohlcv')}/{schemas.OPEN_MONTH}=1970-01-01")


def clear_bars(store: MarketStore) -> DataFrame:
    """Delete every stored bar, keeping the bar table and its schema; other tables are untouched."""
    empty = store.spark.createDataFrame([], schemas.OHLCV_STORED)
    (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(schemas.OPEN_MONTH).parquet(store.path("ohlcv")))
    write_columns(store)
    store.reset_summary()
    return store.read("ohlcv").select(*schemas.OHLCV.fieldNames())


WIDE_TYPES = {
    "open_price": schemas.PRICE,
    "high_price": schemas.PRICE,
    "low_price": schemas.PRICE,
    "close_price": schemas.PRICE,
    "volume": schemas.VOLUME,
}


def widen_decimals(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast the five numeric columns to the wide decimal types: (migrated rows, overflowing rows).

    Volume is rounded half up to 8 places; a value that does not fit the
    wide type sends its row to the overflow side instead of failing the job.
    Casting already-wide values changes nothing, so the migration can rerun.
    """
    casts = {c: F.col(c).try_cast(t) for c, t in WIDE_TYPES.items()}
    cast = bars.withColumns({f"_{c}": e for c, e in casts.items()})
    fits = F.lit(True)
    for c in WIDE_TYPES:
        fits = fits & (F.col(c).isNull() | F.col(f"_{c}").isNotNull())
    migrated = (cast.where(fits)
                .withColumns({c: F.col(f"_{c}") for c in WIDE_TYPES})
                .select(*schemas.OHLCV.fieldNames()))
    overflow = cast.where(~fits).select(*bars.columns)
    return migrated, overflow


def migrate_decimals(store: MarketStore, source: DataFrame, target: str) -> DataFrame:
    """Write the widened bars to the new location ``target``; overflowing rows go to a log."""
    migrated, overflow = widen_decimals(source)
    migrated.write.mode("errorifexists").parquet(target)
    store.append_log(overflow, "decimal_overflow")
    return store.spark.read.schema(schemas.OHLCV).parquet(target)


def dedupe_stored_bars(bars: DataFrame) -> DataFrame:
    """One row per (pair, timeframe, open time): the whole row of the copy with the lowest id.

    ``min_by`` aggregates with map-side partials; the key includes the open
    time, so a hot pair spreads over the reducers.
    """
    cols = [c for c in bars.columns if c not in schemas.BAR_KEY]
    first = F.min_by(F.struct(*cols), F.col("id"))
    return (bars.groupBy(*schemas.BAR_KEY).agg(first.alias("b"))
            .select(*schemas.BAR_KEY, "b.*").select(*bars.columns))


def rewrite_deduped(store: MarketStore) -> DataFrame:
    """Leave one copy per bar key in the stored bar table; rerunning changes nothing.

    Only months that hold repeated keys are written anew, and each takes its old
    folder's place once it is complete, so a failed write loses no bar.
    """
    bars = store.read("ohlcv")
    repeated = bars.groupBy(*schemas.BAR_KEY, schemas.OPEN_MONTH).count().where("count > 1")
    months = [r[0] for r in repeated.select(schemas.OPEN_MONTH).distinct().collect()]
    if months:
        store.replace_months(dedupe_stored_bars(bars.where(F.col(schemas.OPEN_MONTH).isin(months))), "dedupe")
        store.reset_summary()
    return store.read("ohlcv").select(*schemas.OHLCV.fieldNames())


# Declared rules of the stored tables.
NOT_NULL_EXEMPT = {("exchanges", "url"), ("cryptocurrencies", "name")}
LENGTH_LIMITS = {"symbol": schemas.SYMBOL_MAX, "data_type": schemas.SYMBOL_MAX,
                 "name": schemas.NAME_MAX, "url": schemas.NAME_MAX}
FOREIGN_KEYS = [
    ("market_pairs", "base_currency_id", "cryptocurrencies"),
    ("market_pairs", "quote_currency_id", "cryptocurrencies"),
    ("market_pairs", "exchange_id", "exchanges"),
    ("ohlcv", "market_pair_id", "market_pairs"),
]


def _row_rules(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Not-null, length and enum violations of one table, from one pass over its rows."""
    checks = []
    for f in schema.fields:
        if (name, f.name) not in NOT_NULL_EXEMPT:
            checks.append(F.when(F.col(f.name).isNull(),
                                 F.struct(F.lit("not_null").alias("rule"), F.lit(f.name).alias("c"))))
        if f.name in LENGTH_LIMITS:
            checks.append(F.when(F.char_length(f.name) > LENGTH_LIMITS[f.name],
                                 F.struct(F.lit("length").alias("rule"), F.lit(f.name).alias("c"))))
    if name == "ohlcv":
        checks.append(F.when(~F.col("timeframe").isin(list(schemas.TIMEFRAMES)),
                             F.struct(F.lit("enum").alias("rule"), F.lit("timeframe").alias("c"))))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return df.select(F.col("id").alias("row_id"), F.explode(found).alias("v")).select(
        F.lit(name).alias("table_name"), F.col("v.rule").alias("rule"),
        F.col("v.c").alias("column_name"), "row_id")


def _primary_key(df: DataFrame, name: str) -> DataFrame:
    """Every row whose non-null id occurs more than once.

    Ids are counted with map-side partials (no sort of the table), then the
    rows of repeated ids are picked by a semi-join, which Spark broadcasts
    while the repeated ids are few; a heavily repeated id streams through it.
    """
    ids = df.where(F.col("id").isNotNull()).select("id")
    repeated = ids.groupBy("id").count().where(F.col("count") > 1).select("id")
    counted = ids.join(repeated, "id", "left_semi")
    return counted.select(
        F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
        F.lit("id").alias("column_name"), F.col("id").alias("row_id"))


def _foreign_key(child: DataFrame, name: str, column: str, parent: DataFrame) -> DataFrame:
    """Rows whose non-null key names no parent id."""
    orphans = (child.where(F.col(column).isNotNull())
               .join(parent.select(F.col("id").alias(column)), column, "left_anti"))
    return orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                          F.lit(column).alias("column_name"), F.col("id").alias("row_id"))


def check_constraints(tables: MarketTables) -> DataFrame:
    """Violations of the declared rules: one row per violating row, rule and column.

    Rules: not_null (all but ``exchanges.url`` and ``cryptocurrencies.name``),
    length (symbol and data_type ≤ 50, name and url ≤ 255 characters), enum
    (timeframe codes), primary_key (id unique per table) and foreign_key.
    Null keys are only not_null violations. Clean tables give no rows.
    """
    frames = {"exchanges": tables.exchanges, "cryptocurrencies": tables.cryptocurrencies,
              "market_pairs": tables.market_pairs, "ohlcv": tables.ohlcv}
    parts = []
    for name, df in frames.items():
        schema = schemas.STORED_TABLES[name]
        df = df.select(*schema.fieldNames())
        parts += [_row_rules(df, name, schema), _primary_key(df, name)]
    for child, column, parent in FOREIGN_KEYS:
        parts.append(_foreign_key(frames[child], child, column, frames[parent]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_violations(store: MarketStore, tables: MarketTables) -> DataFrame:
    """Append the violations of ``tables`` to the ``violations`` log and return them."""
    staged = store.stage(check_constraints(tables), "violations")
    store.append_log(staged, "violations")
    return staged
