"""Parse trade messages from a message bus and aggregate them into daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, try_validate_utf8, when

from finloom.functions.columns import evaluate_once
from finloom.functions.dates import parse_instant, utc_date
from finloom.functions.json_objects import parse_object, typed_member
from finloom.functions.numbers import finite_or_null
from finloom.operators.prices import PRICE_KEY

POSITION_COLUMNS = ["topic", "msg_partition", "msg_offset"]
TRADE_COLUMNS = ["ticker", "trade_time", "price", "shares"]

# Maps Spark's Kafka source columns to this library's column names.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "sent_at",
}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(*KAFKA_COLUMNS).withColumnsRenamed(KAFKA_COLUMNS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position, ``status`` and trade fields, keeping malformed payloads in ``raw_value``."""
    value, trade = col("msg_value"), col("trade")
    status = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(trade.isNull(), "malformed")
        .otherwise("ok")
    )
    parsed = parse_object(try_validate_utf8(value.cast("string")), TRADE_COLUMNS)
    return messages.withColumn("trade", evaluate_once(parsed)).select(
        *POSITION_COLUMNS,
        "sent_at",
        status.alias("status"),
        typed_member(trade["ticker"], "string").alias("ticker"),
        parse_instant(typed_member(trade["trade_time"], "string")).alias("trade_time"),
        finite_or_null(typed_member(trade["price"], "double")).alias("price"),
        typed_member(trade["shares"], "bigint").alias("shares"),
        when(status == "malformed", value).alias("raw_value"),
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*PRICE_KEY).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    )


def partial_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into mergeable bars per ticker and UTC date, dropping trades with missing fields."""
    trade = struct("trade_time", *POSITION_COLUMNS, "price")
    return _merge_bars(
        trades.dropna(subset=TRADE_COLUMNS).select(
            col("ticker").alias("company_name"),
            utc_date(col("trade_time")).alias("date"),
            trade.alias("first_trade"),
            trade.alias("last_trade"),
            col("shares").alias("volume"),
            lit(1).alias("trade_count"),
        )
    )


def merge_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two ``partial_bars`` results. A late-arriving trade can still update its day's open or close."""
    return _merge_bars(stored.unionByName(updates))


def daily_prices(bars: DataFrame) -> DataFrame:
    """Convert ``partial_bars`` output to daily open, close, volume and trade count."""
    return bars.select(
        *PRICE_KEY,
        col("first_trade.price").alias("price_open"),
        col("last_trade.price").alias("price_close"),
        "volume",
        "trade_count",
    )
