"""Deduplicate trade messages from a message bus and aggregate them into daily prices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from finloom.functions.columns import sql_text
from finloom.functions.dates import utc_date
from finloom.operators.prices import PRICE_KEY
from finloom.operators.trades import (
    POSITION_COLUMNS,
    daily_prices,
    merge_bars,
    parse_messages,
    partial_bars,
)
from finloom.session import get_shuffle_partitions
from finloom.sources.incremental import DailyAppendTable, MergeTable
from finloom.sources.location import Location
from finloom.streaming.job import StreamJob


class MessageStream(StreamJob):
    """Appends each parsed message and its position to ``messages`` exactly once, however late it is redelivered.

    Redelivered messages keep their original send time, so deduplication only needs to scan the dates
    and offset ranges present in the batch.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.messages = DailyAppendTable(folder / "messages", "sent_on")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)

    def land(self, batch: DataFrame, batch_id: int) -> set[date]:
        """Append new messages and return the send dates present in the batch."""
        days, existing_positions = self.stored_overlap(batch)
        new_messages = batch.repartition(
            get_shuffle_partitions(batch.sparkSession), *POSITION_COLUMNS
        ).dropDuplicates(POSITION_COLUMNS)
        if existing_positions is not None:
            new_messages = new_messages.join(
                existing_positions, POSITION_COLUMNS, "left_anti"
            )
        self.messages.append(
            parse_messages(new_messages).withColumn(
                "sent_on", utc_date(col("sent_at"))
            ),
            batch_id,
        )
        return days

    def stored_overlap(self, batch: DataFrame) -> tuple[set[date], DataFrame | None]:
        """Return the batch's dates and the stored positions in its offset ranges (None if no input or no table)."""
        sent_dates = collect_set(utc_date(col("sent_at"))).alias("days")
        offset_ranges = (
            batch.groupBy("topic", "msg_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"), sent_dates)
            .collect()
        )
        days = {day for offset_range in offset_ranges for day in offset_range.days}
        if not offset_ranges or not self.messages.exists():
            return days, None
        offset_filter = " OR ".join(
            f"(topic = {sql_text(topic)} AND msg_partition = {partition} AND msg_offset >= {min_offset} AND msg_offset <= {max_offset})"
            for topic, partition, min_offset, max_offset, _ in offset_ranges
        )
        return days, self.messages.read_days(days).where(offset_filter).select(
            *POSITION_COLUMNS
        )


class DailyPriceStream(MessageStream):
    """Also merges new trades into daily price bars per ticker. A late trade updates the bar for its trade date."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._bars = MergeTable(folder / "daily_prices", PRICE_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.land(batch, batch_id)
        self._bars.merge(
            partial_bars(self.messages.read_batch(batch_id, days)), merge_bars, batch_id
        )

    def prices(self) -> DataFrame:
        return daily_prices(self._bars.read())
