"""Run a streaming load over a feed's Parquet files as they arrive in an inbox directory.

Spark's checkpoint tracks the files in each batch and replays the last batch after an interruption.
Each table commits its latest batch ID atomically with that batch's rows, so a replayed batch
skips the tables it has already written to, giving exactly-once results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rostermart.operators.arrivals import (
    add_delivery_number,
    delivery_date,
    add_record_hash,
    find_new_records,
    summarize_deliveries,
)
from rostermart.schemas import Feed
from rostermart.session import run_concurrently
from rostermart.sources.folders import OwnedFolder
from rostermart.sources.tables import Table, create_empty_df
from rostermart.warehouse.store import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, along with its stream name and batch ID."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def notes(self) -> dict:
        """Metadata to commit with this batch's rows."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        return self.number > table.notes.get(self.stream, -1)


@dataclass(frozen=True)
class StreamingLoad:
    """A streaming load that selects `columns` from a feed and passes each micro-batch to `apply`."""

    name: str
    feed: Feed
    columns: Sequence[str]
    apply: Callable[[Warehouse, MicroBatch], None]

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over the files under `inbox`.

        `every` is the trigger interval, such as "5 minutes". Without it, the query stops once caught up.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.refresh()
            self.apply(warehouse, MicroBatch(self.name, batch_id, batch_df))

        reader = warehouse.spark.readStream.schema(self.feed.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(inbox)
            .select(*self.columns)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{warehouse.root.path}/checkpoints/{self.name}"
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def backfill(
        self, warehouse: Warehouse, history_df: DataFrame, batches: int = 3
    ) -> str:
        """Backfill the rows missing from the inbox, regardless of age, and return the inbox path.

        Rows are added to the inbox in chunks, oldest first. The query runs to completion on each
        chunk, so a long history is processed incrementally with a checkpoint after every step.
        """
        spark = warehouse.spark
        inbox = warehouse.root / f"inbox/{self.name}"
        ingested_df = create_empty_df(spark, self.feed.schema)
        if inbox.names():
            self.start(warehouse, inbox.path).awaitTermination()
            ingested_df = spark.read.schema(self.feed.schema).parquet(
                inbox.path, recursiveFileLookup=True
            )
        source_df, ingested_df = (
            add_record_hash(add_delivery_number(df.select(*self.columns)), self.feed)
            for df in (history_df, ingested_df)
        )
        new_df, delivery_stats = find_new_records(
            source_df, ingested_df, summarize_deliveries(ingested_df)
        )
        load_dates = sorted(map(delivery_date, delivery_stats))
        boundaries = sorted(
            {len(load_dates) * i // batches for i in range(batches + 1)}
        )
        date_ranges = [
            (load_dates[start], load_dates[end - 1])
            for start, end in pairwise(boundaries)
        ]

        def stage_chunk(start_date: date, end_date: date) -> OwnedFolder:
            folder = OwnedFolder(warehouse.root, "backfill-")
            new_df.where(col("load_date").between(start_date, end_date)).select(
                *self.columns
            ).write.parquet(folder.path)
            return folder

        for folder in run_concurrently(
            spark, *(partial(stage_chunk, *date_range) for date_range in date_ranges)
        ):
            folder.move_to(inbox / folder.name)
            self.start(warehouse, inbox.path).awaitTermination()
        return inbox.path
