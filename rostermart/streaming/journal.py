"""Convert a stream of records and corrections into a changelog of inserts and retractions.

Corrections can arrive at any time, so the current version of every record must be retained.
It is stored in an append-only table rather than in executor state: each batch writes only its
changes and looks up only the IDs that could already be in the journal.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from rostermart.operators.joins import union_by_name
from rostermart.operators.latest import record_grouping_keys
from rostermart.schemas import BIGINT, INT
from rostermart.sources.tables import Table
from rostermart.streaming.runner import MicroBatch
from rostermart.warehouse.corrections import match_existing_records
from rostermart.warehouse.store import Warehouse

# Compact folders into one when this many of them each span the same number of batches.
MERGE_FOLDERS = 16


def append_to_journal(
    warehouse: Warehouse, batch: MicroBatch, records_df: DataFrame, key: str
) -> Table:
    """Idempotently append a batch's records to its stream's journal and return the journal.

    A row newer than the record's current version is written with `sign` 1, and the superseded
    version is retracted with -1. Duplicates and stale rows are ignored, so arrival order doesn't matter.
    """
    schema = StructType(
        [*records_df.schema, StructField("sign", INT), StructField("batch", BIGINT)]
    )
    journal = warehouse.open(f"{batch.stream}_journal", schema)
    if batch.is_new_to(journal):
        _compact_journal(journal, key)
        existing_df, _, metadata = match_existing_records(journal, records_df, key)
        metadata["spans"] = [*journal.notes.get("spans", []), 1]
        latest_expr = f"max_by(struct({', '.join(name for name in records_df.columns if name != key)}), load_date)"
        entries_df = (
            union_by_name([records_df, existing_df.where("sign = 1")])
            .groupBy(*record_grouping_keys(key))
            .agg(
                expr(f"{latest_expr} FILTER (WHERE sign IS NULL) AS new"),
                expr(f"{latest_expr} FILTER (WHERE sign = 1) AS old"),
            )
            .where("old IS NULL OR new.load_date > old.load_date")
            .selectExpr(key, "stack(2, new, 1, old, -1) AS (entry, sign)")
            .where("entry IS NOT NULL")
            .selectExpr(key, "entry.*", "sign", f"{batch.number}L AS batch")
        )
        journal.append(entries_df.sortWithinPartitions(key), batch.notes | metadata)
    return journal


def read_batch_entries(journal: Table, batch: MicroBatch) -> DataFrame:
    """Read the entries of the most recently appended batch from the journal's latest folder."""
    return journal.read_folders(journal.folders[-1:]).where(
        col("batch") == batch.number
    )


def _compact_journal(journal: Table, key: str) -> None:
    """Run tiered compaction, keeping folder count and write amplification logarithmic in the number of batches."""
    while (
        len(spans := journal.notes.get("spans", [])) >= MERGE_FOLDERS
        and spans[-MERGE_FOLDERS] == spans[-1]
    ):
        latest_folders = journal.folders[-MERGE_FOLDERS:]
        metadata = {"spans": [*spans[:-MERGE_FOLDERS], MERGE_FOLDERS * spans[-1]]}
        journal.replace_folders(
            journal.read_folders(latest_folders).orderBy(key), latest_folders, metadata
        )
        journal.remove_own_unused_files()
