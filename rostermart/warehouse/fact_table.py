"""Fact table storage, including the unresolved and superseded rows that are hidden from readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, struct, when
from pyspark.sql.types import StructType

from rostermart.operators.arrivals import RECORD_HASH, DEDUP_KEY
from rostermart.operators.facts import (
    DERIVED_MEASURES,
    LOAD_OUTCOME,
    LOADED,
    unversioned_dimensions,
    add_date_keys,
)
from rostermart.schemas import BIGINT, DATE, FLAG, MONTH_KEY, TEXT, Fact
from rostermart.sources.tables import Draft, Table

# Sentinel month partitions let non-fact rows be committed atomically with the facts. They store rows
# waiting for a dimension member, and the deduplication keys of rows replaced by a restatement.
UNRESOLVED_MONTH = 0
SUPERSEDED_MONTH = -1

# High enough to parallelize a load skewed towards one month, low enough that outlier dates create few files.
WRITERS_PER_MONTH = 8

IS_STREAMED = "is_streamed"

_UNRESOLVED = "unresolved"


class FactTable(Table):
    """A fact table partitioned by month. Unresolved rows and deduplication metadata are hidden from readers."""

    def __init__(self, spark: SparkSession, path: str, fact: Fact):
        unresolved_schema = (
            StructType()
            .add(LOAD_OUTCOME, TEXT)
            .add("employee_id", TEXT)
            .add("event_date", DATE)
        )
        for dimension in unversioned_dimensions(fact):
            unresolved_schema.add(dimension.natural_key, TEXT)
        schema = (
            fact.schema.add(_UNRESOLVED, unresolved_schema)
            .add(RECORD_HASH, BIGINT)
            .add(IS_STREAMED, FLAG)
        )
        super().__init__(spark, path, schema, MONTH_KEY)
        self._fact = fact
        self._kept_while_held = unresolved_schema.names
        self._derived = {
            name: sql for name, sql in DERIVED_MEASURES.items() if name in fact.columns
        }

    @property
    def held_folders(self) -> list[str]:
        return self.folders_of([UNRESOLVED_MONTH])

    @property
    def shown_folders(self) -> list[str]:
        hidden_folders = set(self.folders_of([UNRESOLVED_MONTH, SUPERSEDED_MONTH]))
        return [folder for folder in self.folders if folder not in hidden_folders]

    def read(self) -> DataFrame:
        return super().read().drop(_UNRESOLVED, RECORD_HASH, IS_STREAMED)

    def receipts(self) -> DataFrame:
        """Return the deduplication key of every consumed row, whether loaded, unresolved or superseded."""
        return self.read_folders(self.folders).select(
            *DEDUP_KEY, IS_STREAMED, MONTH_KEY
        )

    def held(self) -> DataFrame:
        """Return the unresolved events, with their natural keys and the reason in the `LOAD_OUTCOME` column."""
        unresolved_df = self.read_folders(self.held_folders).drop(
            *(dimension.key for dimension in self._fact.dimensions)
        )
        unresolved_df = unresolved_df.withColumns(
            {name: expr(sql) for name, sql in self._derived.items()}
        )
        return add_date_keys(
            unresolved_df.select("*", f"{_UNRESOLVED}.*").drop(_UNRESOLVED),
            "event_date",
        )

    def draft_resolved(self, events_df: DataFrame) -> Draft:
        """Write the output of `resolve_keys` to a draft, storing each event as a fact or an unresolved row.

        Derived measures are not stored for unresolved rows, so they can overflow only once a row becomes a fact.
        """
        is_unresolved = col(LOAD_OUTCOME) != LOADED
        output_df = events_df.withColumns(
            {
                _UNRESOLVED: when(is_unresolved, struct(*self._kept_while_held)),
                MONTH_KEY: when(is_unresolved, UNRESOLVED_MONTH).otherwise(
                    col(MONTH_KEY)
                ),
                **{name: when(~is_unresolved, col(name)) for name in self._derived},
            }
        )
        is_fact = col(MONTH_KEY) != UNRESOLVED_MONTH
        count_exprs = [
            count_if(is_fact).alias("facts"),
            count_if(~is_fact).alias("held"),
        ]
        return self.draft(output_df, WRITERS_PER_MONTH, count_exprs)

    def count_rows(self, draft: Draft) -> tuple[int, int]:
        """Return the counts of fact rows and unresolved rows written by `draft_resolved`."""
        return draft.counts["facts"], draft.counts["held"]
