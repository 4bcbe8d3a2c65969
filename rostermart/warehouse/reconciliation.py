"""Reconcile source row counts against the rows stored in the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from rostermart.errors import LoadError
from rostermart.operators.facts import (
    LOAD_OUTCOMES,
    LOADED,
    REJECT_REASONS,
    count_load_outcomes,
    count_eligible_months,
)
from rostermart.operators.joins import lookup_join, union_by_name
from rostermart.operators.latest import get_current_employees
from rostermart.schemas import (
    DELIVERY_COLUMN,
    FACT_HEADCOUNT,
    MIN_FINGERPRINT,
    ROSTER_COLUMNS,
    Fact,
)
from rostermart.sources.csv_files import ACCEPTED, SKIPPED, delivered_lines, parse_lines
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize, materialized
from rostermart.warehouse.deliveries import (
    build_file_delivery_lookup,
    compute_file_fingerprints,
)
from rostermart.warehouse.fact_loads import (
    EVENT_BUILDER_BY_FACT,
    FEED_BY_FACT,
    get_consumed_deliveries,
    build_delivery_ledger,
)
from rostermart.warehouse.store import Warehouse


def reconcile(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Return the source row count, reject counts by reason and stored row count for each fact table.

    CSV files may no longer exist, so the counts recorded at ingestion are used for them.
    """
    dimensions = warehouse.dimensions()
    settings = warehouse.settings
    counts_by_fact = {
        fact: union_by_name(
            [
                count_load_outcomes(
                    EVENT_BUILDER_BY_FACT[fact](extracts.read(feed)), fact, dimensions
                ),
                build_delivery_ledger(warehouse, fact).where(
                    col(DELIVERY_COLUMN) >= MIN_FINGERPRINT
                ),
            ]
        )
        for fact, feed in FEED_BY_FACT.items()
    }
    employees_df = get_current_employees(
        union_by_name(
            [extracts.employees.select(*ROSTER_COLUMNS), warehouse.roster.read()]
        )
    )
    eligible_df = count_eligible_months(
        employees_df, settings.first_snapshot_month, settings.snapshot_months
    )
    counts_by_fact[FACT_HEADCOUNT] = count_load_outcomes(
        eligible_df, FACT_HEADCOUNT, dimensions, weight="events"
    )
    return union_by_name(
        counts_df.agg(
            *(F.sum(name).alias(name) for name in ("source_rows", *REJECT_REASONS))
        )
        .withColumn(LOADED, warehouse.table(fact).read().agg(count("*")).scalar())
        .selectExpr(
            f"'{fact.name}' AS fact_name",
            "source_rows",
            *LOAD_OUTCOMES,
            f"{LOADED} = source_rows AS is_match",
        )
        for fact, counts_df in counts_by_fact.items()
    )


def reconcile_files(
    warehouse: Warehouse, fact: Fact, extracts: Extracts, delivery_dir: str
) -> DataFrame:
    """Reconcile one fact table by CSV `file_name`, which is null for the extracts. The files are re-parsed.

    Raises `LoadError` if the table has rows that cannot be traced to these sources or another recorded delivery.
    """
    feed = FEED_BY_FACT[fact]
    dimensions = warehouse.dimensions()
    with delivered_lines(warehouse.spark, delivery_dir, feed) as lines_df:
        fingerprints = compute_file_fingerprints(lines_df)
        with materialized(
            parse_lines(lines_df, feed).select("file_name", "outcome", *feed.loaded),
            "parsed",
        ) as parsed_df:
            is_rejected = ~col("outcome").isin(ACCEPTED, SKIPPED)
            reject_counts_df = parsed_df.groupBy("file_name").agg(
                count_if(is_rejected).alias("rejected_rows")
            )
            source_df = union_by_name(
                [
                    parsed_df.where(col("outcome") == ACCEPTED),
                    extracts.read(feed).select(*feed.loaded),
                ]
            )
            count_dfs = [
                reject_counts_df.withColumn("source_rows", col("rejected_rows")),
                count_load_outcomes(
                    EVENT_BUILDER_BY_FACT[fact](source_df),
                    fact,
                    dimensions,
                    by=["file_name"],
                ).drop(LOADED),
                _count_stored_rows_by_file(warehouse, fact, fingerprints),
            ]
            count_columns = ("source_rows", "rejected_rows", *LOAD_OUTCOMES)
            totals_df = (
                union_by_name(count_dfs)
                .groupBy("file_name")
                .agg(*(F.sum(name).alias(name) for name in count_columns))
                .fillna(0)
            )
            report_df = totals_df.selectExpr(
                f"'{fact.name}' AS fact_name",
                "*",
                f"{LOADED} = source_rows AS is_match",
            )
            return materialize(report_df, "reconciliation")


def _count_stored_rows_by_file(
    warehouse: Warehouse, fact: Fact, fingerprints: dict[str, int]
) -> DataFrame:
    stored_counts_df = materialize(
        warehouse.table(fact)
        .read()
        .groupBy(DELIVERY_COLUMN)
        .agg(count("*").alias(LOADED)),
        "stored",
    )
    is_known_delivery = col(DELIVERY_COLUMN).isin(
        list(get_consumed_deliveries(warehouse, fact))
    ) | (col(DELIVERY_COLUMN) < MIN_FINGERPRINT)
    total_count, matched_count = stored_counts_df.agg(
        F.sum(LOADED), F.sum(when(is_known_delivery, col(LOADED)))
    ).first()
    if total_count != matched_count:
        raise LoadError(
            f"{fact.name} holds {total_count} rows, but its deliveries explain {matched_count or 0}"
        )
    extract_count_df = stored_counts_df.where(
        col(DELIVERY_COLUMN) < MIN_FINGERPRINT
    ).agg(F.sum(LOADED).alias(LOADED))
    return union_by_name(
        [
            lookup_join(
                stored_counts_df,
                build_file_delivery_lookup(warehouse.spark, fingerprints),
                DELIVERY_COLUMN,
                skewed=False,
            ),
            extract_count_df,
        ]
    )
