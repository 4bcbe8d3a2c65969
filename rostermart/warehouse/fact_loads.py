"""Load the three fact tables.

Every load follows write-audit-publish: it writes its rows, checks their count against an independent
source count, and only then commits. An interrupted load or a failed audit leaves the table unchanged.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit

from rostermart.errors import LoadError
from rostermart.functions.dates import (
    date_from_key,
    key_of_month,
    month_ends,
    month_keys,
)
from rostermart.operators.arrivals import (
    DEDUP_KEY,
    Tally,
    add_delivery_number,
    delivery_date,
    add_record_hash,
    find_new_records,
    summarize_deliveries,
)
from rostermart.operators.dimensions import EMPLOYEE_SCD2_CONFIG
from rostermart.operators.facts import (
    LOAD_OUTCOME,
    LOADED,
    REJECT_REASONS,
    attendance_events,
    count_eligible_months,
    payroll_events,
    resolve_keys,
    build_snapshot_facts,
)
from rostermart.operators.history import find_successor_versions
from rostermart.operators.joins import lookup_join, union_by_name, is_effective_on
from rostermart.operators.latest import get_current_payments
from rostermart.schemas import (
    ATTENDANCE_FEED,
    BIGINT,
    DELIVERY_COLUMN,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    MIN_FINGERPRINT,
    MONTH_KEY,
    PAYROLL_FEED,
    Fact,
    Field,
    to_struct_type,
)
from rostermart.session import run_concurrently
from rostermart.sources.scratch import materialized
from rostermart.sources.tables import Draft, create_df_from_records
from rostermart.warehouse.dimension_loads import (
    ARCHIVED_LOADS,
    KEY_CHANGES,
    key_change_log,
)
from rostermart.warehouse.fact_table import (
    UNRESOLVED_MONTH,
    IS_STREAMED,
    SUPERSEDED_MONTH,
    WRITERS_PER_MONTH,
)
from rostermart.warehouse.store import Warehouse

# The transaction facts, mapped to their source feeds and to the functions that convert feed rows to events.
FEED_BY_FACT = {FACT_PAYROLL: PAYROLL_FEED, FACT_ATTENDANCE: ATTENDANCE_FEED}
EVENT_BUILDER_BY_FACT = {
    FACT_PAYROLL: payroll_events,
    FACT_ATTENDANCE: attendance_events,
}

# Fact table metadata keys: the totals consumed per delivery, the deliveries at least partly loaded in batch,
# and the dimension state that unresolved rows were last checked against.
_CONSUMED_DELIVERIES_KEY = "deliveries"
_BATCH_LOADED_KEY = "batch_loaded"
_DIMENSION_STATE_KEY = "tried_against"

_DELIVERY_SIZE_SCHEMA = to_struct_type(
    (Field(DELIVERY_COLUMN, BIGINT), Field("source_rows", BIGINT))
)


def get_consumed_deliveries(warehouse: Warehouse, fact: Fact) -> dict[int, Tally]:
    """Return the totals that the fact table has consumed, keyed by delivery number."""
    return {
        delivery: Tally(*totals)
        for delivery, totals in warehouse.table(fact).notes.get(
            _CONSUMED_DELIVERIES_KEY, []
        )
    }


def build_delivery_ledger(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Return one row per consumed delivery, with its source row count and counts by load outcome."""
    consumed = get_consumed_deliveries(warehouse, fact)
    source_counts = [
        {DELIVERY_COLUMN: delivery, "source_rows": totals.rows}
        for delivery, totals in consumed.items()
    ]
    reject_counts_df = (
        warehouse.table(fact)
        .held()
        .groupBy(DELIVERY_COLUMN)
        .pivot(LOAD_OUTCOME, list(REJECT_REASONS))
        .count()
    )
    return (
        create_df_from_records(warehouse.spark, source_counts, _DELIVERY_SIZE_SCHEMA)
        .join(reject_counts_df, DELIVERY_COLUMN, "left")
        .fillna(0)
        .withColumn(LOADED, expr(" - ".join(["source_rows", *REJECT_REASONS])))
    )


def append_deliveries(warehouse: Warehouse, fact: Fact, rows: DataFrame) -> list[int]:
    """Append the `rows` that the fact table has not yet consumed, and return their delivery numbers.

    This includes late-arriving rows from earlier deliveries. Deduplication keys are committed together
    with the facts, so each row is loaded exactly once.
    """
    catch_up_facts(warehouse, fact)
    table = warehouse.table(fact)
    new_records = find_new_records(
        add_record_hash(rows, FEED_BY_FACT[fact]),
        table.receipts(),
        get_consumed_deliveries(warehouse, fact),
    )
    if new_records.tallies:
        _append_fact_rows(
            warehouse,
            fact,
            *new_records,
            {
                _BATCH_LOADED_KEY: sorted(
                    {*table.notes.get(_BATCH_LOADED_KEY, []), *new_records.tallies}
                )
            },
        )
    return sorted(new_records.tallies)


def append_streamed_rows(
    warehouse: Warehouse, fact: Fact, extracts: DataFrame, metadata: Mapping
) -> None:
    """Append streamed rows, which may be partial deliveries, skipping those already consumed by a batch load.

    The caller must guard against replays using `metadata`, which is committed with the rows.
    """
    catch_up_facts(warehouse, fact)
    table = warehouse.table(fact)
    incoming_df = add_record_hash(
        add_delivery_number(extracts), FEED_BY_FACT[fact]
    ).withColumn(IS_STREAMED, lit(True))
    delivery_totals = summarize_deliveries(incoming_df)
    if overlapping_deliveries := list(
        delivery_totals.keys() & table.notes.get(_BATCH_LOADED_KEY, [])
    ):
        batch_keys_df = table.receipts().where(
            col(DELIVERY_COLUMN).isin(overlapping_deliveries) & isnull(IS_STREAMED)
        )
        incoming_df = lookup_join(
            incoming_df,
            batch_keys_df.select(DEDUP_KEY).distinct(),
            DEDUP_KEY,
            "left_anti",
        )
        delivery_totals = summarize_deliveries(incoming_df)
    _append_fact_rows(warehouse, fact, incoming_df, delivery_totals, metadata)


def append_pending_deliveries(
    warehouse: Warehouse, fact: Fact, extracts: DataFrame, until: date = date.max
) -> list[date]:
    """Load the unprocessed rows delivered on or before `until`, and return their load dates."""
    loaded_deliveries = append_deliveries(
        warehouse, fact, add_delivery_number(extracts.where(col("load_date") <= until))
    )
    return [delivery_date(delivery) for delivery in loaded_deliveries]


def catch_up_facts(warehouse: Warehouse, fact: Fact) -> None:
    """Apply late-arriving dimension changes to a fact table, as if the dimensions had been loaded first.

    Facts are re-keyed to the employee version effective on their date. Unresolved rows are loaded if their
    employee, department and grade now exist. No data is read unless the dimensions have changed.
    """
    table = warehouse.table(fact)
    metadata = _dimension_sync_metadata(warehouse)
    applied_offset = table.notes.get(KEY_CHANGES, 0)
    if table.shown_folders and applied_offset < metadata[KEY_CHANGES]:
        _apply_key_changes(warehouse, fact, applied_offset, metadata[KEY_CHANGES])
    if (
        table.held_folders
        and table.notes.get(_DIMENSION_STATE_KEY) != metadata[_DIMENSION_STATE_KEY]
    ):
        unresolved_df = table.held()
        table.append(
            _write_audited_draft(warehouse, fact, unresolved_df, unresolved_df.count()),
            metadata,
            replacing=[UNRESOLVED_MONTH],
        )


def restate_payroll(
    warehouse: Warehouse, payroll_df: DataFrame, first_month: date, num_months: int
) -> None:
    """Overwrite whole months of the payroll fact with the latest, deduplicated row for each payment.

    Corrections are applied before filtering by month, since they can change a payment's date.
    Unresolved rows in those months are replaced too, and superseded rows keep their deduplication keys,
    so neither a retry nor a later load reinserts them. Raises `LoadError` if the months contain
    payments loaded from CSV files, since `payroll_df` does not include those.
    """
    table = warehouse.table(FACT_PAYROLL)
    target_months = month_keys(first_month, num_months)
    period = (first_month.replace(day=1), month_ends(first_month, num_months)[-1])
    consumed_keys_df = union_by_name(
        [table.receipts(), table.held().select(*DEDUP_KEY, MONTH_KEY)]
    )
    replaced_keys_df = consumed_keys_df.where(
        col(MONTH_KEY).isin(target_months)
    ).select(DEDUP_KEY)
    has_csv_files = (
        max(get_consumed_deliveries(warehouse, FACT_PAYROLL), default=0)
        >= MIN_FINGERPRINT
    )
    if (
        has_csv_files
        and not replaced_keys_df.where(
            col(DELIVERY_COLUMN) >= MIN_FINGERPRINT
        ).isEmpty()
    ):
        raise LoadError(
            f"The months {target_months} hold payments from CSV files, which a restatement would lose"
        )
    payments_df = (
        get_current_payments(payroll_df)
        .where(col("pay_date").between(*period))
        .select(*PAYROLL_FEED.loaded)
    )
    carryover_df = table.held().where(
        ~col("event_date").between(*period).eqNullSafe(True)
    )
    with materialized(
        add_record_hash(add_delivery_number(payments_df), PAYROLL_FEED), "payments"
    ) as corrected_df:
        events_df = payroll_events(corrected_df)
        expected_count = corrected_df.count() + carryover_df.count()
        superseded_df = replaced_keys_df.exceptAll(
            corrected_df.select(DEDUP_KEY)
        ).withColumn(MONTH_KEY, lit(SUPERSEDED_MONTH))
        fact_draft, superseded_draft = run_concurrently(
            warehouse.spark,
            lambda: _write_audited_draft(
                warehouse, FACT_PAYROLL, events_df, expected_count, carryover_df
            ),
            lambda: table.draft(superseded_df),
        )
    table.append(
        fact_draft + superseded_draft, replacing=[UNRESOLVED_MONTH, *target_months]
    )


def load_snapshots(warehouse: Warehouse, roster: DataFrame) -> None:
    """Overwrite the headcount fact with snapshots for the configured months. `roster` has one row per employee."""
    table = warehouse.table(FACT_HEADCOUNT)
    period = (
        warehouse.settings.first_snapshot_month,
        warehouse.settings.snapshot_months,
    )
    eligible_df = count_eligible_months(
        roster.dropna(subset=["department", "job_grade"]), *period
    )
    draft, expected_count = run_concurrently(
        warehouse.spark,
        lambda: table.draft(
            build_snapshot_facts(roster, warehouse.dimensions(), *period)
        ),
        lambda: eligible_df.agg(F.sum("events")).first()[0] or 0,
    )
    _validate_row_count(FACT_HEADCOUNT, draft.rows.count(), expected_count)
    table.overwrite(
        draft, warehouse.settings_note | _dimension_sync_metadata(warehouse)
    )


def _dimension_sync_metadata(warehouse: Warehouse) -> dict:
    """Return the metadata that marks a fact table as in sync with the current dimensions."""
    employee_metadata = warehouse.table(DIM_EMPLOYEE).notes
    lookup_tables = map(warehouse.table, (DIM_DEPARTMENT, DIM_JOB_GRADE))
    dimension_state = [
        employee_metadata.get(ARCHIVED_LOADS, 0),
        *(table.folders for table in lookup_tables),
    ]
    return {
        KEY_CHANGES: employee_metadata.get(KEY_CHANGES, 0),
        _DIMENSION_STATE_KEY: dimension_state,
    }


def _apply_key_changes(
    warehouse: Warehouse, fact: Fact, start_offset: int, end_offset: int
) -> None:
    """Re-key facts whose employee version no longer covers their date. Only affected months are rewritten."""
    table = warehouse.table(fact)
    change_log = key_change_log(warehouse)
    key = DIM_EMPLOYEE.key
    changes_df = change_log.read_folders(change_log.folders[start_offset:end_offset])
    versions_df = warehouse.table(DIM_EMPLOYEE).read()
    earliest_change_date = changes_df.agg(F.min("since")).first()[0] or date.max
    is_effective = is_effective_on(date_from_key("date_sk"))
    with materialized(
        find_successor_versions(changes_df, versions_df, EMPLOYEE_SCD2_CONFIG), "moves"
    ) as key_mapping_df:
        recent_df = table.read().where(
            col(MONTH_KEY) >= key_of_month(earliest_change_date)
        )
        stale_df = lookup_join(
            recent_df, key_mapping_df, key, "left_semi", is_effective, skewed=False
        )
        affected_months = stale_df.agg(collect_set(MONTH_KEY)).first()[0]
        existing_df = table.read_folders(table.folders_of(affected_months))
        rekeyed_df = lookup_join(
            existing_df, key_mapping_df, key, "left", is_effective, skewed=False
        ).withColumn(key, coalesce("new_key", key))
        draft = table.draft(rekeyed_df, WRITERS_PER_MONTH)
    _validate_row_count(fact, draft.rows.count(), existing_df.count())
    table.append(draft, {KEY_CHANGES: end_offset}, replacing=affected_months)


def _append_fact_rows(
    warehouse: Warehouse,
    fact: Fact,
    rows: DataFrame,
    delivery_totals: dict[int, Tally],
    metadata: Mapping,
) -> None:
    consumed = get_consumed_deliveries(warehouse, fact)
    consumed |= {
        delivery: totals.plus(consumed.get(delivery, Tally()))
        for delivery, totals in delivery_totals.items()
    }
    draft = _write_audited_draft(
        warehouse,
        fact,
        EVENT_BUILDER_BY_FACT[fact](rows),
        sum(totals.rows for totals in delivery_totals.values()),
    )
    warehouse.table(fact).append(
        draft,
        {
            **metadata,
            **_dimension_sync_metadata(warehouse),
            _CONSUMED_DELIVERIES_KEY: sorted(consumed.items()),
        },
    )


def _write_audited_draft(
    warehouse: Warehouse,
    fact: Fact,
    events_df: DataFrame,
    expected_count: int,
    *carryover_dfs: DataFrame,
) -> Draft:
    """Write each event as a fact or an unresolved row, and check the count for dropped or duplicated rows.

    Unresolved rows in `carryover_dfs` are copied without retrying key resolution. They count towards `expected_count`.
    """
    table = warehouse.table(fact)
    draft = table.draft_resolved(
        union_by_name(
            [resolve_keys(events_df, fact, warehouse.dimensions()), *carryover_dfs]
        )
    )
    fact_count, unresolved_count = table.count_rows(draft)
    _validate_row_count(fact, fact_count, expected_count - unresolved_count)
    return draft


def _validate_row_count(fact: Fact, written_count: int, expected_count: int) -> None:
    if written_count != expected_count:
        raise LoadError(
            f"{fact.name}: wrote {written_count} rows, but the source should give {expected_count}"
        )
