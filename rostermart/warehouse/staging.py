"""Populate the staging tables and load the star schema from them.

A staging table is the warehouse's own copy of the data about to be loaded. It is overwritten when
populated and truncated once its rows are loaded, and its metadata tracks the source files already
processed. Source files are never modified.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql.functions import col

from rostermart.operators.arrivals import add_delivery_number
from rostermart.operators.latest import load_dates
from rostermart.schemas import DIM_EMPLOYEE, EMPLOYEE_FEED, FACT_HEADCOUNT, Fact, Feed
from rostermart.session import run_concurrently
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.dimension_loads import (
    extend_employees,
    load_roster_and_dimensions,
)
from rostermart.warehouse.fact_loads import (
    FEED_BY_FACT,
    append_deliveries,
    catch_up_facts,
    load_snapshots,
)
from rostermart.warehouse.store import Warehouse


def get_loaded_fingerprints(warehouse: Warehouse, feed: Feed) -> set[int]:
    """Return the fingerprints of the feed's files that have been staged and fully loaded."""
    return set(warehouse.staging(feed).notes.get("cleared", []))


def build_staging_metadata(fingerprints: Iterable[int]) -> dict:
    """Build the metadata committed with staged rows, recording which files are fully staged."""
    return {"staged": sorted(fingerprints)}


def stage_extracts(warehouse: Warehouse, feed: Feed, extracts: Extracts) -> None:
    """Stage the deliveries that have rows in new or changed files, keeping only the columns the star schema uses.

    Each delivery is staged in full, including its rows from older files, so that a late-arriving duplicate
    can be distinguished from the row already loaded. Downstream loads then consume only the new rows.
    """
    staging = warehouse.staging(feed)
    files = extracts.files(feed)
    loaded_fingerprints = get_loaded_fingerprints(warehouse, feed)
    new_files = {
        fingerprint: path
        for fingerprint, path in files.items()
        if fingerprint not in loaded_fingerprints
    }
    if not new_files:
        staging.truncate(build_staging_metadata([]))
        return
    source_df = extracts.read(feed)
    if len(new_files) < len(files):
        source_df = source_df.where(
            col("load_date").isin(
                load_dates(extracts.read_parts(feed, new_files.values()))
            )
        )
    staging.overwrite(
        add_delivery_number(source_df.select(*feed.loaded)),
        build_staging_metadata(new_files),
    )


def reset_staging(warehouse: Warehouse, feed: Feed) -> None:
    """Truncate a staging table after a load, and mark its files as loaded so they are not staged again."""
    staging = warehouse.staging(feed)
    loaded_fingerprints = get_loaded_fingerprints(warehouse, feed).union(
        staging.notes.get("staged", [])
    )
    staging.truncate(
        {"cleared": sorted(loaded_fingerprints), **build_staging_metadata([])}
    )


def load_staged_facts(warehouse: Warehouse, fact: Fact) -> None:
    """Bring a transaction fact up to date and truncate its staging table, so a second call loads nothing."""
    staging = warehouse.staging(FEED_BY_FACT[fact])
    catch_up_facts(warehouse, fact)
    if staging.folders:
        append_deliveries(warehouse, fact, staging.read())
    reset_staging(warehouse, FEED_BY_FACT[fact])


def load_feeds(
    warehouse: Warehouse, stage_feed: Callable[[Feed], None], snapshots: bool = True
) -> None:
    """Stage each feed with `stage_feed`, then load the dimensions followed by the facts that reference them.

    Existing facts are synced with new extracts, so the result is the same whether a payment or its
    employee arrives first. The employee staging table is truncated last, so retrying an
    interrupted run repeats every step that depends on it.
    """

    def load_employees() -> bool:
        stage_feed(EMPLOYEE_FEED)
        employees_df = warehouse.staging(EMPLOYEE_FEED).read()
        if has_rows := not employees_df.isEmpty():
            load_roster_and_dimensions(warehouse, employees_df)
        return has_rows

    fact_staging_tasks = (partial(stage_feed, feed) for feed in FEED_BY_FACT.values())
    has_extracts, *_ = run_concurrently(
        warehouse.spark, load_employees, *fact_staging_tasks
    )
    load_tasks = [partial(load_staged_facts, warehouse, fact) for fact in FEED_BY_FACT]
    roster_df = warehouse.roster.read()
    if has_extracts or not warehouse.follows_settings(DIM_EMPLOYEE):
        load_tasks.append(partial(extend_employees, warehouse, roster_df))
    if snapshots and (has_extracts or not warehouse.follows_settings(FACT_HEADCOUNT)):
        load_tasks.append(partial(load_snapshots, warehouse, roster_df))
    run_concurrently(warehouse.spark, *load_tasks)
    reset_staging(warehouse, EMPLOYEE_FEED)
