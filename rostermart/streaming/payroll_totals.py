"""Running payroll totals in which corrections supersede the original payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostermart.functions.dates import month_start
from rostermart.functions.records import gross_pay
from rostermart.schemas import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    PAYROLL_FEED,
    TEXT,
    Field,
    to_struct_type,
)
from rostermart.sources.tables import Table
from rostermart.streaming.journal import read_batch_entries, append_to_journal
from rostermart.streaming.runner import MicroBatch, StreamingLoad
from rostermart.warehouse.store import Warehouse

_GROUP_FIELDS = (Field("month_start", DATE), Field("department", TEXT))

# Track non-null counts so that a sum reverts to null when all of its amounts are retracted.
_AGGREGATE_FIELDS = (
    Field("payment_count", BIGINT),
    Field("gross_sum", MONEY_TOTAL),
    Field("gross_count", BIGINT),
    Field("net_sum", MONEY_TOTAL),
    Field("net_count", BIGINT),
)


def payroll_totals(warehouse: Warehouse) -> DataFrame:
    """Return payroll totals by month and department as of the latest batch."""
    return (
        _open_totals_table(warehouse)
        .read()
        .selectExpr(
            "month_start",
            "department",
            "payment_count",
            "if(gross_count > 0, gross_sum, NULL) AS total_gross",
            "if(net_count > 0, net_sum, NULL) AS total_net",
        )
    )


def update_totals(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add a batch's new payments to the stored totals and subtract the payments they supersede."""
    totals = _open_totals_table(warehouse)
    if not batch.is_new_to(totals):
        return
    payments_df = batch.rows.select(
        "payroll_id",
        "load_date",
        month_start("pay_date").alias("month_start"),
        "department",
        gross_pay().alias("gross"),
        col("net_pay_usd").alias("net"),
    )
    entries_df = read_batch_entries(
        append_to_journal(warehouse, batch, payments_df, "payroll_id"), batch
    )
    deltas_df = entries_df.selectExpr(
        "month_start",
        "department",
        "sign AS payment_count",
        "if(sign > 0, gross, -gross) AS gross_sum",
        "if(gross IS NULL, 0, sign) AS gross_count",
        "if(sign > 0, net, -net) AS net_sum",
        "if(net IS NULL, 0, sign) AS net_count",
    )
    updated_df = (
        totals.read()
        .unionByName(deltas_df)
        .groupBy(*(field.name for field in _GROUP_FIELDS))
        .agg(*(F.sum(field.name).alias(field.name) for field in _AGGREGATE_FIELDS))
    )
    totals.overwrite(updated_df.where("payment_count > 0"), batch.notes)


def _open_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.open(
        "payroll_totals", to_struct_type(_GROUP_FIELDS + _AGGREGATE_FIELDS)
    )


PAYROLL_TOTALS = StreamingLoad(
    "payroll_totals",
    PAYROLL_FEED,
    (
        "payroll_id",
        "pay_date",
        "department",
        "monthly_salary_usd",
        "overtime_pay_usd",
        "net_pay_usd",
        "load_date",
    ),
    update_totals,
)
