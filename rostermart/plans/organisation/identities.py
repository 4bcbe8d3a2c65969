"""Entity resolution for people recorded under more than one employee ID."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    lit,
    translate,
    trim,
)

from rostermart.functions.text import empty_to_null
from rostermart.operators.components import connected_components
from rostermart.operators.joins import lookup_join
from rostermart.operators.latest import get_current_employees
from rostermart.operators.skew import materialize_if_large
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize


def linked_employee_records(
    spark: SparkSession, data_dir: str, max_key_frequency: int = 20
) -> DataFrame:
    """Group the employee IDs that share an email, a phone number, or a name and birth date.

    Match keys shared by more than `max_key_frequency` employees, such as a switchboard number, are
    ignored. Employees sharing any other key are linked to their minimum ID rather than pairwise.
    """
    match_keys = array(
        concat(lit("email "), _normalise_text("email")),
        concat(lit("phone "), _normalise_text("phone")),
        concat(
            lit("born "),
            col("date_of_birth").cast("string"),
            lit(" "),
            _normalise_text("full_name"),
        ),
    )
    employees = get_current_employees(Extracts(spark, data_dir).employees)
    employees = materialize(
        employees.select("employee_id", array_compact(match_keys).alias("clues")),
        "clues",
    )
    employee_keys = employees.select("employee_id", explode("clues").alias("clue"))
    shared_keys = (
        employee_keys.groupBy("clue")
        .count()
        .where(col("count").between(2, max_key_frequency))
        .select("clue")
    )
    edges = lookup_join(
        employee_keys, materialize_if_large(shared_keys), "clue", "left_semi"
    ).select(
        "employee_id",
        F.min("employee_id").over(Window.partitionBy("clue")).alias("least_holder"),
    )
    non_root_nodes = connected_components(edges, "employee_id", "least_holder")
    sizes = non_root_nodes.groupBy("component").agg(
        (count("*") + 1).alias("group_size")
    )
    components = lookup_join(non_root_nodes, sizes, "component").unionByName(
        sizes.withColumn("node", col("component"))
    )
    return employees.join(
        components, col("employee_id") == col("node"), "left"
    ).selectExpr(
        "employee_id",
        "coalesce(component, employee_id) AS person_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _normalise_text(col_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, returning null if the result is empty."""
    return translate(empty_to_null(trim(col_name)), ascii_uppercase, ascii_lowercase)
