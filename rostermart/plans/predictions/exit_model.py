"""Attrition model that predicts which employees are likely to leave within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, datediff, expr, lit

from rostermart.functions.people import valid_risk_score
from rostermart.operators.outcomes import label_employee_exits
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts
from rostermart.sources.folders import Folder, OwnedFolder
from rostermart.sources.scratch import create_scratch_folder

NEUTRAL_RISK_SCORE = 50

# Model features, as SQL expressions over an employee's record at the cutoff date.
FEATURES = (
    "(risk_score - 50) / 50",
    "ln(1 + tenure_days / 365) - 1",
    "tenure_days < 365",
    "coalesce(employment_type != 'Permanent', false)",
)


def train_exit_model(employees: DataFrame, year: int, model_dir: str) -> None:
    """Fit and save a logistic regression model of the exits in `year`, using extracts up to that year's end."""
    cutoff_date = date(year, 1, 1)
    history = employees.where(col("load_date") <= date(year, 12, 31))
    training_data = _with_features(
        label_employee_exits(history, cutoff_date, year), cutoff_date
    ).selectExpr("features", "double(has_left) AS label", "1D AS weight")
    # Add one low-weight example per class so the model still fits in a year with no exits or employees.
    prior = employees.sparkSession.range(0, 2, numPartitions=1).select(
        array_to_vector(lit([0.0] * len(FEATURES))), col("id").cast("double"), lit(0.01)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    estimator.fit(training_data.union(prior)).save(model_dir)


def score_staff(employees: DataFrame, year: int, model_dir: str) -> DataFrame:
    """Score employees active at the end of `year - 1` with a saved model, and include whether they left in `year`."""
    cutoff_date = date(year - 1, 12, 31)
    scoring_data = _with_features(
        label_employee_exits(employees, cutoff_date, year), cutoff_date
    )
    return (
        LogisticRegressionModel.load(model_dir)
        .transform(scoring_data)
        .select(
            "employee_id",
            vector_to_array("probability")[1].alias("exit_probability"),
            col("has_left").alias(f"left_in_{year}"),
        )
    )


def attrition_prediction(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the previous year's exits and predict each employee's probability of leaving in `year`.

    Each model is saved in its own folder under `model_dir`, so earlier models are not overwritten.
    """
    employees = Extracts(spark, data_dir).employees
    model_folder = (
        OwnedFolder(Folder(spark, model_dir), f"exits-{year - 1}-")
        if model_dir
        else create_scratch_folder(spark, "exits")
    )
    train_exit_model(employees, year - 1, model_folder.path)
    return score_staff(employees, year, model_folder.path)


def _with_features(employees: DataFrame, cutoff_date: date) -> DataFrame:
    input_cols = {
        "risk_score": coalesce(valid_risk_score(), lit(NEUTRAL_RISK_SCORE)),
        "tenure_days": datediff(lit(cutoff_date), "hire_date"),
    }
    features = array(*(expr(feature).cast("double") for feature in FEATURES))
    return employees.withColumns(input_cols).withColumn(
        "features", array_to_vector(features)
    )
