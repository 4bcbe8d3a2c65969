"""Read and validate incoming CSV files against an explicit schema.

Use `read_staging_csv` for trusted files: a single malformed line fails the job. Otherwise, use
`read_lines` and `parse_lines`, which assign exactly one parse outcome to each line. They avoid
Spark's CSV parser because it repairs malformed quoting and parses dates and numbers leniently.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rostermart.schemas import DATE, FLAG, INT, TEXT, Feed, Field, to_struct_type
from rostermart.sources.folders import Folder
from rostermart.sources.scratch import materialize, materialized
from rostermart.sources.tables import create_empty_df

# Parse outcomes, in the order the checks are applied.
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
ACCEPTED = "accepted"
PARSE_OUTCOMES = (SKIPPED, BAD_SHAPE, BAD_VALUE, TOO_LONG, ACCEPTED)

LINE_FIELDS = (
    Field("file_name", TEXT),
    Field("line_no", INT),
    Field("line_text", TEXT),
)
LINE_SCHEMA = to_struct_type(LINE_FIELDS)

# Writes an intermediate DataFrame under a purpose label and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+)'
_VALUE_PATTERNS = {
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    INT: "-?[0-9]++",
    FLAG: "(?i:true|false|0|1)",
}
_DECIMAL_PATTERN = "-?[0-9]++(?:[.][0-9]++)?"

# Split a line into fields, removing quotes and trailing spaces; null if the quoting is malformed.
# Most lines have no quotes or trailing spaces and take the fast path in the first branch.
_SPLIT_LINE_SQL = rf"""
    CASE WHEN NOT contains(line_text, '"') AND NOT contains(line_text || ',', ' ,')
         THEN split(line_text, ',')
         WHEN NOT contains(line_text, '"')
         THEN transform(split(line_text, ','), field -> rtrim(field))
         WHEN line_text RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
         THEN transform(
             regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),'),
             field -> rtrim(if(
                 startswith(field, '"'),
                 replace(substr(field, 2, length(rtrim(field)) - 2), '""', '"'),
                 field)))
    END"""


def read_staging_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read CSV files with one header row, mapping columns by position. Malformed lines raise when scanned."""
    return spark.read.csv(
        path,
        schema=feed.schema,
        header=True,
        escape='"',
        dateFormat="yyyy-MM-dd",
        mode="FAILFAST",
    )


@contextmanager
def delivered_lines(
    spark: SparkSession, folder: str, feed: Feed
) -> Iterator[DataFrame]:
    """Yield the result of `read_lines` and delete its temporary files on exit."""
    with ExitStack() as stack:
        yield read_lines(
            spark,
            folder,
            feed,
            lambda df, purpose: stack.enter_context(materialized(df, purpose)),
        )


def read_lines(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Read a feed's raw lines from a delivery folder, with file names and line numbers.

    A feed arrives either as files such as `payroll_202501.csv` or as a landing table of raw lines
    such as `csv_payroll_lines.parquet`. Return an empty DataFrame if the feed is missing.
    """
    delivery = Folder(spark, folder)
    if not delivery.exists():
        raise FileNotFoundError(folder)
    names = delivery.names()
    landing_table = f"csv_{feed.label}_lines.parquet"
    if landing_table in names:
        return spark.read.schema(LINE_SCHEMA).parquet(
            f"{delivery.path}/{landing_table}"
        )
    files = [
        name
        for name in names
        if name.startswith(feed.label) and name.endswith((".csv", ".csv.gz"))
    ]
    if files:
        return land_csv_files(
            spark, [f"{delivery.path}/{name}" for name in files], materializer
        )
    return create_empty_df(spark, LINE_SCHEMA)


def land_csv_files(
    spark: SparkSession, paths: list[str], materializer: Materializer = materialize
) -> DataFrame:
    """Read text files and assign line numbers without requiring any task to read a whole file.

    Lines are numbered within each input split, then offset by the line counts of the file's earlier
    splits. Positions are materialized first because a second scan might split the files differently.
    """
    lines_df = materializer(
        spark.read.text(paths).select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (cumulative_lines - col("last_position")).alias("offset"))
    )
    line_no = (col("position") + col("offset")).alias("line_no")
    return lines_df.join(materializer(offsets_df, "offsets"), split_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each line's parse `outcome` and the feed's typed columns, which are valid only for accepted lines.

    The header (line 1) and blank lines are skipped. Trailing spaces are trimmed and empty fields become null.
    Extra decimal places are rounded half away from zero. A malformed line never affects other lines.
    """
    input_columns = lines_df.columns
    indexed_fields = list(enumerate(feed.fields))
    bad_value_sql = " OR ".join(
        f"(get(fields, {index}) != '' AND {field.name} IS NULL)"
        for index, field in indexed_fields
        if field.type != TEXT
    )
    too_long_sql = " OR ".join(
        f"length({field.name}) > {field.max_length}"
        for field in feed.fields
        if field.max_length
    )
    outcome_sql = f"""
        CASE WHEN line_no = 1 OR rtrim(line_text) = '' THEN '{SKIPPED}'
             WHEN fields IS NULL OR size(fields) != {len(feed.fields)} THEN '{BAD_SHAPE}'
             WHEN {bad_value_sql or 'false'} THEN '{BAD_VALUE}'
             WHEN {too_long_sql or 'false'} THEN '{TOO_LONG}'
             ELSE '{ACCEPTED}'
        END AS outcome"""
    return (
        # Exploding a single-element array stops filter pushdown from re-splitting the line for every field.
        lines_df.selectExpr(
            *input_columns, f"explode(array({_SPLIT_LINE_SQL})) AS fields"
        )
        .selectExpr(
            "*", *(_build_cast_sql(index, field) for index, field in indexed_fields)
        )
        .selectExpr(*input_columns, outcome_sql, *feed.columns)
    )


def _build_cast_sql(index: int, field: Field) -> str:
    """Build SQL that casts the field at `index` to its type, yielding null if it is empty or invalid."""
    raw_sql = f"get(fields, {index})"
    if field.type == TEXT:
        return f"if({raw_sql} = '', NULL, {raw_sql}) AS {field.name}"
    pattern = _VALUE_PATTERNS.get(field.type, _DECIMAL_PATTERN)
    cast_sql = f"try_cast({raw_sql} AS {field.type.simpleString()})"
    return rf"if({raw_sql} RLIKE r'\A{pattern}\z', {cast_sql}, NULL) AS {field.name}"
