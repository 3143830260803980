"""Typed reads of the card-transaction tables.

Tables are read by column *name* and checked before any row is read, so a
table with a missing or renamed column fails early instead of producing a
wrong answer later.  Exact copies (rows equal in ``trans_num``, which the
exporter guarantees are whole-row copies) are removed with a keyed
de-duplication; Catalyst prunes the columns a job does not use, so only the
needed columns take part in that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 22 transaction columns as exported, with their Spark types.
TRANSACTION_COLUMNS: list[tuple[str, str]] = [
    ("trans_num", "string"),
    ("trans_date_trans_time", "string"),
    ("cc_num", "bigint"),
    ("merchant", "string"),
    ("category", "string"),
    ("amt", "double"),
    ("first", "string"),
    ("last", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip", "int"),
    ("lat", "double"),
    ("long", "double"),
    ("city_pop", "bigint"),
    ("job", "string"),
    ("dob", "string"),
    ("unix_time", "bigint"),
    ("merch_lat", "double"),
    ("merch_long", "double"),
    ("is_fraud", "int"),
]

# The live feed carries two delivery columns and no label.
FEED_COLUMNS: list[tuple[str, str]] = (
    [("delivery_seq", "bigint"), ("received_at", "timestamp_ntz")]
    + [c for c in TRANSACTION_COLUMNS if c[0] != "is_fraud"]
)

MODEL_SCORE_COLUMNS: list[tuple[str, str]] = [
    ("model_name", "string"),
    ("trans_num", "string"),
    ("amt_pred", "double"),
    ("fraud_score", "double"),
    ("fraud_pred", "int"),
]

MODEL_GRID_COLUMNS: list[tuple[str, str]] = [
    ("model_name", "string"),
    ("task", "string"),
    ("family", "string"),
    ("n_trees", "int"),
    ("max_depth", "int"),
    ("learning_rate", "double"),
    ("subsample", "double"),
    ("created_at", "timestamp_ntz"),
]

NUMERIC_COLUMNS = ["cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time",
                   "merch_lat", "merch_long", "is_fraud"]

TABLE_LAYOUTS = {
    "card_txn_train": TRANSACTION_COLUMNS,
    "card_txn_test": TRANSACTION_COLUMNS,
    "txn_feed": FEED_COLUMNS,
    "model_scores": MODEL_SCORE_COLUMNS,
    "model_grid": MODEL_GRID_COLUMNS,
}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, names, table: str = "table") -> None:
    """Raise ``MissingColumnsError`` unless every name is a column of ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def typed(df: DataFrame, layout: list[tuple[str, str]], table: str = "table",
          required=None) -> DataFrame:
    """Select the layout's columns by name, cast to the declared types.

    ``required`` (default: every layout column) must be present; optional
    layout columns that are absent become typed NULLs.  Casts use
    ``try_cast`` so an unexpected value becomes NULL instead of failing the
    job under ANSI mode.  Columns already of the right type pass untouched.
    """
    names = [n for n, _ in layout]
    require_columns(df, required if required is not None else names, table)
    types = dict(df.dtypes)
    cols = []
    for name, dtype in layout:
        if name not in types:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif types[name] == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table exactly as exported (all columns, copies included)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a comma-separated transaction export, one per record, by header name.

    Spaces before a field are skipped, also before an opening quote; spaces
    within quotes or after the text stay.  Quoted fields may hold commas,
    doubled quotes and line breaks, so each file is read by one task; an empty
    field is NULL.
    """
    raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True).option("multiLine", True)
           .option("escape", '"').csv(path))
    return typed(raw, TRANSACTION_COLUMNS, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A known table, checked and typed by column name."""
    return typed(read_raw(spark, data_dir, name), TABLE_LAYOUTS[name], name)


def distinct_rows(df: DataFrame, key: str = "trans_num") -> DataFrame:
    """Drop exact copies.

    Copies share their key, so de-duplicating on the key alone is exact and
    shuffles a single hashable column plus whatever columns the consumer
    keeps; partial aggregation merges copies inside each map task first.
    """
    return df.dropDuplicates([key])


def transactions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct, typed rows of a transaction table."""
    return distinct_rows(read_table(spark, data_dir, name))


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct typed training and held-out transactions."""
    return (transactions(spark, data_dir, "card_txn_train"),
            transactions(spark, data_dir, "card_txn_test"))
