"""Typed table reads, prediction and profile sinks, and the ingest job."""

from swipeworks.sources.transactions import (
    FEED_COLUMNS,
    MODEL_GRID_COLUMNS,
    MODEL_SCORE_COLUMNS,
    NUMERIC_COLUMNS,
    TRANSACTION_COLUMNS,
    MissingColumnsError,
    distinct_rows,
    read_raw,
    read_table,
    require_columns,
    train_test,
    transactions,
    typed,
)

__all__ = [
    "FEED_COLUMNS", "MODEL_GRID_COLUMNS", "MODEL_SCORE_COLUMNS", "NUMERIC_COLUMNS",
    "TRANSACTION_COLUMNS", "MissingColumnsError", "distinct_rows", "read_raw",
    "read_table", "require_columns", "train_test", "transactions", "typed",
]
