"""Deterministic hash-based train/test split."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions import ColumnLike

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def role(key: ColumnLike, has_label: Column) -> Column:
    """Assign a split, holding out the 3/16 of labelled keys whose SHA-256 starts with 0, 1 or 2.

    A key stays in the same split as the data grows, so accuracy is comparable over time.
    """
    return (
        F.when(~has_label, UNLABELLED)
        .when(F.sha2(key, 256) < "3", TEST)
        .otherwise(TRAIN)
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("role") == TRAIN)


def report_accuracy(
    predictions: DataFrame, is_correct: Column, model_name: str
) -> float | None:
    """Log and return the test set accuracy, or None if there are no test rows to evaluate."""
    test_df = predictions.filter(F.col("role") == TEST)
    accuracy, n_rows = test_df.agg(F.avg(is_correct.cast("int")), F.count("*")).first()
    if accuracy is None:
        log.warning("%s could not be tested", model_name)
    else:
        log.info("%s: accuracy %.3f on %d test rows", model_name, accuracy, n_rows)
    return accuracy
