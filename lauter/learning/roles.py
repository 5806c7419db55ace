"""Train/test split for labelled records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HOLDOUT_MODULUS = 5


def role(label_col: str) -> Column:
    """Return 'predict' for unlabelled records; otherwise 'test' for every fifth record and 'train' for the rest."""
    is_holdout = col("record_no") % HOLDOUT_MODULUS == 0
    return (
        when(col(label_col).isNull(), "predict")
        .when(is_holdout, "test")
        .otherwise("train")
    )
