"""Date-based split between the training and holdout periods."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_START = dt.date(2025, 4, 7)


def is_training_day(holdout_start: dt.date) -> Column:
    return F.col("menu_date") < F.lit(holdout_start)
