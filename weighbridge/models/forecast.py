"""Forecast next year's tonnage by fitting a linear trend to each facility's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    posexplode,
    regr_intercept,
    when,
)

from weighbridge.functions.arrays import name_at
from weighbridge.functions.measures import MEASURES, msw_measures

MIN_YEARS = 3


def linear_forecast(dated: DataFrame, year: int) -> DataFrame:
    """Forecast ``year + 1`` for each facility and measure with a value for ``year`` and enough history.

    Least squares needs only sums, so a single aggregation fits every facility's trend. Years are expressed relative
    to the forecast year, which makes the intercept the forecast.
    """
    year_offset = col("data_year") - (year + 1)
    trends_df = (
        dated.filter(col("data_year") <= year)
        .select(
            "facility_id",
            "data_year",
            posexplode(array(*msw_measures().values())).alias("pos", "tons"),
        )
        .filter(col("tons").isNotNull())
        .groupBy("facility_id", "pos")
        .agg(
            count("*").cast("int").alias("years_used"),
            F.max(when(col("data_year") == year, col("tons"))).alias("last_tons"),
            F.max("tons").alias("most_tons"),
            regr_intercept("tons", year_offset).alias("trend"),
        )
    )
    valid_df = trends_df.filter(
        (col("years_used") >= MIN_YEARS)
        & col("last_tons").isNotNull()
        & (col("most_tons") > 0)
    )
    return valid_df.select(
        "facility_id",
        name_at(MEASURES, col("pos")).alias("measure"),
        "years_used",
        "last_tons",
        greatest("trend", lit(0.0)).alias("forecast_tons"),
    )
