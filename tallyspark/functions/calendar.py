"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_calendar_columns(date_col: str = "order_date") -> dict[str, Column]:
    """Calendar attributes added to every clean order line.

    weekday counts Monday as 0; month_name is the short English name and
    day_name the full one.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day": F.dayofmonth(d),
        "weekday": F.weekday(d),
        "month_name": F.date_format(d, "MMM"),
        "day_name": F.date_format(d, "EEEE"),
    }


def forecast_calendar_columns(date_col: str = "order_date") -> dict[str, Column]:
    """Calendar predictors of the forecasting table.

    year is the calendar year (not the ISO year), week the ISO week number,
    day_of_week counts Monday as 0, is_weekend is 1 on Saturday and Sunday.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
    }
