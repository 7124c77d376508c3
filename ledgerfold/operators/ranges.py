"""Range join between dates and the date ranges that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, year


def join_days_to_ranges(
    days: DataFrame, date_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join ``days`` to ``ranges`` where ``date_col`` falls in ``[start_col, end_col)``.

    Each range is exploded into one row per year it spans. This allows an equi-join on the year,
    whereas the range condition alone would require a nested loop join.
    """
    years = explode(sequence(year(start_col), year(end_col)))
    ranges_by_year = ranges.where(col(start_col) < col(end_col)).withColumn(
        "_year", years
    )
    return (
        days.withColumn("_year", year(date_col))
        .join(ranges_by_year, "_year")
        .where((col(date_col) >= col(start_col)) & (col(date_col) < col(end_col)))
        .drop("_year")
    )
