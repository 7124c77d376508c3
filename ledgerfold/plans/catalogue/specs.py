"""Read the job catalogue and apply its defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, greatest, lit

from ledgerfold.functions.periods import DEFAULT_DATES, date_literal
from ledgerfold.sources.tables import read_table


def read_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``job_specs``, defaulting null dates and clamping ``window_days`` to at least 1."""
    defaults = {
        "start_date": coalesce("start_date", date_literal(DEFAULT_DATES.start)),
        "end_date": coalesce("end_date", date_literal(DEFAULT_DATES.end)),
        "window_days": greatest("window_days", lit(1)),
    }
    return read_table(spark, data_dir, "job_specs").withColumns(defaults)
