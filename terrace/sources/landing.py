"""The publisher's monthly Parquet files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.months import require_month
from terrace.sources.literals import empty_frame
from terrace.sources.storage import Folder
from terrace.trips import SOURCE_MONTH_COL

_PLACEHOLDER = "{month}"


@dataclass(frozen=True)
class MonthlyFiles:
    """Where each month's file or folder lies, such as ``/landing/trips_{month}.parquet``."""

    template: str

    def __post_init__(self) -> None:
        if _PLACEHOLDER not in self.template:
            raise ValueError(
                f"the location template {self.template!r} lacks {_PLACEHOLDER}"
            )

    def location(self, month: str) -> str:
        """Return the path for ``month``, raising an error if the month is malformed."""
        return self.template.replace(_PLACEHOLDER, require_month(month))

    def read(self, spark: SparkSession, month: str) -> DataFrame:
        """Read one month using the file's own schema, since the schema changes over time."""
        return spark.read.parquet(self.location(month))


def split_by_month(
    feed_df: DataFrame, months: Iterable[str], output_path: str
) -> MonthlyFiles:
    """Write the given ``months`` of a combined feed to a new directory, partitioned by month.

    The files omit the ``source_month`` column. A month with no rows gets an empty file.
    """
    months = [require_month(month) for month in months]
    files = MonthlyFiles(f"{output_path}/{SOURCE_MONTH_COL}={_PLACEHOLDER}")
    feed_df.filter(F.col(SOURCE_MONTH_COL).isin(months)).write.partitionBy(
        SOURCE_MONTH_COL
    ).parquet(output_path)
    output_dir = Folder(feed_df.sparkSession, output_path)
    for month in months:
        if not output_dir.has(f"{SOURCE_MONTH_COL}={month}"):
            empty_frame(
                feed_df.sparkSession, feed_df.drop(SOURCE_MONTH_COL).schema
            ).write.parquet(files.location(month))
    return files
