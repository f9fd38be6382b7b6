"""Parquet tables whose new contents are written whole before they take effect.

Every write goes to a new folder ``_version=<n>`` of the table. Spark marks the folder as finished
in the last step of the write, and from then on readers find it. A write that stops halfway leaves
the table as it was. Earlier versions stay until whoever runs the table removes them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitcast.session import join_path, list_folders, path_exists

VERSION = "_version="


def versions(spark: SparkSession, path: str) -> list[int]:
    """All finished versions of the table at ``path``, oldest first."""
    found = [int(name[len(VERSION):]) for name in list_folders(spark, path) if name.startswith(VERSION)]
    return sorted(n for n in found if path_exists(spark, join_path(path, f"{VERSION}{n}/_SUCCESS")))


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the current rows of the table at ``path``."""
    finished = versions(spark, path)
    return join_path(path, f"{VERSION}{finished[-1]}") if finished else path


def next_folder(spark: SparkSession, path: str) -> str:
    """A folder for a new version, later than all that were ever begun."""
    begun = [int(name[len(VERSION):]) for name in list_folders(spark, path) if name.startswith(VERSION)]
    return join_path(path, f"{VERSION}{max(begun, default=-1) + 1}")


class DailyTable:
    """A table partitioned by the date column ``day``; a load replaces only the days it has rows for.

    Each load writes the full contents of its days into one new version. A day's rows are those of
    the last finished version that holds the day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _days(self) -> dict[date, str]:
        found = {}
        for n in versions(self.spark, self.path):
            folder = join_path(self.path, f"{VERSION}{n}")
            for name in list_folders(self.spark, folder):
                if name.startswith("day="):
                    found[date.fromisoformat(name[4:])] = join_path(folder, name)
        return found

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """The rows of the days from ``first`` to ``last``; folders of other days are never opened."""
        wanted = {day: path for day, path in self._days().items()
                  if (first is None or day >= first) and (last is None or day <= last)}
        return self._rows(wanted)

    def _rows(self, folders: dict[date, str]) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        out = self.spark.createDataFrame([], self.schema)
        by_version: dict[str, list[str]] = {}
        for path in folders.values():
            by_version.setdefault(path.rsplit("/", 1)[0], []).append(path)
        for folder, paths in by_version.items():
            rows = self.spark.read.schema(self.schema).option("basePath", folder).parquet(*sorted(paths))
            out = out.unionByName(rows.select(*names))
        return out

    def merge(self, rows: DataFrame) -> None:
        """Add ``rows`` to the days they belong to. Rows that the table already holds change nothing."""
        days = {r["day"] for r in rows.select("day").distinct().collect()}
        if not days:
            return
        stored = self._rows({day: path for day, path in self._days().items() if day in days})
        target = next_folder(self.spark, self.path)
        both = rows.select(*[f.name for f in self.schema.fields]).unionByName(stored).distinct()
        # a day's rows go to as many tasks as its size asks for, not to one
        both.hint("rebalance", "day").write.partitionBy("day").parquet(target)

