"""Reading the landing tables from a folder of Parquet files.

A landing folder holds one Parquet dataset per table (``<root>/<name>.parquet``):
the run ledger (``job_definitions``, ``job_runs``), the vendor bodies landed as
JSON text (``landed_symbols``, ``landed_candles``, ``landed_profiles``) and the
log of failed vendor requests (``fetch_errors``). Readers are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "job_definitions",
    "job_runs",
    "landed_symbols",
    "landed_candles",
    "landed_profiles",
    "fetch_errors",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table lazily."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Landing:
    """Lazy handles on every table of one landing folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def job_definitions(self) -> DataFrame:
        return self.table("job_definitions")

    @property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    @property
    def landed_symbols(self) -> DataFrame:
        return self.table("landed_symbols")

    @property
    def landed_candles(self) -> DataFrame:
        return self.table("landed_candles")

    @property
    def landed_profiles(self) -> DataFrame:
        return self.table("landed_profiles")

    @property
    def fetch_errors(self) -> DataFrame:
        return self.table("fetch_errors")
