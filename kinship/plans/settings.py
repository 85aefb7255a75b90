"""The standard run: the parameters most analyses use unless they say otherwise."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.sources.tables import read_table

#: Edge-weight percentile of the standard run.
WEIGHT_PERCENTILE = 99.0
#: Contract-popularity percentile of the standard run.
POPULARITY_PERCENTILE = 99.0
#: Similarity from which a pair counts as strongly similar.
STRONG = 0.5


@dataclass(frozen=True)
class Tables:
    """Access to the tables of one folder."""

    spark: SparkSession
    root: str

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def transactions(self) -> DataFrame:
        return self("tx_daily")

    def deny(self) -> DataFrame:
        """Every deny entry exactly as typed, one column ``to_address``."""
        return self("deny_contracts").select(F.col("entry").alias("to_address"))
