"""Access to the tables that jobs store in an output folder."""

from pyspark.sql import SparkSession

from shelfmark.scratch import scratch_folder
from shelfmark.sources.tables import Table


class Warehouse:
    """A folder of stored tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Return the warehouse in ``folder``, or a new temporary one scoped to the application if none is given."""
        return cls(spark, folder or scratch_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.folder, name)
