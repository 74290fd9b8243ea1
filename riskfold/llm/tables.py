"""Small helpers for tables that an operator writes and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import new_run_dir


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened by underscores until no column of ``df`` has it."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


class Workspace:
    """A fresh folder in the shared storage for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self._count = spark, new_run_dir(spark, job), 0

    def store(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write the table and return it as read back: its lineage is cut and its size is known."""
        self._count += 1
        path = f"{self.path}/{self._count:03d}_{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
