"""Tables that grow together, batch by batch.

Each batch writes its rows to a folder of its own in every table, and last of all one small
file to the ledger. Readers go through views that show only batches with a ledger file. So a
batch appears in all tables at once, a batch that stopped half-way shows nowhere, and a repeated
one overwrites only what nobody has seen yet.

Stored batches can be written anew as a batch below zero. It takes the place of the old ones, for
readers too, when the one small file that names them is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER, REPLACED = "ledger", "replaced"

#: Batch folders that this process wrote.
_written_here: set[str] = set()


class CommittedTables:
    """The tables ``schemas`` and their ``ledger`` under ``root``, seen through views in ``database``."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str], ledger: str, database: str):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self.schemas = {**schemas, REPLACED: "name string, old_batch int", LEDGER: ledger}
        for name in self.schemas:
            if not self.is_written(name, -1):
                self.empty(name, -1)

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def is_written(self, name: str, batch_id: int) -> bool:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._path(name, batch_id)}/_SUCCESS")
        return file.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(file)

    def _shown(self, name: str, columns: str) -> str:
        table, ledger, replaced = (f"parquet.`{self.root}/{t}`" for t in (name, LEDGER, REPLACED))
        return (
            f"SELECT {columns} FROM {table} AS stored "
            f"WHERE batch_id IN (SELECT batch_id FROM {ledger} UNION ALL SELECT batch_id FROM {replaced}) "
            f"AND NOT EXISTS (SELECT 1 FROM {replaced} AS r WHERE r.name = '{name}' AND r.old_batch = stored.batch_id)"
        )

    def create_view(self, name: str, columns: str, where: str = "true") -> None:
        """Show ``columns`` of a table's committed rows as ``database.name``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {self._shown(name, columns)} AND {where}")

    def shown(self, name: str) -> DataFrame:
        """The rows of a table that readers see, with their ``batch_id``."""
        return self.spark.sql(self._shown(name, "*"))

    def is_committed(self, batch_id: int) -> bool:
        return self.is_written(LEDGER, batch_id)

    def stored(self, name: str) -> DataFrame:
        """All rows in a table's files, whether readers see them or not."""
        return self.spark.read.schema(f"{self.schemas[name]}, batch_id int").parquet(f"{self.root}/{name}")

    def hidden_batches(self, name: str) -> list[int]:
        """Batches that hold rows which no reader sees: replaced ones, and those of a load that stopped."""
        batches = self.stored(name).select("batch_id").distinct()
        return [r.batch_id for r in batches.join(self.shown(name).select("batch_id").distinct(), "batch_id", "left_anti").collect()]

    def clear_hidden(self, name: str) -> list[str]:
        """Empty the hidden batches that this run wrote; returns the folders of the others, which are left as they are."""
        left = []
        for batch_id in self.hidden_batches(name):
            if self._path(name, batch_id) in _written_here:
                self.empty(name, batch_id)
            else:
                left.append(self._path(name, batch_id))
        return left

    def empty(self, name: str, batch_id: int) -> None:
        """Leave a batch of a table without rows."""
        self.write(name, self.spark.createDataFrame([], self.schemas[name]), batch_id)

    def replace(self, name: str, old_batches: list[int], batch_id: int) -> None:
        """Show the rewritten batch ``batch_id`` (below zero) of a table in place of the old ones."""
        rows = self.spark.createDataFrame([(name, old) for old in old_batches], self.schemas[REPLACED])
        self.write(REPLACED, rows.coalesce(1), batch_id)

    def before(self, name: str, batch_id: int) -> DataFrame:
        """All rows of earlier batches."""
        return self.stored(name).where(F.col("batch_id") < batch_id)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows of a table; they show once the batch is committed."""
        rows.write.mode("overwrite").parquet(self._path(name, batch_id))
        _written_here.add(self._path(name, batch_id))
        return self.spark.read.schema(self.schemas[name]).parquet(self._path(name, batch_id))

    def commit(self, rows: list[tuple], batch_id: int) -> None:
        """Make the batch visible. Its ledger is one file, which appears at once."""
        ledger = self.spark.createDataFrame(rows, self.schemas[LEDGER]).coalesce(1)
        ledger.write.mode("overwrite").parquet(self._path(LEDGER, batch_id))

    def ledger(self) -> DataFrame:
        return self.stored(LEDGER).drop("batch_id")
