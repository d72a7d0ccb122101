"""Stored tables registered in the Spark SQL catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sensefinder.sources import files
from sensefinder.sources.store import StoredTable


@dataclass(frozen=True)
class CatalogTable(StoredTable):
    """A stored table that is also registered in the session catalog as the external table ``name``.

    The folder is the source of truth. The catalog only points to committed versions, and :meth:`create`
    and :meth:`read` resync it if a replacement was interrupted before registration or ran elsewhere.
    A name already used by another table or view is rejected, so unrelated data is never dropped.
    """

    name: str

    def create(self, schema: str) -> None:
        super().create(schema)
        self._register()

    def replace(self, rows: DataFrame) -> DataFrame:
        self._registered_folder()
        super().replace(rows)
        return self.read()

    def read(self) -> DataFrame:
        self._register()
        return self.spark.table(self.name)

    def _register(self) -> None:
        current_path = files.qualify_path(self.spark, self.require())
        registered_path = self._registered_folder()
        if registered_path == current_path:
            return
        stored_df = self.spark.read.parquet(current_path)
        sql_args = {"name": self.name}
        if registered_path and self.spark.table(self.name).dtypes == stored_df.dtypes:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                sql_args | {"folder": current_path},
            )
            return
        # The catalog cannot change a Parquet table's schema in place.
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
        self.spark.catalog.createTable(
            self.name, current_path, "parquet", stored_df.schema
        )

    def _registered_folder(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        metadata_rows = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        folder = (
            files.qualify_path(self.spark, metadata["Location"])
            if metadata.get("Type") == "EXTERNAL"
            else ""
        )
        if not folder.startswith(
            f"{files.qualify_path(self.spark, self.location)}/version-"
        ):
            raise ValueError(
                f"the name {self.name} belongs to a table that is not stored at {self.location}"
            )
        return folder
