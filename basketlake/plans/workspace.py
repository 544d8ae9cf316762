"""An isolated data lake workspace for a single plan run."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract, sha2
from pyspark.sql.types import StructType

from basketlake.functions.paths import percent_encode_parts
from basketlake.operators import uploads
from basketlake.operators.notifications import folder_of_object
from basketlake.session import new_scratch_path
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.filesystem import qualify_path
from basketlake.sources.folders import Folder
from basketlake.sources.foreign_files import write_member_files
from basketlake.sources.layouts import RAW_TABLE, REFINED_TABLE, Layout


class Workspace:
    """Provides unique paths in the shared scratch space and table addresses in per-run databases."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = new_scratch_path(spark, "workspace")
        self._suffix = uuid.uuid4().hex[:12]
        self.output = f"{self._root}/output"
        self.reports = f"{self._root}/reports"
        self.work_dir = f"{self._root}/work"
        self.raw = self.address("raw")
        self.refined = self.address("refined")

    def address(self, layer: str, table: str = "portfolios") -> TableAddress:
        """Return the address of a table in the given layer's database."""
        return TableAddress(
            database=f"{layer}_{self._suffix}",
            table=table,
            location=f"{self._root}/{layer}/{table}",
            database_location=f"{self._root}/{layer}.db",
        )

    def store_raw(self, raw_df: DataFrame) -> Folder:
        """Write rows to the raw table's daily partitions without creating a catalog entry."""
        folder = Folder(self.spark, self.raw.location, RAW_TABLE)
        folder.replace(raw_df)
        return folder

    def store_uploads(self, raw_files_df: DataFrame) -> str:
        """Mirror the S3 buckets in the workspace and return the mirror's root path.

        The latest valid upload of each object is written as a file in its percent-encoded folder.
        """
        root = qualify_path(self.spark, f"{self._root}/buckets")
        validated_df = uploads.validate_uploads(
            raw_files_df.select("*", folder_of_object()), "folder"
        )
        folder = percent_encode_parts(
            regexp_extract("folder", r"(?s)\As3://(.*)/\z", 1)
        )
        file_name = concat(sha2("object_key", 256), lit(".parquet"))
        path = concat_ws("/", lit(root), folder, file_name)
        write_member_files(
            uploads.get_latest_uploads(
                uploads.filter_valid_uploads(validated_df)
            ).withColumn("path", path)
        )
        return root

    def store_refined(self, history_df: DataFrame) -> Folder:
        """Write rows to the published table's partitions without creating a catalog entry."""
        folder = Folder(self.spark, self.refined.location, REFINED_TABLE)
        folder.replace(history_df)
        return folder

    def read_table(self, address: TableAddress) -> DataFrame:
        """Read a table through the catalog."""
        return Table.open(self.spark, address).read()

    def read_output(self, schema_ddl: str) -> DataFrame:
        """Read the Parquet files in the output folder, if any, using the given DDL schema."""
        return Folder(
            self.spark, self.output, Layout(StructType.fromDDL(schema_ddl))
        ).read()
