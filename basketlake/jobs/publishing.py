"""Jobs that expose stored data as SQL tables and CSV exports."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from basketlake.schemas import DAY_KEYS
from basketlake.sources.catalog import Table, TableAddress
from basketlake.sources.folders import Folder
from basketlake.sources.layouts import (
    CSV_EXPORT,
    CSV_TABLE,
    RAW_TABLE,
    REFINED_TABLE,
    Layout,
)

DAILY_SECTOR_TOTALS = """
SELECT data_pregao,
       segmento,
       count(*) AS row_count,
       count(DISTINCT index_code) AS index_count,
       count(DISTINCT codigo_acao) AS ticker_count,
       sum(quantidade_teorica) AS total_quantidade_teorica
FROM IDENTIFIER(:table)
WHERE data_pregao BETWEEN :first_day AND :last_day
GROUP BY data_pregao, segmento
"""


def bootstrap_catalog(
    spark: SparkSession, raw: TableAddress, refined: TableAddress
) -> tuple[Table, Table]:
    """Register the raw and refined folders as external tables.

    An existing table keeps its definition; only its missing partitions are registered.
    """

    def register_table(address: TableAddress, layout: Layout) -> Table:
        existed = spark.catalog.tableExists(address.name)
        table = Table.ensure(spark, address, layout)
        if existed:
            table.register_folders()
        return table

    return register_table(raw, RAW_TABLE), register_table(refined, REFINED_TABLE)


def query_date_range(
    spark: SparkSession,
    refined: TableAddress,
    first_day: datetime.date,
    last_day: datetime.date,
    sql: str = DAILY_SECTOR_TOTALS,
) -> DataFrame:
    """Query a date range of the published table, by default for daily totals per sector.

    The query may use ``IDENTIFIER(:table)``, ``:first_day`` and ``:last_day``. These parameters
    are bound as typed values, so a filter on the trading date prunes partitions.
    """
    table = Table.ensure(spark, refined, REFINED_TABLE)
    return spark.sql(
        sql, args={"table": table.name, "first_day": first_day, "last_day": last_day}
    )


def publish_csv_table(refined_history: DataFrame, csv: TableAddress) -> Table:
    """Overwrite an external CSV table, partitioned by day, with the published rows."""
    table = Table.ensure(refined_history.sparkSession, csv, CSV_TABLE)
    table.replace(refined_history)
    return table


def export_csv(refined_history: DataFrame, output: str) -> Folder:
    """Export published rows as CSV files with a header, for use in spreadsheets and pandas."""
    folder = Folder(refined_history.sparkSession, output, CSV_EXPORT)
    folder.replace(refined_history)
    return folder


def export_csv_days(refined_history: DataFrame, output: str) -> Folder:
    """Export complete days as CSV partitioned by day, overwriting only the days in the input.

    Each file has a header and all published columns.
    """
    export_df = refined_history.withColumn("day", concat_ws("-", *DAY_KEYS))
    layout = replace(CSV_EXPORT, schema=export_df.schema, partition_keys=("day",))
    folder = Folder(export_df.sparkSession, output, layout)
    folder.overwrite(export_df, regroup=False)
    return folder
