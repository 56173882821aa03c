"""Reading the landed tables.

Each table is one Parquet dataset below a data folder. Reads are lazy: filters
and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import utc

TABLES = (
    "readings",
    "telemetry_messages",
    "car_info",
    "car_changes",
    "base_dic",
    "alert_count_loads",
    "motor_heat_loads",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_messages")


def car_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_info")


def car_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_changes")


def base_dic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_dic")


def alert_count_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_count_loads")


def motor_heat_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "motor_heat_loads")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str, **options: str
) -> DataFrame:
    """A landed table as a file stream, whether it is one Parquet file or a
    folder of part files. New files landing there arrive as new batches."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).options(**options)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
