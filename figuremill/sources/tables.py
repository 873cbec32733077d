"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from figuremill.schemas import INPUT_TABLES
from figuremill.sources.filesystem import FileSystem

MAX_SPREAD_BYTES = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``: a Parquet file or directory called ``NAME.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from :data:`figuremill.schemas.INPUT_TABLES`."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with one file per row, partitioned so that the expensive parsing uses all cores.

    A small table would be read by only one or two tasks, so it is repartitioned by its unique first
    column. Larger tables are returned as is, without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if FileSystem(spark, path).size(path) >= MAX_SPREAD_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
