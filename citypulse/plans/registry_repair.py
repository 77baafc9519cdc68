"""The job that repairs the sensor registry and files it as the batch job's sensors input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse import schemas
from citypulse.operators.registry import repair_sensor_registry
from citypulse.plans.tables import CityTables

#: Sensors in one file, which one task reads as a whole.
SENSORS_PER_FILE = 50_000


def write_json_arrays(df: DataFrame, key: str, path: str, rows_per_file: int = SENSORS_PER_FILE) -> None:
    """Write ``df`` as files that hold one JSON array each, dealt by ``key``; replaces ``path``."""
    files = 1 + df.count() // rows_per_file
    file = F.pmod(F.xxhash64(key), F.lit(files)).cast("int").alias("file")
    arrays = df.groupBy(file).agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("value"))
    # One array to a task, and so to a file.
    arrays.repartitionById(files, F.col("file")).select("value").write.mode("overwrite").text(path)


def repaired_registry(spark: SparkSession, tables: CityTables, output_path: str) -> DataFrame:
    """Write the repaired registry to ``output_path`` and return what is found there.

    ``failed_columns`` stands in the files too, for those who settle them; readers of the
    registry pass over it.
    """
    repaired = repair_sensor_registry(tables.sensors, tables.zones, tables.rules)
    write_json_arrays(repaired, "sensor_id", output_path)
    columns = T.StructType([*schemas.SENSORS, T.StructField("failed_columns", T.StringType())])
    return spark.read.schema(columns).option("multiLine", True).json(output_path)
