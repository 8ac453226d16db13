"""Writers: text counts, JSON lines, CSV, create-if-absent and replace-table loads.

Every write is a distributed write of part files; nothing is gathered on the driver.

Tables that are replaced while others read them are kept in versions: each write makes a new folder below the
table's, and readers take the newest that is complete. The mark that Spark writes last switches to it, so an
interrupted write changes nothing, and who still reads the version before can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_counts_text(counts: DataFrame, path: str, key: str = "word", value: str = "count") -> None:
    """One ``key<TAB>count`` line per row into text part files under ``path`` (replaced)."""
    line = F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")
    counts.select(line).write.mode("overwrite").text(path)


def read_counts_text(spark: SparkSession, path: str, key: str = "word", value: str = "count") -> DataFrame:
    """Inverse of :func:`write_counts_text`; the count follows the last tab."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse("value")) + 1
    return lines.select(
        F.substring(F.col("value"), F.lit(1), cut - 1).alias(key),
        F.substring(F.col("value"), cut + 1, F.lit(1 << 30)).cast("bigint").alias(value),
    )


def write_json(df: DataFrame, path: str, mode: str = "append") -> bool:
    """JSON lines into ``path``; empty input leaves the target untouched. Returns whether it wrote."""
    if df.isEmpty():
        return False
    df.write.mode(mode).json(path)
    return True


def write_csv(df: DataFrame, path: str) -> None:
    """CSV part files with a header line, replacing ``path``; values are written exactly (Spark's
    CSV writer would otherwise trim leading and trailing spaces)."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in found if name.startswith("version-"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``; None when there is none."""
    complete = (f"{path}/{name}" for name in reversed(_versions(spark, path)))
    return next((folder for folder in complete if path_exists(spark, f"{folder}/_SUCCESS")), None)


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of the table at ``path`` and return the version's folder.

    ``df`` may read the current version. Earlier versions stay until their owner removes them."""
    last = _versions(df.sparkSession, path)[-1:]
    number = int(last[0].split("-")[1]) + 1 if last else 1
    folder = f"{path}/version-{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(folder)
    return folder


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a Parquet table at ``path`` only when no table exists there yet.

    Returns True when this call created the table. Uses save mode ``ignore``, which leaves an
    existing table as it is.
    """
    spark = df.sparkSession
    existed = path_exists(spark, path)
    df.write.mode("ignore").parquet(path)
    return not existed


def create_view_if_absent(spark: SparkSession, name: str, df: DataFrame) -> bool:
    """Register ``df`` as a temporary view unless a view of that name exists."""
    if spark.catalog.tableExists(name):
        return False
    df.createTempView(name)
    return True


def create_stored_view_if_absent(spark: SparkSession, name: str, make: Callable[[], DataFrame], path: str) -> bool:
    """Store what ``make`` returns at ``path`` and name it as a view in Spark's catalog, unless the name exists.

    Other sessions on the same catalog see the view, and it outlives this one if the catalog does. Returns True
    when this call created it; ``make`` is not called otherwise."""
    if spark.catalog.tableExists(name):
        return False
    write_table(make(), path)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT * FROM parquet.`{path}`")
    return True


def load_json_table(spark: SparkSession, staged: str, target: str, schema: str | None = None) -> DataFrame:
    """Make the JSON lines staged under ``staged``, or their newest version, the next version of the table at ``target``.

    Returns the loaded table as read back. Nothing staged leaves a table as it is, or makes an empty one of ``schema``.
    """
    if schema and not path_exists(spark, staged):
        loaded = current_version(spark, target) or write_version(spark.createDataFrame([], schema), target)
        return spark.read.parquet(loaded)
    reader = spark.read.schema(schema) if schema else spark.read
    return spark.read.parquet(write_version(reader.json(current_version(spark, staged) or staged), target))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder this library created earlier in the same run (never caller input)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))
