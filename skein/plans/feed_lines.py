"""Import of the message feed from raw text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.payload import is_one_value, parse_json
from skein.session import folders_unsorted, run_dir
from skein.sources.writers import write_table
from skein.streaming.sinks import batch_folder, run_stream, write_batch
from skein.streaming.sources import read_line_stream

#: Columns of a record with their place in the JSON object and the type that they must have there.
FIELDS = {"id": ("id", "BIGINT"), "user_id": ("user.id", "BIGINT"), "handle": ("user.handle", "STRING"),
          "lang": ("lang", "STRING"), "source": ("source", "STRING"), "text": ("text", "STRING")}
#: Landed lines: the record and how many lines gave it, or else the line as it is with a reason.
_LANDED = ", ".join([*(f"{name} {kind}" for name, (_, kind) in FIELDS.items()), "lines BIGINT", "line STRING", "reason STRING"])


def _field(path: str, kind: str) -> Column:
    """The field's value, null when it is absent or of another type."""
    value = F.schema_of_variant(F.try_variant_get("parsed", f"$[0].{path}", "variant"))
    return F.when(value == kind, F.try_variant_get("parsed", f"$[0].{path}", kind))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """``text`` lines as ``line``, the record's FIELDS and ``reason``, which is null when the line is one JSON object
    with an integer ``id`` and a string ``text``."""
    parsed = lines.select(F.col("text").alias("line"), parse_json("text").alias("parsed"))
    fields = parsed.select("line", "parsed", *[_field(*place).alias(name) for name, place in FIELDS.items()])
    reason = (
        F.when(~is_one_value(F.col("line"), F.col("parsed")), "invalid_json")
        .when(~F.coalesce(F.startswith(F.schema_of_variant(F.try_variant_get("parsed", "$[0]", "variant")), F.lit("OBJECT")), F.lit(False)), "not_an_object")
        .when(F.col("id").isNull(), "id_not_an_integer")
        .when(F.col("text").isNull(), "text_not_a_string")
    )
    return fields.select("line", *FIELDS, reason.alias("reason"))


def import_feed_lines(spark: SparkSession, lines_path: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the text files in ``lines_path`` as a stream of JSON lines and return the different records with ``lines``,
    the number of lines that gave each.

    Records are also written as the table ``records`` below ``out_dir``; invalid lines go to ``rejected`` as they are,
    with a reason. A later call with the same ``out_dir`` reads only new files. Lines are parsed once, as they land, and
    counted when all have landed, so their order and the size of files change nothing."""
    out = out_dir or run_dir(spark, "feed_lines")

    def land(batch: DataFrame, batch_id: int) -> None:
        valid, folder = F.col("reason").isNull(), batch_folder(f"{out}/landed", batch_id)
        line = F.when(~valid, F.col("line")).alias("line")
        parsed = parse_feed_lines(batch).select(*FIELDS, F.lit(1).cast("bigint").alias("lines"), line, "reason", valid.alias("valid"))
        with folders_unsorted(batch.sparkSession, 2):
            parsed.write.mode("overwrite").partitionBy("valid").parquet(folder)
        invalid = spark.read.schema(f"{_LANDED}, valid BOOLEAN").parquet(folder).where("NOT valid")
        write_batch(invalid.select("line", "reason"), f"{out}/rejected", batch_id)

    run_stream(read_line_stream(spark, lines_path, max_files_per_trigger).writeStream.foreachBatch(land), f"{out}/_checkpoint")
    landed = spark.read.schema(_LANDED).option("recursiveFileLookup", True).parquet(f"{out}/landed").where("reason IS NULL")
    write_table(landed.groupBy(*FIELDS).agg(F.sum("lines").alias("lines")), f"{out}/records")
    return spark.read.parquet(f"{out}/records")
