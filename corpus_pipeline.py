"""The whole corpus job: from raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and writes Parquet, so a lost executor or a
stopped job costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontaminate, packing, quality, repeats, simhash
from skein.llm.batches import restore, set_aside
from skein.session import RoundTables, run_dir, table

#: Shared passages of this many bytes go; fifty words have about as many at least.
REPEATED_BYTES = 200


NEEDED = ("doc_id", "text", "lang")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for good text of their language.

    Null and empty texts have no words and are usual; a null id has no label; repeated rows are judged alike. Like in
    all stages, further columns of any name pass through, and an empty table gives an empty one."""
    judged = quality.judge(set_aside(docs, *NEEDED), table(spark, sf_dir, "labels"))
    return restore(judged.where("keep"), docs.columns, NEEDED)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group of near duplicates: that with the smallest id, or one without if none has any.
    Null and empty texts are copies of each other.

    Rows are told apart by a key of their own, as ids may be null or repeat; it is written so that it stays the same.
    """
    rows = set_aside(docs, *NEEDED).withColumn("row", F.monotonically_increasing_id())
    rows = RoundTables(spark, "distinct-documents").cut(rows)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    return restore(rows.join(kept, "row", "left_semi"), docs.columns, NEEDED)


def own_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; ``n_chars`` is that of the rest.

    Null and empty texts end up empty; long rows that repeat lose all they share."""
    kept = restore(repeats.remove_repeats(set_aside(docs, *NEEDED), REPEATED_BYTES), docs.columns, NEEDED)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def unseen_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions. Null and empty texts have none; repeated rows are all kept or all gone."""
    found = decontaminate.find_leaks(set_aside(docs, *NEEDED), table(spark, sf_dir, "benchmark"))
    return restore(found.where(F.size("leaks") == 0), docs.columns, NEEDED)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents. A null or empty text is the end id
    alone; every row is packed by itself; further columns end here."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_text),
    ("SimHash near-dedup", one_of_each),
    ("suffix-array dedup", own_text),
    ("benchmark decontamination", unseen_questions),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs, out = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
