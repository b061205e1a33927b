"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again before the next one.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoassign.llm import packing, personal_data, quality_rules, simhash
from geoassign.llm.queries import WORD_TOKENIZER, read_table, tokenizer_text, toxicity_model
from geoassign.session import new_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let a stage see only id and text by name, so that it can't meet or replace another column."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        hidden = {c: c if c in ("doc_id", "text") else f"document_column_{n}"
                  for n, c in enumerate(docs.columns)}
        kept = stage(spark, docs.toDF(*hidden.values()), folder)
        return kept.select(*[F.col(name).alias(c) for c, name in hidden.items()])

    return run_stage


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = toxicity_model(docs, read_table(spark, folder, "labels")).score(docs, "toxicity")
    return scored.where("toxicity < 0.5").select(*docs.columns)


@keeping_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge_quality(docs, docs.columns).where("kept").select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    # Ids may repeat or be null: the text sets such rows apart.
    key = F.concat(F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none")), text)
    keyed = docs.withColumn("group_key", key)
    groups = simhash.near_duplicate_groups(keyed, "group_key")
    first = groups.where("group_key = component_id").select("group_key").distinct()
    return keyed.join(first, "group_key", "left_semi").dropDuplicates(["group_key"]).select(
        *docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    mask = keeping_columns(lambda spark, docs, folder: personal_data.mask_personal_data(docs))
    return mask(spark, docs, folder).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_text(WORD_TOKENIZER), end_id=1, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs, root = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
