"""The operators applied to whole tables of a folder: (spark, folder) -> DataFrame.

Folders hold ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet
tables.  Tokenizer files come from ``tokenizer_dir``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import new_folder
from . import (bpe, packing, personal_data, quality_rules, simhash, token_counts, token_files,
               toxicity, url_filter, vector_search, web_archive)
from .tokens import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_text(name: str, tokenizer_dir: str | None = None) -> str:
    return read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts, all spans, and a digest of the base spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether the weighed votes of the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"), ["doc_id"])


def _held_out() -> Column:
    """Rows whose labels are only used to measure the classifier: about a fifth."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier, learned from the labels that aren't held out."""
    return toxicity.fit_toxicity(docs, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, and the verdict at one half."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return model.score(docs).select("doc_id", _held_out().alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_text(WORD_TOKENIZER, tokenizer_dir), end_id=1)


def token_file_index(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"),
                                  tokenizer_text(BYTE_TOKENIZER, tokenizer_dir), 2, path)

    def checksums(ids, cuts):
        return [pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes())
                          for a, b in zip(cuts, cuts[1:])], pa.int64())]

    return token_files.read_token_files(spark, path, checksums, {"ids_crc32": LongType()})


def bpe_round_trip(spark: SparkSession, folder: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = tokenizer_text(BYTE_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, definition, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(spark: SparkSession, folder: str, limit: int = 512,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more tokens than the limit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_text(BYTE_TOKENIZER, tokenizer_dir))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or else by the language models."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read back each one's record and payload digest."""
    path = new_folder(spark, "web-archive")
    files = web_archive.write_archives(read_table(spark, folder, "pages"), path)
    pages = web_archive.read_archives(files, path)
    return pages.select(
        "page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type", "refers_to")


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest integer inner products."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None)
        .otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("embedding"))
    found = vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))
