"""The pipeline's stages on documents with further columns, whose names the operators use themselves."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from geoassign.llm.queries import read_table
from geoassign.session import written

NAMES = ["quality", "n_words", "word_chars", "kept", "toxicity", "group_key", "spans", "base_spans", "text_key"]


def test_stages_keep_other_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    before = docs.count()
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        changed = [F.col(n) != F.concat(F.lit(n), F.col("doc_id")) for n in NAMES]
        assert docs.where(F.greatest(*changed)).count() == 0
        after = docs.count()
        assert 0 < after <= before and (name != "personal_data" or after == before)
        before = after
    if "TOKENIZER_DIR" in os.environ:
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
        assert packed.select("doc_id").distinct().count() == before
