"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

``run`` applies the stages in order.  Each stage writes its rows as Parquet
below the session's shared folder, and the next one reads them from there, so
a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import bpe, mixing, near, quality, secrets
from contrail.session import fresh_dir
from contrail.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts."""
    return quality.drop_poor(docs, quality.learn_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in them replaced."""
    return secrets.redact_secrets(docs, secrets.scan_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or cut so that sources reach their share of words."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every row's text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [("quality", keep_good_text), ("near_duplicates", keep_one_copy), ("secrets", redact_secrets),
          ("mixing", mix_sources), ("tokens", encode_text)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
