"""Prepare documents for language-model training, stage by stage.

Each stage gets the session, the documents that the stage before it kept, and the
folder of tables; its result is written as Parquet and read by the next one. All
but the last return documents, the last one token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.llm.byte_bpe import load_ranks, tokenize
from linkmass.llm.exact_dedup import exact_duplicates
from linkmass.llm.mixing import PLACE, mixed_documents
from linkmass.llm.simhash import near_duplicates
from linkmass.llm.toxicity import toxicity
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    judged = toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(judged.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    dropped = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Slices of the documents, their sources mixed to the target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of each slice, ids as packed 32-bit integers, with its
    place in the mix (shard, slot, offset)."""
    tokens = tokenize(docs, load_ranks(), keep=[c for c in PLACE if c in docs.columns])
    return tokens.withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous, docs = docs, scratch.store(stage(spark, docs, sf_dir))
        scratch.remove(previous)
    return docs
