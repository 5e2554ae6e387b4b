"""From raw documents to token ids of a training corpus, one table after another.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; source mixing adds their places in the mix, and
the last stage returns their tokens sorted by these places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.llm import bpe, language, mixing, secrets, text_copies
from orderpulse.llm.tables import corpus_table, staged


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return text_copies.without_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a mix of the sources at target weights."""
    return mixing.with_places(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and its text decoded from them, in mixed order and with source and place."""
    return bpe.encode_texts(mixing.sorted_by_place(docs), carried=["source", *mixing.PLACE])


STAGES = [
    ("language identification", identify_languages),
    ("near-copy removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's table is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
