"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before kept, and returns a
DataFrame; run() writes it as Parquet and reads it again for the next stage.  All stages but the
last return the columns of ``documents``: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_cnn, near_duplicates, packing, pii, source_mixing, tables
from orderlens.workspace import new_run_dir

#: Texts whose most probable language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter or in no known language, and fills in missing languages.

    Without any labelled text there is nothing to learn from, and only texts without a letter go.
    """
    model = byte_cnn.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = tables.free_name(docs, "_lang"), tables.free_name(docs, "_score")
    judged = byte_cnn.identify(docs, model, lang_col=lang, score_col=score)
    kept = judged.where((F.col(lang) != "und") & (F.col(score) >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", lang)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most shingles of five words, and one of repeated rows."""
    return near_duplicates.without_near_duplicates(docs).dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by the name of its kind."""
    return docs.withColumn("text", pii.redacted("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders the documents so that the sources alternate by weight, repeating those of short sources."""
    slot, copy = tables.free_name(docs, "_slot"), tables.free_name(docs, "_copy")
    return source_mixing.mix(docs, slot_col=slot, copy_col=copy).orderBy(slot).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document and their places in sequences of 2048 tokens, which follow the order of ``docs``."""
    run = packing.reading_order(docs)
    return packing.pack_runs(packing.tokenized_pieces(docs, packing.tokenizer_file(), run=run))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's table stays in the session's shared folder."""
    docs = tables.read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
