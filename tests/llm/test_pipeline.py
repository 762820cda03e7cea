"""What each stage of the corpus pipeline keeps, drops and changes, on small tables with odd rows."""

import random

import pytest

import corpus_pipeline
from orderlens.llm import tables
from tests.conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls in every column, repeated rows, a shared id, near copies and a very long text."""
    rng = random.Random(3)
    words = ["river", "market", "the", "letter", "of", "garden", "a", "morning", "window", "paper", "and", "music"]
    base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(200)]
    near = " ".join(base[:-1] + ["changed"])
    rows = [
        (1, " ".join(base), "en", "web"), (2, near, "en", "web"), (3, "A short note for a@b.example.", "en", None),
        (3, "Another text under the same id.", None, "books"), (4, "Repeated row.", "en", "web"), (4, "Repeated row.", "en", "web"),
        (None, "A text without an id.", "en", "web"), (5, None, "en", "web"), (6, "", "en", "web"), (7, "12 34", "en", "web"),
        (8, "long words " * 60_000, "en", "books"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)


def test_near_duplicates_keep_every_text_without_a_copy(spark, odd):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, "").collect()
    given = [tuple(r) for r in odd.collect()]
    expected = [r for i, r in enumerate(given) if r[0] != 2 and r not in given[:i]]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_personal_data_changes_texts_only(spark, odd):
    redacted = corpus_pipeline.redact_personal_data(spark, odd, "")
    columns = ["doc_id", "text", "lang", "source"]
    expected = [(i, text and text.replace("a@b.example", "[email]"), lang, source) for i, text, lang, source in odd.select(columns).collect()]
    assert sorted(map(tuple, redacted.select(columns).collect()), key=str) == sorted(expected, key=str)
    assert redacted.columns == odd.columns and redacted.where("n_chars <> length(text)").isEmpty()


def test_language_stage_keeps_clean_documents(spark, odd):
    docs = tables.read(spark, sf_dir("sf0.001"), "documents").select("doc_id", "text", "lang", "source", "n_chars")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() >= 0.98 * docs.where(r"text RLIKE '\\pL'").count()
    assert kept.where("lang IS NULL").isEmpty()
    unlabelled = odd.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang", "source", "n_chars")
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 8  # those with a letter


def test_mixture_leaves_no_document_out(spark, odd):
    mixed = corpus_pipeline.mix_sources(spark, odd, "")
    assert mixed.columns == odd.columns
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in odd.collect()}


def test_sequences_follow_the_order_of_the_documents(spark, scratch):
    # Made-up documents in order of their ids, each third one followed by a copy of itself.
    rows = [(i, f"document {i} " + "word " * (i % 90), "en", "web", 1) for i in range(9_000) for _ in range(1 + (i % 3 == 0))]
    spark.createDataFrame(rows, SCHEMA).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/mixed"), "").toPandas()
    assert len(packed) == len(rows)
    ends = packed.assign(end=packed["offset"] + packed["length"]).groupby("sequence_id").agg({"length": "sum", "end": "max"})
    assert (ends["length"] == ends["end"]).all() and ends["end"].max() <= 2048
    assert not packed.duplicated(["sequence_id", "doc_id"]).any()
    ordered = packed.sort_values("sequence_id")["doc_id"].to_numpy()
    highest = [max(ordered[: i + 1]) for i in range(0, len(ordered), 500)]
    assert all(ordered[i] > top - 2_001 for i, top in zip(range(0, len(ordered), 500), highest))


def test_every_stage_takes_an_empty_table(spark, odd):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), "").collect() == [], name
