import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_cnn, near_duplicates, nbsvm, packing, pii, source_mixing
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, lang string, source string, score string"

#: Base patterns of personal data; the anchored search must find what they find.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_anchored_search_finds_what_the_patterns_find():
    rng = random.Random(1)
    for n in range(20_000):  # made-up texts, dense in the characters that matter
        text = "".join(rng.choice("ab@.@.+1 2-(3).4::é/5@") for _ in range(rng.randint(0, 60)))
        if n % 3 == 0:
            text += "".join(rng.choice("0123456789 -") for _ in range(22))
        assert [s for s in pii.find_spans(text) if s[0] in PATTERNS] == by_patterns(text), text


def test_cued_kinds_and_redaction():
    # All values are made up for this test.
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, ftp://bob:pw@host.example/x token = "0123456789abcdef"'
    assert [text[a:b] for _, a, b in pii.find_spans(text)] == [
        "pw@host.example", "bob:pw", "GB82 WEST 1234 5698 7654 32", "0123456789abcdef"]
    assert pii.redact("mail a@b.example or +49 30 1234567") == "mail [email] or [phone]"
    assert pii.redact(None) is None and pii.redact("") == "" and pii.find_spans(None) == []


def test_personal_data_of_odd_rows(spark):
    long = "x " * 200_000 + "a@b.example"
    rows = spark.createDataFrame([(1, None, None, None, "s"), (2, "", "", "", None), (3, long, "en", "a", "")], DOCS)
    got = [r[0] for r in rows.select(F.size(pii.personal_data("text"))).collect()]
    assert sorted(got) == [0, 0, 1]
    assert rows.limit(0).select(pii.redacted("text")).count() == 0


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    rows = byte_cnn.run_language_id(spark, sf_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    held = rows.where("held_out AND lang IS NOT NULL").select((F.col("lang") == F.col("lang_pred")).alias("ok")).collect()
    assert np.mean([r["ok"] for r in held]) > 0.97


def test_language_of_odd_rows(spark):
    rows = [(i, t, lang, None, None) for i, (t, lang) in enumerate(
        [("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de")] * 20)]
    model = byte_cnn.train(spark.createDataFrame(rows, DOCS))
    odd = spark.createDataFrame([(1, None, None, None, "x"), (2, "", None, None, "x"), (3, "12 !", None, None, "x"),
                                 (4, "the dog and the cat", None, None, "x")], DOCS)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in byte_cnn.identify(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] == "en" and 0 <= got[4][1] <= 1
    assert byte_cnn.train(odd.where("lang IS NOT NULL")) is None
    assert {r["lang_pred"] for r in byte_cnn.identify(odd, None).collect()} == {"und"}


def test_texts_pass_the_network_once_when_filtered_by_language(spark):
    docs = spark.createDataFrame([(1, "the dog", None, None, "x")], DOCS)
    kept = byte_cnn.identify(docs, byte_cnn.ByteConvNet(["de", "en"]), score_col="sure").where("lang_pred <> 'und' AND sure > 0")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert kept.count() == 1


def test_quality_of_held_out_texts(spark):
    labels = spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet")
    rows = nbsvm.run_quality_scores(spark, sf_dir("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows[rows["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert (good >= 0.7).mean() > 0.93


def test_quality_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, None, None, "x"), (2, "", None, None, "x")], DOCS)
    assert nbsvm.train(odd, odd.select("doc_id", F.lit(1).alias("quality"))) is None
    assert nbsvm.train(odd, odd.select("doc_id", (F.col("doc_id") % 2).alias("quality"))) is None
    assert {r["score"] for r in nbsvm.with_quality(odd, None).collect()} == {0.5}
    model = nbsvm.NaiveBayesSvm(np.ones(nbsvm.BUCKETS), 0.0)
    assert len({r["score"] for r in nbsvm.with_quality(odd, model).collect()}) == 1


def linked_by_force(texts, size, percent):
    """Component of each text by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if n else set()
    links = []
    for a, b in itertools.combinations(texts, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            links.append((a, b))
    component = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: "one", 3: "ONE", 4: "one two"}
    for group in range(6):  # made-up texts with more and more words changed
        words = [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 99)) for _ in range(120)]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            own = list(words)
            for at in rng.sample(range(120), edits):
                own[at] = f"new{rng.random()}"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts.items()], DOCS)
    for size in (2, 5):
        got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, size).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == linked_by_force(texts, size, 80)
        assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_near_duplicates_link_tight_groups_to_each_other(spark):
    rng = random.Random(6)
    texts = []
    for family in range(20):  # made-up versions of one text, each with copies that differ in one word
        words = [f"w{rng.randint(0, 99999)}" for _ in range(400)]
        for group in range(2):
            version = list(words)
            version[100 * group : 100 * group + 18] = [f"g{group}x{i}" for i in range(18)]
            for copy in range(8):
                own = list(version)
                own[350 + copy] = f"c{group}x{copy}"
                texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = linked_by_force(dict(enumerate(texts)), 2, 80)
    assert len(set(wanted.values())) == 20
    got = near_duplicates.near_duplicates(docs, 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == wanted


def test_every_possible_partner_is_compared():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 256, near_duplicates.VALUES, dtype=np.uint8)
    values = np.tile(base, (40, 1))  # made-up signatures, most of them about as far from each other as a link may be
    changed = rng.random(values.shape) < 0.11
    values[changed] = rng.integers(0, 256, changed.sum(), dtype=np.uint8)
    values[30:] = rng.integers(0, 256, (10, near_duplicates.VALUES), dtype=np.uint8)
    own = np.arange(40)
    assert near_duplicates.partnered(values, own, 0, 0.8).tolist() == [True] * 30 + [False] * 10
    assert not near_duplicates.partnered(values, np.zeros(40), 0, 0.8).any()
    begins = {tuple(v) for v in values[:30, :3]}
    again = near_duplicates.partnered(values[:30], own[:30], 1, 0.8)  # pairs that begin alike were compared in the first tree
    assert again.all() == (len(begins) > 1)


def test_joining_links_hold_together_what_is_linked():
    rng = np.random.default_rng(4)
    for _ in range(200):  # made-up sets, versions of a few others
        bases = [rng.choice(10**9, 40, replace=False) for _ in range(3)]
        sets = []
        for i in range(rng.integers(2, 25)):
            own = bases[i % 3].copy()
            own[rng.random(40) < rng.choice([0, 0.08, 0.15])] += 10**9 * (i + 1)
            sets.append(np.unique(own))
        linked = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
                  if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
        links = near_duplicates.joining_links(sets, 80)
        assert {tuple(sorted(link)) for link in links} <= linked

        def parts(edges):
            of = list(range(len(sets)))
            for a, b in edges:
                of = [of[a] if x == of[b] else x for x in of]
            return [of.index(x) for x in of]

        assert parts(links) == parts(linked) and len(links) == len(sets) - len(set(parts(linked)))


def test_near_duplicates_in_a_crowded_family_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 128)  # the family then takes several blocks
    rng = random.Random(9)
    base, texts = [f"w{i}" for i in range(300)], {}
    for version in range(200):  # made-up versions of one text, each with a relative that is like no other version
        own = list(base)
        at = rng.randrange(0, 120)
        own[at : at + 12] = [f"v{version}x{i}" for i in range(12)]
        texts[version] = " ".join(own)
        at = rng.randrange(140, 260)
        own[at : at + 30] = [f"r{version}x{i}" for i in range(30)]
        texts[200 + version] = " ".join(own)
    wanted = linked_by_force(texts, 2, 80)
    assert set(wanted.values()) == {0}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 2).collect()} == wanted


def test_near_duplicates_of_rows_that_share_an_id(spark):
    # Made-up texts: id 1 has a text with a copy and one without; id 4 has one row twice.
    words = " ".join(f"w{i}" for i in range(100))
    rows = [(1, words), (1, "alone in the table"), (2, words + " more"), (3, None), (4, "twice here"), (4, "twice here"), (5, "y" * 3_000_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:9]) for r in left.collect()) == [
        (1, "alone in "), (1, "w0 w1 w2 "), (3, ""), (4, "twice her"), (4, "twice her"), (5, "yyyyyyyyy")]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).collect() == []


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None, ""), (7, "a b c", None, None, ""), (7, "a b c", None, None, "")], DOCS)
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (7, 7, True), (7, 7, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.ChunkEncoder(packing.tokenizer_file())
    rng = random.Random(2)
    parts = ["a", "b", " ", " ", " ", "\n", "\t", "!!", "'s", "é", "1", "<|endoftext|>", ".", "\u3000", "日"]
    for _ in range(5_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_packing_is_gapless_and_tight(spark):
    texts = [None, "", "word " * 5_000] + ["some words here " * (n % 90) for n in range(400)]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)
    placed = packing.pack(packing.tokenized_pieces(docs, packing.tokenizer_file(), size=512), size=512).toPandas()
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        ends = rows["offset"] + rows["length"]
        assert rows["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.max() <= 512
    assert placed["sequence_id"].nunique() <= -(-placed["length"].sum() // 512) + 1
    for _, rows in placed.sort_values("piece").groupby("doc_id"):
        assert (rows["length"].iloc[1:] == 512).all()
        assert rows["start"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
    assert placed["doc_id"].nunique() == len(texts)


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def furthest_from_target(mixed, weights, block):
    """The largest distance, in blocks, between a source's slots and its share of the mixture so far."""
    last = mixed["slot"].max() + 1
    furthest = 0.0
    for source, weight in weights.items():
        taken = np.zeros(last)
        taken[mixed.loc[mixed["source"] == source, "slot"].unique()] = 1
        furthest = max(furthest, np.abs(taken.cumsum() - np.arange(1, last + 1) * weight / sum(weights.values())).max())
    return furthest / 2  # a slot is half a block


@pytest.mark.parametrize("n_sources", [7, 1_500])
def test_mixture_stays_within_a_block_of_its_targets(spark, n_sources):
    # Made-up documents of ten characters: one large source, many others, and one with a single short text.
    rows = [(i, "x" * 10, None, "hot" if i % 3 == 0 else f"s{i % n_sources}", "x") for i in range(60_000)]
    docs = spark.createDataFrame([*rows, (60_000, None, None, None, None)], DOCS)
    sizes = {"": 1}
    for row in rows:
        sizes[row[3]] = sizes.get(row[3], 0) + 10
    weights = source_mixing.tempered_weights(sizes)
    mixed = source_mixing.mix(docs, block_chars=40).select("doc_id", "source", "slot", "copy").fillna("").toPandas()
    assert mixed["doc_id"].nunique() == 60_001 and (mixed["copy"] >= 0).all()
    assert mixed[mixed["slot"] < mixed["slot"].max()].groupby("slot")["source"].nunique().max() == 1
    assert furthest_from_target(mixed, weights, 40) < 1
    chars = mixed["source"].value_counts() * 10
    whole = max(sizes[s] / weights[s] for s in sizes)
    assert all(abs(chars[s] - whole * weights[s]) <= 20 for s in sizes if s)
    assert (mixed["source"] == "").sum() == max(1, round(whole * weights[""]))


def test_mixture_of_odd_input(spark):
    docs = spark.createDataFrame([(1, "a", None, "s", "x"), (1, "a", None, "s", "x")], DOCS)
    assert source_mixing.mix(docs.withColumn("slot", F.lit("y"))).count() == 2
    assert source_mixing.mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        source_mixing.mix(docs, {"other": 1.0})
