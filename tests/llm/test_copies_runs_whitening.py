import collections
import hashlib
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import block_names, tables, whitening, word_runs
from tests.conftest import sf_dir

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def copies(rows):
    """The verdicts on (doc_id, text) rows, by comparing whole texts."""
    texts = [(doc_id, (text or "").translate(LOWER)) for doc_id, text in rows]
    groups = collections.defaultdict(list)
    for doc_id, text in texts:
        groups[text].append(doc_id)
    found = []
    for doc_id, text in texts:
        keep = max((i for i in groups[text] if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found.append((doc_id, keep, len(groups[text]), doc_id == keep, digest))
    return sorted(found, key=str)


def verdicts(found):
    return sorted(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_exact_duplicates_of_documents(spark, sf):
    rows = tables.read(spark, sf_dir(sf), "documents").select("doc_id", "text").collect()
    assert verdicts(block_names.run_exact_duplicates(spark, sf_dir(sf))) == copies(rows)


def test_blocks_with_equal_hashes_keep_their_own_names(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("abAB") for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += [(i + 300, text) for i, text in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = block_names.exact_duplicates(docs, size=4, deal=F.xxhash64("block") % 3)
    assert verdicts(found) == copies(rows)


def test_exact_duplicates_of_odd_rows(spark):
    long = "ab " * 400_000
    rows = [(1, None), (2, ""), (None, ""), (None, "x"), (None, "X"), (3, "É"), (4, "é"), (5, long), (6, long.upper()),
            (7, long + "."), (5, long), (8, "\x00"), (9, " ")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, name string, row int")
    assert verdicts(block_names.exact_duplicates(docs)) == copies(rows)
    assert block_names.exact_duplicates(docs.limit(0)).collect() == []


def runs_by_period(words, least):
    """Every run, found by comparing the text with itself at every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_period_by_period():
    rng = random.Random(5)
    total = 0
    for _ in range(800):  # made-up texts of few words, so that runs overlap and nest
        texts = []
        for _ in range(rng.randint(1, 6)):
            words = [b"%d" % rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 70))]
            start, period = rng.randint(0, 40), rng.randint(1, 9)
            for i in range(start + period, len(words) - rng.randint(0, 9)):
                words[i] = words[i - period]
            texts.append(words)
        least = rng.choice([2, 5, 12])
        want = [runs_by_period(words, least) for words in texts]
        assert word_runs.text_runs(texts, least) == want
        total += sum(map(len, want))
    assert total > 5000


def test_runs_of_odd_rows(spark):
    rows = [(1, None), (2, " \t"), (None, "a b " * 6), (3, "x y é\n" * 5), (4, "a " * 300_000), (3, "q" * 3_000_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = {(r["doc_id"], r["text"][:9]): [tuple(run) for run in r["runs"]] for r in word_runs.repeated_runs(docs).collect()}
    assert got == {(1, ""): [], (2, ""): [], (None, "a b"): [(0, 12, 2)], (3, "x y é x y é"[:9]): [],
                   (4, "a"): [(0, 300_000, 1)], (3, "q" * 9): []}
    digests = word_runs.run_digests(word_runs.repeated_runs(docs.where("doc_id = 4"))).first()
    assert digests[1:6] == (1, 0, 300_000, 1, 300_000_000)
    assert word_runs.run_digests(word_runs.repeated_runs(docs.limit(0))).collect() == []


def test_spectrum_slicing_finds_leading_eigenpairs():
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    factor = rng.standard_normal((20, 40))
    for matrix in (
        factor @ factor.T, factor.T @ factor, np.eye(9), np.diag([3.0, 0, 0]), np.array([[2.0]]),
        turned @ np.diag(np.repeat([7.0, 7 - 1e-9, 1e-3], 10)) @ turned.T,  # many equal and nearly equal ones
    ):
        matrix = (matrix + matrix.T) / 2
        want = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (-0.5, 0.3, 2.9, 6.0):
            assert whitening.eigenvalues_above(matrix, shift) == (want > shift).sum()
        values, vectors = whitening.leading_eigenpairs(matrix, 16)
        want = want[:16][want[:16] > 1e-12 * want[0]]
        assert np.allclose(values, want, rtol=0, atol=1e-12 * want[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * want[0])
    assert len(whitening.leading_eigenpairs(np.zeros((4, 4)), 16)[0]) == 0


def test_whitened_embeddings(spark):
    rows = tables.read(spark, sf_dir("odd"), "embeddings").select("vec_id", "embedding").collect()
    rows = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    white = (x - sums / n) @ vectors[:, :-17:-1] / np.sqrt(values[:-17:-1])
    got = whitening.run_whitened_embeddings(spark, sf_dir("odd")).toPandas()
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9

    def rounded(ids, deviations, values):
        return sorted(zip(ids, deviations, np.abs(values).round(6)))

    for k in range(16):
        own = got[got["component"] == k + 1]
        want = rounded([i for i, _ in rows], ((n * x - sums) ** 2).sum(axis=1), white[:, k])
        assert np.allclose(rounded(own["vec_id"], own["deviation"], own["whitened"]), want, rtol=0, atol=2e-6)
        assert np.allclose(own["explained"], values[-k - 1] / values.sum())


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [3, 2]), (2, [3, 2]), (None, [1, 2]), (3, None), (4, []), (5, [1, 2, 3])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, x array<long>, component int")
    got = sorted(map(tuple, whitening.whiten(vectors).select("vec_id", "component", "n", "deviation").collect()), key=str)
    assert got == [(1, 1, 2, 4), (2, 1, 2, 4), (2, 1, 2, 4), (None, 1, 2, 4)]
    for none in (vectors.limit(0), vectors.where("vec_id = 1"), vectors.where("vec_id = 3")):
        assert whitening.whiten(none).collect() == []
