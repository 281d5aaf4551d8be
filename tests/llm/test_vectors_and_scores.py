"""Vector operators and the language model against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm.hard_negatives import Block, encode, hard_negatives, intervals, rotation
from tarmac.llm.suffix_tree import learn, score_texts, word_counts
from tarmac.llm.vectors import fixed_point
from tarmac.llm.whitening import leading_directions, whiten

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, label int, embedding array<float>, x string"  # x clashes with a name used inside


@pytest.mark.parametrize("n", [1, 2, 7, 64])
def test_directions_are_eigenvectors(n):
    rows = np.random.default_rng(n).standard_normal((3 * n + 5, n))
    covariance = rows.T @ rows
    _, expected = np.linalg.eigh(covariance)
    found = leading_directions(covariance, min(n, 8))
    assert np.allclose(np.abs((expected[:, ::-1][:, : found.shape[1]] * found).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("values", [[1, 2, 3], [5, 5, 1, 1, 0], [4, 4, 4], [0, 0]])
def test_directions_of_equal_eigenvalues(values):
    found = leading_directions(np.diag(values).astype(float), len(values))
    assert np.allclose(found.T @ np.diag(values) @ found, np.diag(sorted(values, reverse=True)), atol=1e-12)


def vectors(spark, rows):
    return spark.createDataFrame([(k, label, vector, "x") for k, label, vector in rows], VECTORS)


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    good = [(k, 0, [float(v) for v in rng.standard_normal(5) * [5, 3, 1, 1, 0.5]]) for k in range(200)]
    bad = [(900, 0, None), (901, 0, [1.0, None, 1.0, 1.0, 1.0]), (902, 0, [NAN] * 5), (903, 0, [INF] * 5), (904, 0, []), (905, 0, [1.0])]
    rows = vectors(spark, good + good[:1] + bad).select("vec_id", fixed_point(F.col("embedding"), 1024).alias("x"))
    out = whiten(rows, components=4).toPandas()
    x = np.floor(np.array([v for _, _, v in good + good[:1]], dtype=np.float32).astype(float) * 1024)
    assert len(out) == 4 * len(x) and set(out["n"]) == {len(x)} and set(out["component"]) == {1, 2, 3, 4}
    assert out["identity_error"].max() < 1e-12
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    own = out[out["vec_id"] == 7].sort_values("component")
    assert np.allclose(own["whitened"].abs(), expected[7], atol=1e-9)
    assert np.allclose(own["explained"], values[::-1][:4] / values.sum(), atol=1e-12)
    sums = x.sum(axis=0).astype(int)
    assert set(own["deviation"]) == {sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(x[7], sums))}


def test_whitening_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [3, 4])], "vec_id long, x array<long>")
    assert [(r["whitened"], r["explained"]) for r in whiten(rows).collect()] == [(0.0, 0.0)] * 6
    assert whiten(rows.limit(0)).count() == 0 and whiten(rows.select("vec_id", F.lit(None).alias("x"))).count() == 0


def plain_negatives(rows):
    best: dict[int, tuple[int, list[int]]] = {}
    for k, label, vector, *_ in rows:
        if k is not None and label is not None and vector and all(v is not None and math.isfinite(v) for v in vector):
            own = (label, [math.floor(256 * float(np.float32(v))) for v in vector])
            best[k] = min(best.get(k, own), own)
    out = set()
    for a, (label, x) in best.items():
        if a % 10 == 0:
            score = {k: sum(p * q for p, q in zip(x, y)) for k, (_, y) in best.items() if k != a}
            order = sorted(score, key=lambda k: (-score[k], k))
            for p in [k for k in order if best[k][0] == label][:5]:
                fits = [k for k in order if best[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
                out |= {(a, p, rank + 1, k, score[p], score[k]) for rank, k in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("width", [3, 70])
def test_hard_negatives_match_all_pairs(spark, width):
    rng = np.random.default_rng(width)
    rows = [(k, int(rng.integers(3)), [float(v) for v in rng.standard_normal(width)]) for k in range(250)]
    rows += [(300 + k, k % 3, rows[0][2]) for k in range(40)]  # a group of copies, whose scores tie
    rows += [(5, 2, rows[9][2]), rows[20], (None, 1, rows[1][2]), (400, None, rows[1][2]), (410, 1, None), (420, 1, [NAN] * width)]
    rows += [(430, 9, rows[3][2]), (440, 1, [0.0] * width)]
    found = hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)
    assert hard_negatives(vectors(spark, rows).limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_the_inner_product():
    x = np.random.default_rng(4).integers(-200, 200, (500, 64)) * np.random.default_rng(5).integers(0, 9, (500, 1))
    none = np.zeros((500, 0), np.int64)
    block = Block(np.arange(500), np.zeros(500), x, none, none, *encode(x.astype(float), rotation(64)))
    low, high = intervals(block, block)
    exact = x @ x.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.linalg.norm(x, axis=1)
    assert ((high - low) <= 0.25 * np.outer(lengths, lengths) + 1e-6).all()


def words(text):
    return [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [""]


def test_scores_by_counts_match_a_plain_version(spark):
    texts = [None, "", " ", "The cat", "the CAT sat", "É é\tÉ\n", "word " * 3000, "cat cat cat sat", "unheard-of words here here", "the cat sat"]
    rows = [(k if k else None, t, k in (4, 8), 1) for k, t in enumerate(texts)] + [(3, "The cat", False, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret boolean, n long")
    counts = Counter(w for _, t, out, _ in rows if not out for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    out = score_texts(docs, F.col("secret")).collect()
    expected = sorted(
        (k or 0, held, len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(t)), 8))
        for k, t, held, _ in rows
    )
    assert sorted((r["doc_id"] or 0, *r[1:5], round(r["base_score"], 8)) for r in out) == expected
    assert all(r["score"] < 0 for r in out)
    assert score_texts(docs.limit(0), F.col("secret")).count() == 0
    assert {r["train_tokens"] for r in score_texts(docs, F.lit(True)).collect()} == {0}


def test_contexts_help_and_probabilities_add_up(spark):
    # After "a b" comes c, after "x b" comes d: only two words of context tell.
    rng = np.random.default_rng(6)
    text = lambda: " ".join(str(rng.choice(["a b c", "x b d", "e", "f"])) for _ in range(50))
    rows = [(k, text(), k % 5 == 0) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    scored = {n: score_texts(docs, F.col("held"), context_words=n).where("held_out").agg(F.sum("score")).first()[0] for n in (0, 1, 2)}
    assert scored[2] > scored[1] + 100 > scored[0] + 200
    tree, _ = learn(docs.where("not held").select(F.col("text").cast("binary").alias("text")))
    for start in ([], [b"a"], [b"a", b"b"], [b"x", b"b"], [b"c", b"zzz"]):
        chances = [10 ** tree.scored(tree.ids([*start, w]))[1][-1] for w in tree.words]
        unknown = 10 ** tree.scored(tree.ids([*start, b"never seen"]))[1][-1] / (tree.tokens + tree.distinct + 1)
        assert math.isclose(sum(chances) + unknown, 1, rel_tol=1e-9)


def test_words_are_split_and_counted_in_bulk():
    def calls(texts):
        made = []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
        sys.setprofile(lambda *event: made.append(event[1]))
        try:
            parts = list(word_counts(iter([batch])))
        finally:
            sys.setprofile(None)
        counts = Counter()
        for part in parts:
            counts.update(dict(zip(part["word"].to_pylist(), part["n"].to_pylist())))
        return len(made), counts

    # The third text is no valid UTF-8; made up for the test.
    texts = [b"", b" \x0b", b"\xff A\xc3\x89 a\x00b\r\n", b"A a\x1cb \xc2\xa0 a"]
    calls(texts)  # the first call also imports
    few, counts = calls(texts)
    many, more = calls(texts * 500)
    assert counts == {b"": 4, b"\xff": 1, b"a\xc3\x89": 1, b"a\x00b": 1, b"a": 2, b"a\x1cb": 1, b"\xc2\xa0": 1}
    assert more == {w: 500 * n for w, n in counts.items()}
    assert many < few + 100  # no Python call for each text or word
