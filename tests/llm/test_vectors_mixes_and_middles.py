"""Whitening, mixing and fill-in-middle against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import eigen, fill_in_middle, mixing, queries, whitening


def saved(spark, folder, **tables) -> str:
    """A folder with these tables, each given as rows and schema."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0, 0.0]), np.ones((4, 4)), np.zeros((3, 3)), np.array([[2.0]]), np.eye(40),
    np.cov(np.random.default_rng(2).normal(size=(30, 500)) * np.arange(1, 31)[:, None])])
def test_leading_eigenvectors_are_exact(matrix):
    values, vectors = eigen.leading_eigenvectors(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    scale = max(1.0, abs(expected).max())
    assert np.abs(values - expected).max() < 1e-12 * scale
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * scale


def test_whitened_embeddings_follow_the_formulas(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.3, 0.1] + 1).tolist()
    vectors += [vectors[0]] * 90 + [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6]
    data = saved(spark, tmp_path, embeddings=([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string"))
    got = queries.whitened_embeddings(spark, data).toPandas()
    assert sorted(got["vec_id"]) == sorted([*range(290)] * 4)
    x = np.floor(np.array(vectors[:290], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k, rows in got.sort_values("vec_id").groupby("component"):
        assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
        expected = (x - sums / n) @ basis[:, -k] / math.sqrt(values[-k])
        assert min(np.abs(rows["whitened"] - s * expected).max() for s in (1, -1)) < 1e-8
        assert np.allclose(rows["explained"], values[-k] / np.trace(covariance), rtol=1e-9)


def test_vectors_without_spread_or_of_uneven_length(spark, tmp_path):
    rows = lambda vectors: spark.createDataFrame([(v,) for v in vectors], "v array<double>").select(whitening.steps(F.col("v")).alias("x"))
    assert whitening.fit_whitening(rows([]), "x", 4).n == 0
    same = whitening.fit_whitening(rows([[1.0, 2.0]] * 5 + [None]), "x", 4)
    assert same.n == 1 and len(same.components) == 0
    uneven = whitening.fit_whitening(rows([[1.0], [1.0, 0.0], [3.0, 1.0], []]), "x", 4)
    assert uneven.n == 3 and len(uneven.components) == 2 and uneven.identity_error < 1e-9
    huge = rows([[2.0**40, 0.0]]).select(whitening.whiten_column(F.col("x"), uneven).alias("w")).first().w
    assert huge.deviation is None and len(huge.whitened) == 2
    empty = saved(spark, tmp_path, embeddings=([], "vec_id long, embedding array<float>"))
    assert queries.whitened_embeddings(spark, empty).count() == 0


def plain_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share by weight, stop at the limit, share the excess again."""
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_a_mix_comes_near_its_targets(spark, tmp_path):
    draw, sources = random.Random(5), ["b", "a", None, "é", "z", "hot"]
    rows = [(i, " ".join("w" * draw.randint(1, 40)), draw.choice(sources[:5]) if i % 3 else "hot", "x") for i in range(6000)]
    rows += [(7000, None, "empty", "x"), (7001, "", "a", "x"), (7002, "two words", "tiny", "x")]
    data = saved(spark, tmp_path, documents=(rows, "doc_id long, text string, source string, copies string"))
    got = queries.mixed_sources(spark, data).toPandas().set_index("doc_id")
    sizes, order = {}, sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = plain_targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    taken = dict.fromkeys(sizes, 0)
    for i, text, source, _ in rows:
        row = got.loc[i]
        assert row["size"] == len((text or "").split()) and row["source_size"] == sizes[source]
        assert math.isclose(row["target"], expected[source], rel_tol=1e-12)
        assert row["taken"] in [k * row["size"] for k in range(4)]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - expected[s]) <= 0.1 * expected[s] for s in sizes)
    assert queries.mixed_sources(spark, data).toPandas().set_index("doc_id").sort_index().equals(got.sort_index())


def test_the_mixed_corpus_repeats_whole_rows(spark):
    rows = [(i, "some words here", "small" if i < 10 else "large", "a", 7) for i in range(1000)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, target int")
    mixed = mixing.mix(docs, [1, 5])
    assert mixed.schema.fieldNames() == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()} == dict.fromkeys(range(10), 3)
    assert mixed.where("copies <> 'a' OR target <> 7").count() == 0
    assert mixing.mix(docs.limit(0), [1]).count() == 0


def test_documents_are_cut_between_units(spark, tmp_path):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abzAZ@[`{ é日😀\n09<>SPM", k=draw.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", "<P>", "a<S>b", "<M", "word", "é", "ab " * 400_000, "x" * 3_000_000]
    data = saved(spark, tmp_path, documents=([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, cut string"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected, forms = {}, set()
    for i, text in enumerate(t or "" for t in texts):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        n, digest = len(units), sha(f"1:{i}")
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected[i] = (n, "plain", None, None, sha(text), sha(text))
        elif h[3] % 100 < 20:
            expected[i] = (n, "spm", len(p), len(m), sha(f"<S>{s}<P>{p}<M>{m}"), sha(text))
        else:
            expected[i] = (n, "psm", len(p), len(m), sha(f"<P>{p}<S>{s}<M>{m}"), sha(text))
        forms.add(expected[i][1])
    assert {r[0]: tuple(r)[1:] for r in queries.fill_in_middle_digests(spark, data).collect()} == expected and len(forms) == 3


def test_rearranging_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(None, "no id", "a"), (1, "x y", "b"), (1, "x y", "b")], "doc_id long, text string, cut string")
    moved = fill_in_middle.fill_in_middle(docs)
    assert moved.columns == [*docs.columns, "fim"] and sorted(r.cut for r in moved.collect()) == ["a", "b", "b"]
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
