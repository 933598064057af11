"""Vector codes against a plain search through all codebook entries."""

import hashlib

import numpy as np

from tillsight.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes string, error string"


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry; vectors in order of id."""
    points = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].copy()

    def assign():
        away = ((points[:, None] - books[None]) ** 2).sum(-1)
        return away.argmin(1), away.min(1).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        books = books.copy()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                books[entry, part] = points[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(str(x) for part in range(parts) for e in books[:, part].tolist() for x in e).encode())
    return codes, errors, digest.hexdigest()


def made_up(n, width=64, seed=4):
    r = np.random.default_rng(seed)
    vectors = r.normal(0, 0.15, (n, width)) + r.normal(0, 0.2, (9, width))[r.integers(0, 9, n)]
    vectors[n // 3 : n // 2] = vectors[1]  # one vector many times over
    vectors[-3:] = np.round(vectors[-3:], 1)
    return vectors.astype(np.float32).tolist()


def rows(vectors):
    return [(i, v, None if i % 7 == 0 else i % 5, "x", "x", "x") for i, v in enumerate(vectors)]


def test_codes_equal_a_plain_search(spark):
    vectors = made_up(700)
    bad = [(-3, None, 1), (-2, [], 1), (-1, [None] * 64, 1), (900, [float("nan")] * 64, 1), (901, [float("inf")] + [0.0] * 63, 2)]
    df = spark.createDataFrame(rows(vectors) + [(*b, "x", "x", "x") for b in bad], SCHEMA).repartition(5)
    got = {r["vec_id"]: r for r in vector_codes.code_report(df).collect()}
    codes, errors, digest = plain_codes(vectors)
    assert got.keys() == set(range(700))
    by_label = {}
    for i, e in enumerate(errors.tolist()):
        label = None if i % 7 == 0 else i % 5
        by_label[label] = by_label.get(label, 0) + e
    for i, r in got.items():
        assert r["code"] == "".join(f"{c:02x}" for c in codes[i].tolist())
        assert (r["error"], r["label_error"]) == (errors[i], by_label[None if i % 7 == 0 else i % 5])
        assert r["codebooks_sha256"] == digest


def test_fewer_vectors_than_entries_and_none(spark):
    vectors = made_up(20)
    got = vector_codes.code_report(spark.createDataFrame(rows(vectors), SCHEMA)).orderBy("vec_id").collect()
    assert [r["error"] for r in got] == plain_codes(vectors)[1].tolist()
    assert vector_codes.code_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_settle_every_part_at_any_size():
    r = np.random.default_rng(8)
    for n, spread in ((1, 5), (2, 1), (40, 2), (500, 3), (500, 300)):
        points = r.integers(-spread, spread + 1, (n, 3, 2))
        books = r.integers(-spread, spread + 1, (3, 12, 2))
        tree = vector_codes.build_trees(points)
        found = np.empty(3 * n, np.int64)
        found[tree["order"]] = vector_codes.nearest_entries(points, tree, books)
        plain = ((points.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(-1).argmin(-1)
        assert (found.reshape(3, n) == plain).all()
