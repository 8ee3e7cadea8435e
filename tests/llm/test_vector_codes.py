"""Vector codes against plain rounds of assigning and averaging. All vectors are made up for the test."""

import hashlib

import numpy as np
import pytest

from ledgerspark.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.array([[int(np.floor(np.float64(np.float32(v)) * 1024)) for v in r[1]] for r in rows], np.int64).reshape(len(rows), 4, -1)
    entries = x[:256].transpose(1, 0, 2).copy()

    def nearest():
        apart = [((x[:, p, None] - entries[p][None]) ** 2).sum(axis=2) for p in range(4)]
        return np.stack([a.argmin(axis=1) for a in apart], axis=1), sum(a.min(axis=1) for a in apart)

    for _ in range(4):
        codes, _ = nearest()
        for p in range(4):
            for e in set(codes[:, p].tolist()):
                own = x[codes[:, p] == e, p]
                entries[p, e] = own.sum(axis=0) // len(own)
    codes, error = nearest()
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], bytes(c.tolist()), int(e), digest) for r, c, e in zip(rows, codes, error, strict=True))


@pytest.mark.parametrize(("n", "spread"), [(1500, 0.3), (300, 3000.0), (3, 0.3)])
def test_equals_plain_rounds(spark, n, spread):
    rng = np.random.default_rng(n)
    centres = rng.normal(0, spread, (20, 16))
    rows = [(i, [float(np.float32(v)) for v in centres[rng.integers(20)] + rng.normal(0, spread / 4, 16)], None if i % 7 == 0 else i % 5, "x") for i in range(n)]
    rows += [(n + i, rows[i][1], 1, "x") for i in range(3)]
    rows += [(n + 10, None, 1, "x"), (n + 11, [None] * 16, 1, "x"), (n + 12, [float("nan")] * 16, 1, "x"), (-1, [float("inf")] + [0.0] * 15, 1, "x")]
    found = vc.encode(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted((r.vec_id, bytes(r.codes), r.error, r.codebooks_sha256) for r in found.collect()) == plain(rows)
    labelled = vc.with_label_errors(found).toPandas()
    sums = labelled.groupby("label", dropna=False)["error"].transform("sum")
    assert (labelled["label_error"] == sums).all() and len(labelled) == len(plain(rows))


def test_bounds_spare_comparisons():
    """After small moves few parts look beyond their own entry, and all results stay exact."""
    rng = np.random.default_rng(0)
    entries = rng.integers(-1000, 1000, (256, 8))
    x = entries[rng.integers(0, 256, 5000)] + rng.integers(-40, 40, (5000, 8))
    near, low, _ = vc.rank_all(x, entries, 16)
    after = entries + rng.integers(-5, 5, entries.shape)
    moved = np.ceil(np.sqrt(((after - entries) ** 2).sum(axis=1))).astype(np.int64)
    near, low, least, needed = vc.keep_or_rank(x, after, moved, near, low)
    apart = ((x[:, None] - after[None]) ** 2).sum(axis=2)
    assert (near[:, 0] == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
    assert (needed == 1).mean() > 0.9
    assert (low[:, -1].astype(np.int64) ** 2 <= np.sort(apart, axis=1)[:, 16]).all()


def test_without_vectors_and_with_unequal_ones(spark):
    none = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert vc.encode(none).count() == 0 and vc.encode(none.limit(0)).count() == 0
    with pytest.raises(ValueError, match="one length"):
        vc.encode(spark.createDataFrame([(1, [1.0] * 4, 1, "x"), (2, [1.0] * 8, 1, "x")], SCHEMA))
