"""Vector codes against comparing every part with every entry."""

import numpy as np
import pytest

from kinship.llm import vector_codes


def plain_codes(x, parts, entries, rounds):
    """Codebooks, codes and errors of integer vectors in the order of their ids."""
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    near = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        at = near().argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if (at[:, p] == e).any():
                    books[p, e] = cut[at[:, p] == e, p].sum(0) // (at[:, p] == e).sum()
    gaps = near()
    return books, gaps.argmin(2), gaps.min(2).sum(1)


@pytest.mark.parametrize("spread", [2, 300, 40_000])
def test_codes_match_plain_ones(spark, spread):
    x = np.random.default_rng(spread).integers(-spread, spread, (400, 24))
    x[50:60] = x[5]
    rows = [(i, x[i].tolist(), None) for i in np.random.default_rng(1).permutation(len(x)).tolist()]
    table = spark.createDataFrame(rows, "id long, x array<long>, codes string")
    books = vector_codes.learn_codebooks(table, "id", parts=4, entries=16, rounds=3)
    found = table.select("id", vector_codes.codes("x", books).alias("f")).orderBy("id").collect()
    right, at, error = plain_codes(x, 4, 16, 3)
    assert (books == right).all()
    assert [r.f.codes for r in found] == at.tolist() and [r.f.error for r in found] == error.tolist()


def test_tree_finds_the_nearest_of_many_entries():
    pick = np.random.default_rng(3)
    entries, parts = pick.integers(-50, 50, (300, 3)), pick.integers(-60, 60, (2000, 3))
    at, gap = vector_codes.nearest_entries(vector_codes.split_tree(entries), entries, parts)
    gaps = ((parts[:, None] - entries) ** 2).sum(-1)
    assert (at == gaps.argmin(1)).all() and (gap == gaps.min(1)).all()


def test_odd_vectors(spark):
    nan, far = float("nan"), float("inf")
    rows = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [far, 1.0]), (5, [0.3, -0.3]), (6, [0.5]), (7, [])]
    whole = vector_codes.whole_components(spark.createDataFrame(rows, "id long, v array<float>"), "v", 10)
    assert {r.id: r.x for r in whole.collect()} == {5: [3, -4], 6: [5], 7: []}
    books = vector_codes.learn_codebooks(whole, "id", parts=2)
    assert books[:, :, 0].T.tolist() == [[3, -4], [5, 0], [0, 0]]
    assert [r.f.error for r in whole.select(vector_codes.codes("x", books).alias("f")).collect()] == [0, 0, 0]
    none = whole.where("false")
    assert none.select(vector_codes.codes("x", vector_codes.learn_codebooks(none, "id"))).collect() == []
    with pytest.raises(Exception, match="must stay below"):
        vector_codes.learn_codebooks(spark.createDataFrame([(1, [1 << 40])], "id long, x array<long>"), "id")
