"""Percentiles, dates, settings and address checks against brute-force versions."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from kinship.functions.percentile import percentile_cutoff, percentiles
from kinship.operators.quality import split_by_address_check


def brute_percentile(values, p):
    xs = sorted(values)
    h = (len(xs) - 1) * (p / 100.0)
    i = int(np.floor(h))
    hi = xs[min(i + 1, len(xs) - 1)]
    return xs[i] + (h - i) * (hi - xs[i])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=40),
    st.sampled_from([0.0, 1.0, 29.0, 50.0, 90.0, 95.0, 99.0, 99.9, 100.0]),
)
def test_percentile_matches_brute_force(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = percentile_cutoff(df, "x", p, "c").first()["c"]
    assert got == brute_percentile(values, p)


def test_percentile_of_fractions_equals_numpy(spark):
    pick = np.random.default_rng(4)
    values = np.concatenate([pick.normal(size=3000), np.full(900, 0.25), pick.exponential(1e9, 500)])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(values)], "g int, x double").repartition(7)
    ps = [0.0, 12.5, 50.0, 77.7, 99.0, 99.99, 100.0]
    names = {f"p{i}": p for i, p in enumerate(ps)}
    assert list(percentiles(df, "x", names).first()) == pytest.approx(np.percentile(values, ps), rel=1e-12)
    by = {r.g: list(r)[1:] for r in percentiles(df, "x", names, ("g",)).collect()}
    assert all(by[g] == pytest.approx(np.percentile(values[g::3], ps), rel=1e-12) for g in range(3))
    assert percentile_cutoff(df.where("false"), "x", 50, "c").collect() == [(None,)]


def test_percentile_examples(spark):
    df = spark.createDataFrame([(v,) for v in (1, 1, 2, 3, 50)], "x bigint")
    assert percentile_cutoff(df, "x", 95, "c").first()["c"] == pytest.approx(40.6)
    for bad in (-1, 101, "abc"):
        with pytest.raises(ValueError):
            percentile_cutoff(df, "x", bad, "c")


def test_address_quarantine_splits_every_row(spark):
    good = "0x" + "ab" * 20
    # Made up for the test: well-formed, padded, upper-case, short and missing addresses.
    rows = [
        (good, good),
        (None, good),
        (good, None),
        (" " + good, good),
        (good, good.upper().replace("0X", "0x")),
        (good, "0x12"),
        (good, good + "\n"),
    ]
    tx = spark.createDataFrame(rows, "from_address string, to_address string")
    clean, bad = split_by_address_check(tx)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_from", "bad_to", "bad_to", "null_from", "null_to"]
    assert clean.count() + bad.count() == len(rows)
