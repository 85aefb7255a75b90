"""Retention, moves between contracts and funding chains on hand-made rows and against SQL."""

import datetime as dt
import random

import pytest

from kinship.operators import journeys
from kinship.operators.activity import wallet_profile
from kinship.plans import oracle, runs
from tests.helpers import data_root, duck_rows, same_rows

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("name", ["contract_retention", "contract_journeys", "funding_origins", "recommendation_backtest"])
def test_analyses_match_their_sql(spark, name):
    root = data_root("odd")
    ok, message = same_rows([tuple(r) for r in getattr(runs, name)(spark, root).collect()], duck_rows(getattr(oracle, name.upper()), root))
    assert ok, message


def plain_origin(funder, wallet):
    path = [wallet]
    while (up := funder.get(path[-1])) is not None and up not in path:
        path.append(up)
    origin = path[-1] if up is None else min(path[path.index(up) :])
    return funder.get(wallet), origin, path.index(origin)


def test_chains_and_loops_of_any_length(spark):
    # Made up for the test: a long chain, loops of several lengths with tails, and random funders.
    pick = random.Random(2)
    funder = {f"a{i:03d}": f"a{i - 1:03d}" for i in range(1, 150)}
    for n in (2, 3, 7, 64):
        loop = [f"l{n:02d}-{i:02d}" for i in pick.sample(range(n), n)]
        funder |= dict(zip(loop, loop[1:] + loop[:1], strict=True)) | {f"t{n}": loop[n // 2], f"u{n}": f"t{n}"}
    funder |= {f"r{i}": f"r{pick.randrange(60)}" for i in range(40)}
    funder = {w: f for w, f in funder.items() if w != f}
    wallets = {*funder, *funder.values()}
    rows = [(DAY, f, w, 1) for w, f in funder.items()] + [(DAY + dt.timedelta(1), "a000", w, 1) for w in funder if w != "a000"]
    rows += [(DAY, w, None, 1) for w in wallets] + [(None, "zz", "a000", 1)]
    found = {r.wallet: tuple(r)[1:] for r in journeys.funding_origins(spark.createDataFrame(rows, "date_ date, from_address string, to_address string, tx_count long")).collect()}
    assert found == {w: plain_origin(funder, w) for w in {*wallets, "zz"}}


def test_wallet_profile_holds_each_row_once(spark):
    # Made up for the test: a wallet with a repeated row, a row without a day and one without a contract.
    rows = [("2024-01-01", "w", "c", 2), ("2024-01-01", "w", "c", 2), (None, "w", "d", None), ("2024-01-03", "w", None, 1), (None, "v", None, None)]
    tx = spark.createDataFrame(rows, "date_ string, from_address string, to_address string, tx_count long")
    found = wallet_profile(tx.withColumn("date_", tx["date_"].cast("date")))
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    day = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in found.collect()) == [("v", 1, 0, 0, None, None, 0), ("w", 4, 2, 5, day, day.replace(day=3), 2)]
