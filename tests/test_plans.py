"""Physical plans: no cartesian products, no row-at-a-time Python, scans pruned and filtered."""

import contextlib
import io

from kinship.plans import runs
from tests.helpers import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_similarity_plan_has_no_cartesian_product_or_python(spark):
    text = plan_text(runs.wallet_similarity(spark, data_root("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_rollup_scan_reads_only_needed_columns(spark):
    text = plan_text(runs.interaction_rollup(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<from_address:string,to_address:string,tx_count:bigint>" in text
    assert "PushedFilters: [IsNotNull(from_address), IsNotNull(to_address)]" in text


def test_date_window_filter_reaches_the_scan(spark):
    text = plan_text(runs.date_window(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_), GreaterThanOrEqual(date_,2024-03-02), LessThanOrEqual(date_,2024-03-31)]" in text
