"""The command line finds every job that takes (spark, source_dir) and runs one."""

from __future__ import annotations

import os

from patronage.__main__ import available_jobs, main


def test_every_job_is_reachable():
    names = set(available_jobs())
    for expected in ["clv_full_lineage", "refresh_all_assets", "upstream_lineage", "freshness_report",
                     "stream_order_summary", "daily_web_funnel", "product_category_summary"]:
        assert expected in names
    assert not any(name.startswith("start_") for name in names)


def test_runs_a_job(spark, data_root, capsys):
    main(["product_category_summary", os.path.join(data_root, "sf0.001"), "--rows", "3"])
    out = capsys.readouterr().out
    assert "distinct_products" in out
