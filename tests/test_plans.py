"""Physical plans: pruned scans, no Python in the ranking path, bounded broadcasts."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from trafficlens.functions.periods import MONTH
from trafficlens.operators.ranking import top_ranks
from trafficlens.operators.rollups import rollups
from trafficlens.plans.common import log_lines
from trafficlens.plans.ingest import month_glob


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_columns_it_needs(spark, sf0001):
    plan = plan_of(log_lines(spark, sf0001))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan
    assert "file_modified" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ranking_path_stays_on_the_jvm_and_limits_early(spark, sf0001):
    from trafficlens.operators.rollups import rollup
    monthly = rollup(log_lines(spark, sf0001), MONTH)
    plan = plan_of(top_ranks(monthly, MONTH, 200))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastExchange" in plan


def test_coarser_grains_reuse_the_page_partitioning(spark, sf0001):
    parts = rollups(log_lines(spark, sf0001))
    plan = plan_of(parts["year"])
    # Lines de-duplicated, the hourly aggregate, the page repartition: three
    # exchanges; day, month and year add none.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_month_glob_selects_only_that_month(spark):
    folder = tempfile.mkdtemp()
    for name in ["pagecounts-20100101-000000.gz", "pagecounts-20091231-230000.gz", "pagecounts-20100131-230001",
                 "md5sums.txt"]:
        opener = gzip.open if name.endswith(".gz") else open
        with opener(os.path.join(folder, name), "wt") as f:
            f.write("en A 1 1\n")
    files = spark.read.text(month_glob(folder, "2010-01")).select(F.col("_metadata.file_name")).distinct()
    assert sorted(r[0] for r in files.collect()) == ["pagecounts-20100101-000000.gz", "pagecounts-20100131-230001"]


def test_stored_rollups_cost_one_shuffle_per_coarser_grain(spark, sf0001):
    before = dict(spark.conf.getAll)
    parts = rollups(log_lines(spark, sf0001), store=True)
    assert dict(spark.conf.getAll) == before
    assert "Exchange" not in plan_of(parts["hour"]) + plan_of(parts["day"])
    assert [plan_of(parts[grain]).count("Exchange hashpartitioning") for grain in ("month", "year")] == [1, 1]


def test_each_title_is_stemmed_once(spark, sf0001):
    from trafficlens.plans.text import tf_idf
    assert "Python" not in plan_of(tf_idf(spark, sf0001))    # the stored terms are read, not derived again


def test_file_audit_does_not_sort_lines(spark, sf0001):
    from trafficlens.plans.analytics import file_audit
    assert "SortAggregate" not in plan_of(file_audit(spark, sf0001))


def test_windows_see_view_counts_not_page_rows(spark, sf0001):
    from trafficlens.plans.leaderboards import rank_hour
    plan = rank_hour(spark, sf0001)._jdf.queryExecution().executedPlan()
    windows = []

    def walk(node):
        if node.nodeName() == "Window":
            windows.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.inputPlan())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    assert windows, plan.toString()
    for window in windows:
        columns = window.child().output().toString()
        assert "pagename" not in columns and "projectcode" not in columns, columns
