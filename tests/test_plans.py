"""Physical-plan checks: pruned scans, pushed filters, one receipt shuffle
reused, no sort-based aggregation of item rows, no row-at-a-time Python."""

import os
import re

import pytest

from basketlens.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [jobs.top_products, jobs.kpi_summary, jobs.customer_features, jobs.pair_counts, jobs.store_activity, jobs.weekday_profile],
    ids=lambda j: j.__name__,
)
def test_no_python_and_no_sort_aggregate_of_items(spark, base, job):
    text = plan_text(job(spark, base))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Sort-based aggregation appears only for the record dedupe (string values
    # carried per key) and for the least category name per product, which runs
    # over units already hash-aggregated per (product, name).
    allowed = {("source_file", "line_no"), ("product_id",)}
    for keys in re.findall(r"SortAggregate\(key=\[([^\]]*)\]", text):
        names = tuple(re.sub(r"#\d+L?", "", k).strip() for k in keys.split(","))
        assert names in allowed, names


def test_scan_is_pruned_and_filtered(spark, base):
    df = jobs.top_customers(spark, base)
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan_text(df)))
    assert schemas == {"struct<source_file:string,line_no:bigint,customer_id:string>"}
    assert "StringEndsWith(source_file,_Tran.csv)" in df._jdf.queryExecution().toString()


def test_basket_grouping_reuses_the_dedupe_partitioning(spark, base):
    df = jobs.frequent_baskets(spark, base)
    lines = plan_text(df).splitlines()
    # Below the per-basket set, the first exchange is the record deduplication:
    # grouping the items by basket adds no shuffle of its own.
    start = next(i for i, line in enumerate(lines) if "collect_set" in line)
    first_exchange = next(line for line in lines[start:] if "Exchange" in line and "Broadcast" not in line)
    assert "hashpartitioning(source_file" in first_exchange


@pytest.mark.parametrize(
    "job",
    [jobs.top_products_by_baskets, jobs.category_frequency, jobs.product_reach, jobs.units_per_week],
    ids=lambda j: j.__name__,
)
def test_counting_baskets_never_shuffles_their_ids(spark, base, job):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_text(job(spark, base)))
    assert keys and not any("transaction_uid" in k or "transaction_id" in k for k in keys)
