"""Each building block agrees with its reference SQL."""

import pytest

from tests.compare import assert_same_rows
from vitrine.plans import building_blocks as bb
from vitrine.plans import building_blocks_sql as sql

NAMES = ["project_rename", "derive_columns", "filter_not_null", "filter_active",
         "lookup_left_join", "filter_franchise_media", "filter_since", "presence_flags",
         "presence_indicators", "bridge_inner_join", "spine_left_join", "group_first",
         "group_count", "group_count_not_null", "group_sum_by_expr", "conditional_count",
         "rounded_mean", "sum_or_zero", "sort_desc", "sort_multi_key", "parse_day",
         "format_month", "parse_month", "cast_integer", "cast_double", "percent",
         "guarded_percent", "round_2dp", "horizontal_sum", "status_label"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_block_matches_sql(spark, name, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(bb, f"run_{name}")(spark, base)
    assert_same_rows(df, base, getattr(sql, f"{name.upper()}_SQL"))


def test_sorts_are_ordered(spark, sf001):
    dates = [r.date for r in bb.run_sort_desc(spark, sf001).select("date").collect()]
    assert dates == sorted(dates, reverse=True)
    keys = [(r.shop_label, r.date) for r in bb.run_sort_multi_key(spark, sf001).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or "", k[1]))
