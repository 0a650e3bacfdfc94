import os

import pytest

from quaylake.session import new_run_dir
from quaylake.sources.tables import publish_checked, read_published
from quaylake.streaming.pipeline import Lakehouse


def test_refused_result_is_not_published(spark, tmp_path):
    df = spark.range(5)
    target = str(tmp_path / "table")

    def refuse():
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        publish_checked(df, target, refuse)
    assert not os.path.exists(target) and not os.path.exists(target + "._staged")
    got = publish_checked(df, target, lambda: None)
    assert sorted(r[0] for r in got.collect()) == [0, 1, 2, 3, 4]


def test_a_refresh_replaces_the_table_unless_refused(spark, tmp_path):
    target = str(tmp_path / "table")
    publish_checked(spark.range(5), target, lambda: None)
    before = read_published(spark, target)

    def refuse():
        raise RuntimeError("refused")
    with pytest.raises(RuntimeError):
        publish_checked(spark.range(9), target, refuse)
    assert read_published(spark, target).count() == 5
    publish_checked(spark.range(7), target, lambda: None)
    assert read_published(spark, target).count() == 7 and before.count() == 5


def test_gold_tables_are_replaced_under_one_name(spark):
    lake = Lakehouse(spark, new_run_dir(spark, "t_gold"), buckets=2)
    for rows in (4, 6):
        lake._publish("gold_sales_summary", "Daily sales summary", spark.range(rows))
        assert lake.read("gold_sales_summary").count() == rows
        assert spark.table(f"{lake.database}.gold_sales_summary").count() == rows
