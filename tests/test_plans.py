"""Check that each named query matches its reference SQL, where one is defined."""

import inspect
import re

import pytest

from emberline.plans.catalog import named_queries, run_query
from tests.helpers import assert_same_table, connect_duckdb, get_plan_text


def queries_with_sql():
    for name, query in named_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert run_query(spark, "keyed_fold", awkward_dir, output_dir).count() > 0
    with pytest.raises(ValueError, match="keyed_fold"):
        run_query(spark, "misspelt", awkward_dir, output_dir)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every write in a test, including in jobs and micro-batches."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write_getter = dataframe_cls.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write_getter(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, written_plans, query, sql):
    result_df = query(spark, data_dir)
    for plan in [*written_plans, get_plan_text(result_df)]:
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython|RoundRobin", plan)
    assert_same_table(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_plan_text(
        named_queries()["window_tumbling"](spark, sample_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,9999999999\)", plan)
    assert "ReadSchema: struct<id:string,ts:bigint,temperature:double>" in plan
