"""Plan checks read from explain(): filters reach the scans, unused columns
are pruned, and no report over the reads evaluates Python."""

from inkstone.plans import loads, readership
from tests.support import data_root


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_extract_pushes_cursor_range_into_scan(spark, capsys):
    plan = _plan(loads.extract_article_changes(spark, data_root("sf0.01")), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(updated_at" in plan and "LessThan(updated_at" in plan


def test_reports_prune_article_text(spark, capsys):
    plan = _plan(readership.daily_category_reads(spark, data_root("sf0.01")), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("content" in line for line in schemas)
    assert any("impression_id" in line for line in schemas)


def test_mart_has_no_python_evaluation(spark, capsys):
    plan = _plan(readership.mart_article(spark, data_root("sf0.01")), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "HashAggregate" in plan
