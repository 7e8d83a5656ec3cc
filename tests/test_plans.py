"""Plan shape: validation stays in the JVM and adds no shuffle of its own."""

from feedconform.plans import drafts, export, feeds, joins
from feedconform.sources import files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_python_and_no_extra_shuffle(spark, small_dir):
    for df in (feeds.activity_xml_validate(spark, small_dir), feeds.activity_json_validate(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
        assert "Scan ExistingRDD" not in plan
        assert plan.count("Exchange") <= 1


def test_verdict_filter_is_not_pushed_into_the_scan(spark, small_dir):
    plan = _plan(feeds.filter_valid(spark, small_dir))
    scan_lines = [line for line in plan.splitlines() if "FileScan" in line]
    assert scan_lines and all("from_xml" not in line for line in scan_lines)


def test_match_rate_joins_one_row_per_key(spark, small_dir):
    plan = _plan(joins.join_match_rate_by_site(spark, small_dir))
    assert "HashAggregate" in plan


def _scan_only(plan):
    """The lines of the scan and of a filter right above it."""
    return [line for line in plan.splitlines() if "FileScan" in line or "Filter" in line and "regexp_extract" in line]


def test_filter_on_scanned_xml_is_not_pushed_into_the_scan(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<activities><activity><n>1</n></activity></activities>")
    lines = _scan_only(_plan(files.scan_xml(spark, str(tmp_path), ["n"]).where("_corrupt_record IS NULL")))
    assert lines and all("from_xml" not in line for line in lines)


def test_filter_on_found_children_is_not_pushed_into_the_scan(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<activities><activity><n>1</n></activity></activities>")
    lines = _scan_only(_plan(drafts.found_children(spark, str(tmp_path))))
    assert lines and all("from_xml" not in line for line in lines)


def test_second_export_does_not_validate_again(spark, small_dir, monkeypatch):
    plans, deliver = [], export.S.export_single_file
    monkeypatch.setattr(export.S, "export_single_file", lambda df, target: (plans.append(_plan(df)), deliver(df, target))[1])
    assert export.single_file_export(spark, small_dir).count() == export.export_result(spark, small_dir).count()
    assert len(plans) == 2 and all("from_xml" not in plan for plan in plans)
