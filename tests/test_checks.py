import pytest

from lauter.control import create_small_df
from lauter.errors import ChecksFailed
from lauter.operators import checks

SUMMARY_SCHEMA = (
    "country string, state string, city string, brewery_type string, brewery_count long"
)


@pytest.mark.parametrize(
    ("flags", "ratio", "passed"),
    [
        ([False, False, True, True, True], 0.4, True),
        ([False, False, False, True, True], 0.6, False),
        ([None, None], 0.0, True),
        ([], 0.0, True),
    ],
)
def test_flag_check_fails_only_when_ratio_exceeds_tolerance(
    spark, flags, ratio, passed
):
    df = create_small_df(spark, [(flag,) for flag in flags], "sound boolean")
    (result,) = checks.run_checks(
        df, checks.flag_ratio_checks({"sound": 0.4})
    ).collect()
    assert (result.total, result.ratio, result.passed) == (len(flags), ratio, passed)


@pytest.mark.parametrize(
    ("keys", "violations"),
    [
        ([], 0),
        (["a", "A", "a ", None], 0),
        ([None, None], 1),
        (["a", "a", "a", "b", "b"], 2),
    ],
)
def test_uniqueness_check_counts_duplicated_keys(spark, keys, violations):
    df = create_small_df(spark, [(key,) for key in keys], "id string")
    (result,) = checks.check_uniqueness(df).collect()
    assert (result.total, result.violations) == (len(keys), violations)
    assert result.passed == (violations == 0)


def test_missing_expected_group_fails_only_non_empty_check(spark):
    summary_df = create_small_df(spark, [("A", "N", "C", "micro", 1)], SUMMARY_SCHEMA)
    expected_groups_df = create_small_df(
        spark, [("A",), ("B",), ("B",)], "country string"
    )
    report = checks.run_checks(
        summary_df, checks.summary_checks(), ["country"], expected_groups_df
    ).collect()
    assert {(row.country, row.total) for row in report} == {("A", 1), ("B", 0)}
    assert [(row.country, row.check_name) for row in report if not row.passed] == [
        ("B", "non_empty")
    ]


@pytest.mark.parametrize(
    ("groups", "failed"),
    [([], ["non_empty"]), ([("A", None, "C", "micro", 0)], ["positive_count"])],
)
def test_enforce_checks_raises_with_failed_blocking_checks(spark, groups, failed):
    report_df = checks.run_checks(
        create_small_df(spark, groups, SUMMARY_SCHEMA), checks.summary_checks()
    )
    with pytest.raises(ChecksFailed) as exc_info:
        checks.enforce_checks(report_df, "The summary")
    assert exc_info.value.check_names == failed


def test_null_keys_check_only_warns_and_ignores_null_city(spark, caplog):
    groups = [("A", None, "C", "micro", 1), ("A", "N", None, "micro", 1)]
    report_df = checks.run_checks(
        create_small_df(spark, groups, SUMMARY_SCHEMA), checks.summary_checks()
    )
    checks.enforce_checks(report_df, "The summary")
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert warnings == ["The summary, check null_keys: 1 violations in 2 rows"]
