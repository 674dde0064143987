"""Data quality checks. `run_checks` builds a small report DataFrame for `enforce_checks`."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.errors import ChecksFailed
from lauter.functions.flags import all_not_null

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

# Maximum fraction of rows in a batch for which each flag may be false.
FLAG_TOLERANCES = {
    "has_geolocation": 0.40,
    "has_address": 0.05,
    "has_website": 0.60,
    "has_proper_encoding": 0.01,
}

# Summary keys that trigger a warning when null. City is excluded because it is often missing.
SUMMARY_KEY_COLUMNS = ("country", "state", "brewery_type")

_TOTAL_WEIGHT_SQL = "coalesce(sum(_weight), 0)"


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule that counts each row matching `violated_by` as a violation.

    The check fails if the violation ratio exceeds `tolerance`, or on any violation if no tolerance
    is set. If `violated_by` is None, empty input counts as a violation.
    """

    name: str
    violated_by: Column | None
    tolerance: float | None = None
    severity: str = ERROR

    def violations(self) -> Column:
        """Return the aggregate expression that counts violations in `run_checks`."""
        if self.violated_by is None:
            return F.expr(f"bigint({_TOTAL_WEIGHT_SQL} = 0)")
        return F.count_if(F.isnotnull("_weight") & self.violated_by)


def non_empty() -> Check:
    """Build a check that requires at least one row."""
    return Check("non_empty", None)


def flag_ratio_checks(tolerances: Mapping[str, float] = FLAG_TOLERANCES) -> list[Check]:
    """Build checks that limit each flag's ratio of false values. Nulls are not violations."""
    return [
        Check(flag, ~F.col(flag), tolerance) for flag, tolerance in tolerances.items()
    ]


def positive_count(count_col: str = "brewery_count") -> Check:
    """Build a check that fails if any group has a zero or negative count."""
    return Check("positive_count", F.col(count_col) <= 0)


def null_keys(keys: Sequence[str] = SUMMARY_KEY_COLUMNS) -> Check:
    """Build a check that warns about groups with a null in any of `keys`."""
    return Check("null_keys", ~all_not_null(*keys), severity=WARN)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    expected: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run all `checks` in one pass, for each group of `by` or for the whole input.

    Groups in `expected` are reported even if they have no rows. For pre-aggregated input,
    `weight` names the column that holds each row's contribution to the total.
    """
    df = df.withColumn("_weight", F.col(weight) if weight else F.lit(1))
    if expected is not None:
        df = df.unionByName(expected.select(*by).distinct(), allowMissingColumns=True)
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.violations().alias("violations"),
            F.lit(check.tolerance).cast("double").alias("threshold"),
        )
        for check in checks
    ]
    return (
        df.groupBy(*by)
        .agg(
            F.expr(f"{_TOTAL_WEIGHT_SQL} AS total"), F.array(*results).alias("results")
        )
        .select(*by, "total", F.inline("results"))
        .withColumn(
            "ratio",
            F.expr("if(threshold IS NULL, NULL, violations / greatest(total, 1))"),
        )
        .withColumn("passed", F.expr("coalesce(ratio <= threshold, violations = 0)"))
    )


def check_uniqueness(
    df: DataFrame, key: str = "id", by: Sequence[str] = ()
) -> DataFrame:
    """Report how many values of `key` are duplicated. Repeated nulls count as duplicates."""
    unique_check = Check(f"unique_{key}", F.col("count") > 1)
    return run_checks(df.groupBy(*by, key).count(), [unique_check], by, weight="count")


def run_batch_checks(
    batch: DataFrame,
    by: Sequence[str] = (),
    tolerances: Mapping[str, float] = FLAG_TOLERANCES,
    also: Sequence[Check] = (),
) -> DataFrame:
    """Run the dimension table's checks: non-empty input, unique ids and flag tolerances."""
    row_checks = [non_empty(), *flag_ratio_checks(tolerances), *also]
    return run_checks(batch, row_checks, by).unionByName(
        check_uniqueness(batch, "id", by)
    )


def summary_checks() -> list[Check]:
    """Return the checks for the summary table."""
    return [non_empty(), positive_count(), null_keys()]


def blocks_publish() -> Column:
    """Return a predicate for failed checks with error severity, which stop the job."""
    return (F.col("severity") == ERROR) & ~F.col("passed")


def enforce_checks(report: DataFrame, subject: str) -> None:
    """Log every result of an ungrouped report and raise `ChecksFailed` on blocking failures."""
    blocking_checks = []
    for result in collect_bounded(report.withColumn("blocks", blocks_publish())):
        level = logging.ERROR if result.blocks else logging.WARNING
        log.log(
            logging.INFO if result.passed else level,
            "%s, check %s: %d violations in %d rows",
            subject,
            result.check_name,
            result.violations,
            result.total,
        )
        if result.blocks:
            blocking_checks.append(result.check_name)
    if blocking_checks:
        raise ChecksFailed(subject, sorted(blocking_checks))
