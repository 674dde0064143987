"""Process the request log, which has one row per page fetch attempt with its status and body.

A page's response is taken from its first successful attempt. A run's data ends at the first page
whose response is missing, unparseable or empty. Partially filled pages and gaps in the page
numbers do not end it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.json_pages import element_count
from lauter.operators.joins import fits_broadcast
from lauter.operators.pages import PAGE_KEYS, volume_failure_reason
from lauter.operators.ranking import first_per_group

MAX_ATTEMPTS = 3
MIN_ERROR_STATUS = 400

ATTEMPT_KEYS = ("run_id", "page", "attempt")

PAGES_PER_BLOCK = 50_000


def is_failed_attempt() -> Column:
    """Return whether the request timed out or got an error status, regardless of its body."""
    return F.coalesce(F.col("http_status") >= MIN_ERROR_STATUS, F.lit(True))


def is_successful_attempt(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Return whether the request succeeded within the allowed number of attempts."""
    return ~is_failed_attempt() & F.col("attempt").between(1, max_attempts)


def deduplicate_attempts(request_log: DataFrame) -> DataFrame:
    """Drop `body` and `requested_at` from the log and remove duplicate rows."""
    return request_log.drop("body", "requested_at").distinct()


def get_successful_responses(
    request_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the body of the first successful response for each page.

    Few pages have multiple successful responses. If their keys are small enough to broadcast,
    only those pages' bodies are shuffled.
    """
    responses = request_log.filter(is_successful_attempt(max_attempts))
    keys = list(PAGE_KEYS)
    duplicate_keys = (
        responses.groupBy(keys).count().filter(F.col("count") > 1).select(keys)
    )
    if not fits_broadcast(duplicate_keys):
        return first_per_group(responses, keys, ["attempt"]).select(*keys, "body")
    unique, duplicates = (
        responses.join(F.broadcast(duplicate_keys), keys, how)
        for how in ("anti", "semi")
    )
    return unique.union(first_per_group(duplicates, keys, ["attempt"])).select(
        *keys, "body"
    )


def validate_runs(
    request_log: DataFrame, min_records: int, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each run's `last_page` of data, `total_pages`, `total_records` and `problem`, if any.

    `end_page` is the page that ended the data, or null if there is none.

    Bodies are reduced to record counts map-side, so only a few numbers per page are shuffled.
    Aggregation runs in two stages, by block and then by run, so no task processes an entire run.
    """
    response = F.struct("attempt", element_count("body").alias("n_records"))
    n_records = F.col("answer.n_records")
    error = F.when(F.col("answer").isNull(), "fetch_failed").when(
        n_records.isNull(), "bad_page"
    )
    end = F.when(
        F.coalesce(n_records, F.lit(0)) == 0, F.struct("page", error.alias("fault"))
    )
    pages = (
        request_log.withColumn(
            "answer", F.when(is_successful_attempt(max_attempts), response)
        )
        .groupBy("run_id", "page")
        .agg(F.min("answer").alias("answer"))
        .select(
            "run_id",
            F.floor(F.col("page") / PAGES_PER_BLOCK).alias("block"),
            end.alias("end"),
            F.col("page").alias("last_page"),
            F.lit(1).alias("total_pages"),
            n_records.alias("total_records"),
        )
    )
    runs = _aggregate_before_end(
        _aggregate_before_end(pages, "run_id", "block"), "run_id"
    )
    problem = F.coalesce(
        "end.fault", volume_failure_reason(F.col("total_records"), min_records)
    )
    return runs.withColumns({"problem": problem, "end_page": F.col("end.page")}).drop(
        "end"
    )


def _aggregate_before_end(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the partial totals that precede each group's first `end`."""
    is_before_end = F.col("end").isNull() | (F.col("last_page") < F.col("end.page"))
    sums = (
        F.sum(F.when(is_before_end, F.col(name)).otherwise(0)).alias(name)
        for name in ("total_pages", "total_records")
    )
    return (
        partial_totals.withColumn("end", F.min("end").over(Window.partitionBy(*keys)))
        .groupBy(*keys, "end")
        .agg(F.max(F.when(is_before_end, F.col("last_page"))).alias("last_page"), *sums)
    )
