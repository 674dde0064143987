"""Parse the pages of committed runs into numbered archive records.

Each run is allocated a range of record numbers, with one block per page sized to its largest page.
A record's number is derived from its page and position, which avoids a sort or shuffle.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.control import create_small_df, collect_bounded
from lauter.errors import JobFailed
from lauter.functions.json_pages import element_count, parse_elements
from lauter.operators.pages import PAGE_KEYS
from lauter.operators.runs import RUN_KEYS, committed_runs
from lauter.schemas import SOURCE_RECORD

_MAX_RECORD_NO = 2**63 - 1


class Backlog(NamedTuple):
    """Records not yet archived, with record counts and malformed page counts by run id."""

    records: DataFrame
    n_records: dict[str, int]
    bad_pages: dict[str, int]


def get_backlog(
    pages: DataFrame,
    markers: DataFrame,
    archived_run_ids: Collection[str],
    first_record_no: int,
) -> Backlog:
    """Return the raw records of committed runs that are not in `archived_run_ids`.

    A run with a malformed page is skipped entirely, since a partial run would appear complete.
    Record numbers increase from `first_record_no` by run, page and position, and may have gaps.
    """
    pending_runs = {
        tuple(run)
        for run in collect_bounded(committed_runs(markers))
        if run.run_id not in archived_run_ids
    }
    run_stats = collect_bounded(
        _get_run_stats(
            pages.filter(F.col("run_id").isin([run for _, run in pending_runs]))
        )
    )
    ranges = []
    n_records = {}
    bad_pages = {}
    start = first_record_no
    for run in sorted(
        run for run in run_stats if (run.ingestion_date, run.run_id) in pending_runs
    ):
        if run.n_bad:
            bad_pages[run.run_id] = run.n_bad
        elif run.n_records:
            n_records[run.run_id] = run.n_records
            ranges.append(
                (run.ingestion_date, run.run_id, start, run.first_page, run.page_room)
            )
            start += (run.last_page - run.first_page + 1) * run.page_room
            if start - 1 > _MAX_RECORD_NO:
                raise JobFailed(
                    f"The pages of run {run.run_id} lie too far apart to be numbered"
                )

    schema = "ingestion_date date, run_id string, start long, first_page long, page_room long"
    record_no = F.expr("start + (page - first_page) * page_room + place").alias(
        "record_no"
    )
    elements = parse_elements("body", SOURCE_RECORD, spell_coordinates=True)
    records = (
        pages.filter(F.col("run_id").isin(list(n_records)))
        .join(
            F.broadcast(create_small_df(pages.sparkSession, ranges, schema)),
            list(RUN_KEYS),
        )
        .select("*", F.posexplode(elements).alias("place", "record"))
        .select(
            record_no, *PAGE_KEYS, F.col("landed_at").alias("loaded_at"), "record.*"
        )
    )
    return Backlog(records, n_records, bad_pages)


def _get_run_stats(pages: DataFrame) -> DataFrame:
    return (
        pages.withColumn("on_page", element_count("body"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count_if(F.isnull("on_page")).alias("n_bad"),
            F.sum("on_page").alias("n_records"),
            F.max("on_page").alias("page_room"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
    )
