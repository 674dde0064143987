"""Test that pages are parsed in parallel, for required fields only. Malformed pages are synthetic."""

import pytest

from lauter.jobs.ingest import ingest
from lauter.operators.pages import get_valid_snapshot
from lauter.sources.exports import read_export
from lauter.sources.paged_service import RecordedSource
from tests.builders import (
    body,
    commit,
    make_export_df,
    page,
    response,
    run,
    write_exports,
)
from tests.volume.support import make_large_listings, require_small_splits


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        (b'[{"id":"a","name":{"n":1.50}},{"id":1.50},7]', ["a", "1.50", None]),
        (rb'[{"id":"a","name":"\q"}]', []),
        (b'[{"id":"a","name":01}]', []),
    ],
)
def test_id_only_snapshot_validates_all_page_fields(spark, text, ids):
    pages_df = make_export_df(spark, "raw_pages", [page(run(1), 1, text)])
    markers_df = make_export_df(spark, "run_markers", [commit(run(1))])
    assert [
        row.id for row in get_valid_snapshot(pages_df, markers_df, ["id"]).collect()
    ] == ids


def test_run_is_validated_in_small_splits(plain, warehouse, tmp_path):
    listings = make_large_listings(5000)
    responses = [response(run(1), n + 1, body(*listings[n::50])) for n in range(50)]
    responses_df = read_export(
        plain, write_exports(tmp_path, api_responses=responses), "api_responses"
    )
    (outcome,) = ingest(
        plain,
        RecordedSource(require_small_splits(responses_df)),
        warehouse.raw,
        [run(1)],
    )
    assert (outcome.status, outcome.total_records) == ("committed", 5000)
