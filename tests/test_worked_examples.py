"""Test reports against small, hand-computed examples covering nulls, ties and boundary values.

All records are synthetic, including the text with encoding errors.
"""

import hashlib
import math
from datetime import UTC, date, datetime

import pytest

from lauter.plans.catalog import discover_queries
from tests.builders import (
    make_archive_rows,
    commit,
    day_done,
    listing,
    page,
    pointer,
    response,
    run,
    write_exports,
)
from tests.comparison import assert_same_rows, rows_of

QUERIES = discover_queries()
R1, R2, R3, R4 = (run(day).run_id for day in (1, 2, 3, 4))


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that checks selected query columns, given tables and a record list per run."""

    def assert_query_result(
        query_name: str,
        columns: str,
        expected_rows: list[tuple],
        *runs,
        where="true",
        **tables,
    ) -> None:
        records = make_archive_rows(
            *((run(day), listings) for day, listings in enumerate(runs, 1))
        )
        result_df = QUERIES[query_name](
            spark, write_exports(tmp_path, listing_records=records, **tables)
        )
        expected = [
            dict(zip(columns.split(), row, strict=True)) for row in expected_rows
        ]
        assert_same_rows(rows_of(result_df.filter(where)), expected, columns.split())

    return assert_query_result


def make_listings_with_values(
    field: str, values: list, prefix: str = "", **overrides
) -> list[dict]:
    """Build one listing per value of `field`, with IDs of `prefix` followed by 0, 1, ..."""
    return [
        listing(f"{prefix}{n}", **{field: value}, **overrides)
        for n, value in enumerate(values)
    ]


def test_requested_day_is_pending_without_day_level_success_marker(expect):
    times = [(1, 6, 0), (2, 23, 59), (2, 0, 0), (2, 0, 0), (3, 0, 0)]
    requests = [
        {"request_no": request_no, "requested_at": datetime(2025, 3, *time, tzinfo=UTC)}
        for request_no, time in enumerate(times)
    ]
    expect(
        "pending_days",
        "ingestion_date n_requests first_requested_at",
        [
            (date(2025, 3, 2), 3, datetime(2025, 3, 2)),
            (date(2025, 3, 3), 1, datetime(2025, 3, 3)),
        ],
        load_requests=requests,
        run_markers=[day_done(run(1)), commit(run(2)), pointer(run(3)), commit(run(4))],
    )


def test_run_catalog_includes_runs_from_pages_records_and_markers(expect):
    later_run = run(1, 9)
    expect(
        "run_catalog",
        "run_id run_number committed pointed landed_pages archived_records",
        [
            (R1, 1, True, False, 0, 2),
            (later_run.run_id, 2, False, True, 1, 0),
            (R2, 1, True, False, 0, 0),
        ],
        [listing("a"), listing(None)],
        raw_pages=[page(later_run, 1, b"")],
        run_markers=[
            *(commit(run(day)) for day in (1, 2)),
            pointer(later_run, f" {later_run.run_id}\n"),
            pointer(run(2), R1),
            day_done(run(3)),
        ],
    )


def test_source_records_are_classified_independently_against_target(expect):
    target = [
        listing("same"),
        listing("moved"),
        listing("gone"),
        listing("lost", country=None),
    ]
    source = [
        listing("same", city=" ALDERPORT"),
        listing("moved", country=None),
        listing("moved"),
    ]
    source += [
        listing("lost", country=None, name="New"),
        listing("new"),
        *[listing(None)] * 2,
    ]
    expect(
        "classify_changes",
        "id record_no action changes_partition",
        [
            ("same", 4, "unchanged", False),
            ("moved", 5, "update", True),
            ("moved", 6, "unchanged", False),
            ("lost", 7, "update", False),
            ("new", 8, "insert", False),
            (None, 9, "insert", False),
            (None, 10, "insert", False),
            ("gone", None, "retained", False),
        ],
        target,
        source,
    )


def test_success_on_fourth_attempt_does_not_count_as_recovered(expect):
    statuses_by_page = {1: [399], 2: [None, 400, 200], 3: [500, 429, None, 200]}
    responses = [
        response(run(1), page_no, b"[]", attempt, http_status=status)
        for page_no, statuses in statuses_by_page.items()
        for attempt, status in enumerate(statuses, 1)
    ]
    expect(
        "fetch_retry_report",
        "n_pages attempts failed_attempts timeouts recovered_pages lost_pages total_elapsed_ms",
        [(3, 8, 5, 2, 1, 1, 80)],
        api_responses=responses + responses[:3],
    )


def test_null_ids_in_a_run_count_as_one_duplicate_key(expect):
    listings = [
        listing("a", page=4),
        listing("a", page=2, city="ALDERPORT"),
        listing("A"),
    ]
    expect(
        "duplicate_keys",
        "run_id id n_records n_versions first_page last_page",
        [(R1, "a", 2, 1, 2, 4), (R1, None, 2, 2, 1, 1)],
        [*listings, listing(None), listing(None, name="Other")],
        [listing("A"), listing(None)],
    )


def test_ratio_equal_to_threshold_is_not_a_breach(expect):
    at_threshold = (
        make_listings_with_values("latitude", [None, "n/a", "1"], website_url=None)
        + [listing(None)] * 2
    )
    invalid_listing = listing(
        "x", country=None, name="�", address_1=None, latitude=None, website_url=None
    )
    expect(
        "quality_by_region",
        "country total no_geolocation_ratio no_website_ratio no_address_ratio n_breaches",
        [("Examplia", 5, 0.4, 0.6, 0.0, 0), (None, 1, 1.0, 1.0, 1.0, 4)],
        [*at_threshold, invalid_listing],
    )


def test_column_profile_uses_raw_values(expect):
    expect(
        "column_profile",
        "field n_rows n_null n_blank n_damaged n_distinct min_length max_length",
        [("name", 8, 1, 2, 1, 6, 0, 3), ("street", 8, 8, 0, 0, 0, None, None)],
        make_listings_with_values(
            "name", [None, "", "  ", "\t", "a", "a", "A", "🍺�🍺"]
        ),
        where="field IN ('name', 'street')",
    )


def test_drift_treats_null_as_a_distinct_value(expect):
    expect(
        "distribution_drift",
        "run_id previous_run_id attribute distance n_new n_lost volume_ratio",
        [(R2, R1, "brewery_type", 0.75, 1, 2, 0.5)]
        + [(R2, R1, name, 0.0, 0, 0, 0.5) for name in ("country", "state", "city")],
        make_listings_with_values("brewery_type", ["micro", "micro", "large", None]),
        make_listings_with_values("brewery_type", ["Micro", None]),
    )


def test_reconciliation_counts_each_record_under_its_own_country(expect):
    expect(
        "layer_reconciliation",
        "country raw_records n_null_id n_superseded n_filtered n_counted summary_groups",
        [(None, 1, 0, 1, 0, 0, 0), ("Examplia", 5, 1, 1, 1, 2, 2)],
        [listing("a", country=None), listing("b"), listing("c", city="Two")],
        [listing("a"), listing("b", name="�"), listing(None)],
    )


def test_stratified_sample_keeps_20_lowest_id_hashes_per_stratum(expect):
    ids_by_hash = sorted(
        map(str, range(21)), key=lambda key: hashlib.sha256(key.encode()).digest()
    )
    expect(
        "review_sample",
        "id stratum_size weight",
        [("alone", 1, 1.0), *((key, 21, 1.05) for key in ids_by_hash[:20])],
        [*map(listing, ids_by_hash), listing("alone", brewery_type=None)],
    )


def test_only_null_or_empty_address_counts_as_missing(expect):
    other_listings = [listing("x", city=None, address_1=None), listing("y", name="�")]
    expect(
        "strict_address_summary",
        "city brewery_count excluded_count",
        [("Alderport", 2, 2), (None, 0, 1)],
        make_listings_with_values("address_1", [None, "", " ", ","]) + other_listings,
    )


def test_rollup_level_distinguishes_null_city_from_subtotal(expect):
    expect(
        "summary_rollup",
        "level country state city brewery_count n_types share_of_parent",
        [
            ("total", None, None, None, 4, 2, None),
            ("country", "Examplia", None, None, 4, 2, 1.0),
            ("state", "Examplia", "North", None, 3, 2, 0.75),
            ("state", "Examplia", None, None, 1, 1, 0.25),
            ("city", "Examplia", "North", "Alderport", 2, 1, 2 / 3),
            ("city", "Examplia", "North", None, 1, 1, 1 / 3),
            ("city", "Examplia", None, "Alderport", 1, 1, 1.0),
        ],
        make_listings_with_values("brewery_type", ["large", None])
        + [listing("x", city=None), listing("y", state_province=None)],
    )


def test_type_mix_matches_exactly_and_breaks_ties_lexicographically(expect):
    expect(
        "type_mix_by_state",
        "state total n_micro n_brewpub n_large n_other n_unknown top_type top_share",
        [
            ("North", 8, 2, 0, 1, 2, 3, "Micro", 0.25),
            (None, 1, 0, 0, 0, 0, 1, None, None),
        ],
        make_listings_with_values(
            "brewery_type", ["micro", "micro", "Micro", "Micro", "large", "", "", None]
        )
        + [listing("x", state_province=None, brewery_type="")],
    )


def test_top_cities_returns_five_and_includes_missing_cities_in_state_total(expect):
    expect(
        "top_cities_per_state",
        "city_rank city brewery_count share_of_state",
        [
            (1, "Z", 2, 0.2),
            (2, "A", 1, 0.1),
            (3, "B", 1, 0.1),
            (4, "C", 1, 0.1),
            (5, "Y", 1, 0.1),
        ],
        make_listings_with_values(
            "city", ["Z", "z", "Ä", "Y", "C", "B", "A", "", "", None]
        ),
    )


def test_null_to_empty_change_is_logged_despite_unchanged_hash(expect):
    expect(
        "column_change_log",
        "run_id previous_run_id column_name old_value new_value hash_changed",
        [
            (R3, R1, "phone", None, "", False),
            (R4, R3, "latitude", "50.5", "4.0E-4", True),
        ],
        [listing("a", phone=None)],
        [listing("b")],
        [listing("a", name="Superseded"), listing("a", phone="")],
        [listing("a", phone="", latitude="0.0004")],
    )


def test_partition_moves_counts_reversals_and_ignores_case_changes(expect):
    expect(
        "partition_moves",
        "from_state to_state n_moves n_listings last_run_id",
        [("North", None, 2, 1, R4), (None, "North", 1, 1, R3)],
        make_listings_with_values("state_province", ["North", "North"]),
        make_listings_with_values("state_province", [None, " NORTH "]),
        make_listings_with_values("state_province", ["North"]),
        make_listings_with_values("state_province", [None, "north"]),
    )


def test_missing_listing_keeps_version_open_and_reverted_value_starts_new_version(
    expect,
):
    expect(
        "dimension_history",
        "id version valid_from_run valid_to_run is_current name",
        [
            ("0", 1, R1, R3, False, "Old"),
            ("0", 2, R3, R4, False, "New"),
            ("0", 3, R4, None, True, "Old"),
            ("1", 1, R1, None, True, "Same"),
        ],
        make_listings_with_values("name", ["Old", "Same"]),
        [listing(None)],
        make_listings_with_values("name", ["New"]),
        make_listings_with_values("name", ["Old", " Same"]),
    )


def test_coordinates_are_audited_against_lower_median(expect):
    km_per_degree = 6371 * math.pi / 180
    latitudes = ["10", "10", "10", "10.5", "10.899", "10.9", "0", "90.1", None]
    expect(
        "coordinate_audit",
        "id verdict distance_km",
        [
            *((key, "ok", 0.0) for key in "012"),
            ("3", "ok", 0.5 * km_per_degree),
            ("4", "ok", 0.899 * km_per_degree),
            ("5", "far", 0.9 * km_per_degree),
            ("6", "zero", None),
            ("7", "out_of_range", None),
            ("8", "missing", None),
            *((f"few{n}", "unchecked", None) for n in range(4)),
        ],
        make_listings_with_values("latitude", latitudes, longitude="0")
        + make_listings_with_values("latitude", ["90"] * 4, "few", city="B"),
    )


def test_coordinate_imputation_prefers_postal_area_over_city(expect):
    donors = [
        listing("a", postal_code="1-7", latitude="1", longitude="9"),
        listing("b", postal_code="1", latitude="2", longitude="8"),
        listing("c", postal_code="", latitude="3", longitude="7"),
    ]
    unmatched_listing = listing(
        "x", postal_code=None, city=None, latitude="0", longitude="0"
    )
    expect(
        "fill_coordinates",
        "id filled_from n_donors latitude longitude",
        [
            ("0", "postal", 2, 1.0, 8.0),
            ("1", "city", 3, 2.0, 8.0),
            ("x", "none", 0, None, None),
        ],
        [
            *donors,
            *make_listings_with_values("postal_code", ["1-9", ""], latitude=None),
            unmatched_listing,
        ],
    )


def test_canonical_city_is_most_frequent_spelling_with_lexicographic_tiebreak(expect):
    expect(
        "city_spelling_variants",
        "city n_listings n_variants canonical_city",
        [
            ("Köln", 2, 2, "Köln"),
            ("Koln", 1, 2, "Köln"),
            ("St Ives", 1, 2, "St Ives"),
            ("St. Ives", 1, 2, "St Ives"),
        ],
        make_listings_with_values(
            "city",
            ["Köln", "KÖLN", "Koln", "St. Ives", "St Ives", "-", None],
            country=None,
        ),
    )


def test_city_encoding_repair_uses_candidates_from_same_state(expect):
    expect(
        "repair_city_encoding",
        "id repaired_city n_candidates",
        [("0", "Köln", 2), ("1", "Bad", 2), ("2", None, 0)],
        make_listings_with_values(
            "city", ["K�ln", "B�d", "K��ln", "Köln", "Köln", "Kiln", "Bed", "Bad"]
        )
        + [listing("x", city="Koeln", state_province="South")],
    )


def test_duplicate_detection_ignores_case_accents_and_punctuation(expect):
    expect(
        "duplicate_listings",
        "id keep_id group_size",
        [("0", "0", 3), ("1", "0", 3), ("x", "0", 3)],
        make_listings_with_values(
            "name", ["Café Ale", "CAFE-ALE!", "...", "...", None, None], country=None
        )
        + [listing("x", name="cafeale", city="Alder Port", country=None)]
        + [listing("y", name="Café Ale")],
    )


def test_hosts_ignore_scheme_case_and_path(expect):
    urls = [
        "a.example:80",
        "www.www.a.example",
        "https://b.example",
        "nodot",
        "nodot",
        None,
        None,
    ]
    expect(
        "website_hosts",
        "host n_listings n_cities n_countries",
        [("a.example", 3, 2, 1)],
        make_listings_with_values("website_url", urls)
        + make_listings_with_values(
            "website_url", [" HTTP://WWW.A.example/x", "a.example?q"], "x", country=None
        ),
    )


def test_all_records_get_same_processing_timestamp(spark, tmp_path):
    records = make_archive_rows((run(1), [listing("a")]), (run(2), [listing("b")]))
    started_at = datetime.now(UTC).replace(tzinfo=None)
    export_dir = write_exports(tmp_path, listing_records=records)
    result_df = QUERIES["stamp_processing_time"](spark, export_dir)
    (timestamp,) = {row["ingestion_timestamp"] for row in rows_of(result_df)}
    assert timestamp >= started_at
