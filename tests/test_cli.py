import pytest

from lauter.cli import main
from lauter.storage.warehouse import Warehouse
from tests.builders import (
    make_archive_rows,
    body,
    commit,
    listing,
    page,
    response,
    run,
    write_exports,
)


@pytest.fixture
def target(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


def run_cli(target: Warehouse, command: str, *args: object) -> int:
    warehouse_args = ["--warehouse", target.root, "--prefix", target.prefix]
    return main([command, *warehouse_args, *map(str, args)])


def test_daily_load_from_recorded_responses(spark, target, tmp_path):
    export_dir = write_exports(
        tmp_path, api_responses=[response(run(1), 1, body(listing("a")))]
    )
    assert run_cli(target, "ingest", "--recorded", export_dir) == 1
    assert run_cli(target, "daily", "--recorded", export_dir, "--min-records", 1) == 0
    assert target.summary.read(spark).first().brewery_count == 1


def test_daily_load_applies_custom_options_and_warehouse_is_queryable(
    spark, target, tmp_path
):
    payload = body(
        listing("a", website_url=None), listing("b", website_url=None, city="Two")
    )
    export_dir = write_exports(tmp_path, api_responses=[response(run(1), 1, payload)])
    load_args = (
        "--recorded",
        export_dir,
        "--min-records",
        1,
        "--property",
        "steward=data team",
    )
    assert run_cli(target, "daily", *load_args) == 1
    assert run_cli(target, "daily", *load_args, "--tolerance", "has_website=1") == 0
    assert target.dimension.stored_properties(spark)["steward"] == "data team"

    def run_query(name: str, *columns: str) -> list[tuple]:
        assert (
            main(
                [
                    "query",
                    name,
                    "--data",
                    target.root,
                    "--output",
                    f"{export_dir}/{name}",
                ]
            )
            == 0
        )
        return sorted(
            spark.read.parquet(f"{export_dir}/{name}").select(*columns).collect()
        )

    assert run_query("location_summary", "city", "brewery_count") == [
        ("Alderport", 1),
        ("Two", 1),
    ]
    assert run_query(
        "run_catalog", "committed", "landed_pages", "archived_records"
    ) == [(True, 1, 2)]


def test_report_archive_and_rollback_preserve_table_properties(spark, target, tmp_path):
    daily_payloads = [
        body(listing("a"), listing("b")),
        body(listing("b"), listing("c"), listing(None)),
    ]
    responses = [
        response(run(day), 1, payload) for day, payload in enumerate(daily_payloads, 1)
    ]
    export_dir = write_exports(tmp_path, api_responses=responses)
    property_args = (
        "--property",
        "owner=data team",
        "--property",
        "source=a recording",
    )
    assert run_cli(target, "setup") == 0
    assert (
        run_cli(
            target,
            "daily",
            "--recorded",
            export_dir,
            "--min-records",
            1,
            *property_args,
        )
        == 0
    )

    assert run_cli(target, "report", "--output", f"{export_dir}/report") == 0
    (report,) = spark.read.parquet(f"{export_dir}/report").collect()
    assert (
        report.n_rows,
        report.n_null_id,
        report.n_vanished,
        report.summary_total,
    ) == (4, 1, 1, 3)

    assert (run_cli(target, "archive"), run_cli(target, "rollback", "--merges", 1)) == (
        0,
        0,
    )
    assert target.archive.read(spark).count() == 5
    assert target.summary.read(spark).first().brewery_count == 2
    for table in (target.dimension, target.summary):
        properties = table.stored_properties(spark)
        assert (properties["data_owner"], properties["source"]) == (
            "data team",
            "a recording",
        )


def test_imported_zero_byte_page_fails_curation(target, tmp_path, caplog):
    for raw_file in (
        page(run(1), 1, body(listing("a"))),
        page(run(1), 2, b""),
        commit(run(1)),
    ):
        (tmp_path / raw_file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / raw_file["file_path"]).write_bytes(raw_file.get("body", b""))
    assert (run_cli(target, "adopt", tmp_path), run_cli(target, "curate")) == (0, 1)
    assert "readable_pages" in caplog.text


def test_imported_page_files_are_curated_until_they_expire(spark, target, tmp_path):
    raw_page = page(run(1), 1, body(listing("a"), listing("b")))
    (tmp_path / raw_page["file_path"]).parent.mkdir(parents=True)
    (tmp_path / raw_page["file_path"]).write_bytes(raw_page["body"])
    (tmp_path / commit(run(1))["file_path"]).touch()

    assert run_cli(target, "adopt", tmp_path) == 0
    assert [
        run_cli(target, job) for job in ("curate", "summarize", "expire", "compact")
    ] == [0] * 4
    assert run_cli(target, "curate") == 1
    assert target.summary.read(spark).first().brewery_count == 2


def test_backfill_matches_current_listings_query(spark, target, tmp_path):
    records = make_archive_rows((run(1), [listing("a")]))
    export_dir = write_exports(
        tmp_path, listing_records=records, run_markers=[commit(run(1))]
    )
    assert run_cli(target, "backfill", "--data", export_dir) == 0
    assert (
        main(
            [
                "query",
                "current_listings",
                "--data",
                export_dir,
                "--output",
                f"{export_dir}/out",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{export_dir}/out").collect()
        == target.dimension.read(spark).collect()
    )


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "location_summary         Distinct, well-encoded" in capsys.readouterr().out
