"""Tests for grouping and clustering near-duplicate names."""

from lauter.plans.matching.names import near_duplicate_groups
from tests.builders import make_archive_rows, listing, run, write_exports


def collect_name_groups(spark, output_dir, records: list[dict]) -> dict[str, tuple]:
    export_dir = write_exports(
        output_dir, listing_records=make_archive_rows((run(1), records))
    )
    return {
        row.id: tuple(row[2:])
        for row in near_duplicate_groups(spark, export_dir).collect()
    }


def test_similar_groups_are_clustered_transitively(spark, tmp_path):
    # The names have 7, 10 and 14 trigrams: adjacent pairs share at least 70%, the outer pair 50%.
    records = [
        listing("d", name="abcdefghi"),
        listing("b", name="abcdefghijkl"),
        listing("c", name="ÁBC-def ghijkl"),
        listing("a", name="abcdefghijklmnop"),
        listing("elsewhere", name="abcdefghi", postal_code="00200"),
        *(listing(f"no code {n}", name="abcdefghi", postal_code="") for n in (1, 2)),
        *(listing(f"short {n}", name="A.B.") for n in (1, 2)),
        *(listing(f"unnamed {n}", name=None) for n in (1, 2)),
    ]
    assert collect_name_groups(spark, tmp_path, records) == {
        "a": ("a", 1, "a", 4),
        "b": ("b", 2, "a", 4),
        "c": ("b", 2, "a", 4),
        "d": ("d", 1, "a", 4),
    }


def test_many_identical_names_form_one_cluster_without_edges(spark, tmp_path):
    groups = collect_name_groups(
        spark, tmp_path, [listing(f"{n:05}", name="Chain") for n in range(20_000)]
    )
    assert len(groups) == 20_000
    assert set(groups.values()) == {("00000", 20_000, "00000", 20_000)}
