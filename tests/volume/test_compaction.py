"""Test that compaction merges the files of large partitions without a shuffle."""

from lauter.operators.cleaning import dimension_rows
from lauter.storage import compaction
from tests.builders import archive, listing, run
from tests.volume.support import BULK_BYTES, make_large_listings, shuffling_under


def test_compaction_shuffles_only_small_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_SCANS", 1)
    table = warehouse.dimension
    records = [*make_large_listings(), listing("s", state_province="South")]
    for day in (1, 2):
        table.append(dimension_rows(archive(spark, (run(day), records))))
    rows_before = sorted(table.read(spark).collect())
    with shuffling_under(spark, BULK_BYTES / 4):
        assert compaction.compact(spark, table) == 2
    assert sorted(table.read(spark).collect()) == rows_before
    assert len(table.read(spark).inputFiles()) == 2
