"""Test that a failed backfill does not reprocess the archive."""

import pytest

from lauter.errors import WriteFailed
from lauter.jobs.backfill import backfill
from lauter.plans.rehearsals.recovery import FullDiskTable
from tests.builders import archive, commit, make_export_df, listing, run


def test_write_failure_diagnostics_do_not_recompute_versions(spark, warehouse, capsys):
    class PlanPrintingTable(FullDiskTable):
        def partitions_of(self, df):
            df.explain()
            return super().partitions_of(df)

    records_df = archive(spark, (run(1), [listing("a")]))
    markers_df = make_export_df(spark, "run_markers", [commit(run(1))])
    with pytest.raises(WriteFailed, match="No space left"):
        backfill(records_df, markers_df, PlanPrintingTable.like(warehouse.dimension))
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Window" not in plans
