"""Test that any sort needed to partition a table for replay fits in task memory."""

import pyarrow.parquet as pq

from lauter.sources.exports import read_archive
from lauter.streaming import replay
from lauter.streaming.replay import Inbox
from tests.volume.support import require_small_splits, require_unbuffered_write


def test_inbox_reads_source_in_small_splits(plain, bulky_dir):
    inbox = Inbox(
        require_small_splits(read_archive(plain, bulky_dir)), shuffle_by="record_no"
    )
    assert inbox.files_per_part == [2, 2, 2]


def test_inbox_files_are_written_without_a_sort(
    plain, bulky_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "scratch_folder", lambda spark, purpose: str(tmp_path))
    records_df = require_unbuffered_write(read_archive(plain, bulky_dir), str(tmp_path))
    assert Inbox(records_df, shuffle_by="record_no").files_per_part == [1, 1, 1]
    assert plain.read.parquet(f"{tmp_path}/waiting").count() == 5001


def test_inbox_files_use_dictionary_encoding_for_repeated_values(
    plain, bulky_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "scratch_folder", lambda spark, purpose: str(tmp_path))
    Inbox(
        read_archive(plain, bulky_dir).select("city", "record_no"),
        shuffle_by="record_no",
    )
    city_chunks = [
        pq.read_metadata(path).row_group(0).column(0)
        for path in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(chunk.num_values for chunk in city_chunks if chunk.has_dictionary_page)
        == 5001
    )
