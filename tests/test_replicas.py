"""Tests that replica sync is incremental, atomic and idempotent."""

from stayframe.plans.replicas import Replica
from stayframe.storage.tables import StoredTable
from tests.helpers import assert_rows_equal


def test_sync_is_incremental_atomic_and_idempotent(
    spark, tmp_path, crash_before_publishing
):
    stale_rows = [(1, "same"), (2, None), (3, "gone"), (5, "twice"), (None, "old")]
    primary_rows = [
        (1, "same"),
        (2, ""),
        (4, "new"),
        (5, "twice"),
        (5, "twice"),
        (None, "edited"),
    ]
    primary_df = spark.createDataFrame(primary_rows, "id bigint, comments string")
    replica = Replica(StoredTable(spark, str(tmp_path / "copy")), content=["comments"])
    replica.table.replace(spark.createDataFrame(stale_rows, primary_df.schema))

    with crash_before_publishing(2):
        replica.sync(primary_df)
    assert_rows_equal(replica.table.read(), stale_rows)
    expected_changes = [
        (2, "update", ""),
        (3, "delete", None),
        (4, "insert", "new"),
        (None, "update", "edited"),
    ]
    expected_changes += [(5, "update", "twice")] * 2
    assert_rows_equal(
        replica.changes.read().select("id", "action", "comments"), expected_changes
    )

    for _ in range(2):
        replica.apply_changes()
        assert_rows_equal(replica.report(), [(1, "keep", "same"), *expected_changes])
    replica.sync(primary_df)
    assert replica.changes.read().isEmpty()
    assert_rows_equal(replica.table.read(), primary_rows)
