"""Incrementally sync a stale replica with its primary table by copying only the changed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stayframe.operators.compare import reconcile
from stayframe.operators.joins import broadcast_if_small, join_on
from stayframe.schemas import REVIEW_FIELDS
from stayframe.storage.tables import StoredTable
from stayframe.workspace import materialize_as_table

REVIEW_CONTENT = tuple(name for name in REVIEW_FIELDS if name != "id")


class Replica:
    """A stored replica of a table, with its most recently computed change set in `changes`.

    Tables are compared per `key` on the `content` columns, using null-safe equality (null differs from '').
    Keys may be null or non-unique; all rows that share a key are copied together.
    """

    def __init__(
        self,
        table: StoredTable,
        key: str = "id",
        content: Sequence[str] = REVIEW_CONTENT,
    ):
        self.table = table
        self.key = key
        self.content = content
        self.changes = StoredTable(table.spark, f"{table.folder.root}.changes")

    def sync(self, primary: DataFrame) -> None:
        """Compute and apply the change set. The primary is not modified."""
        self.find_changes(primary)
        self.apply_changes()

    def find_changes(self, primary: DataFrame) -> None:
        """Store the `action` for each changed key: 'insert' or 'update' with the primary's rows, or 'delete'.

        Only hashes are compared, so the content of unchanged rows is never transferred.
        """
        status = col("status")
        action = (
            when(status == "only_a", "insert")
            .when(status == "only_b", "delete")
            .otherwise("update")
        )
        diff = reconcile(primary, self.table.read(), self.key, self.content)
        diff = materialize_as_table(diff.select(self.key, action.alias("action")))
        upserts = join_on(
            primary, broadcast_if_small(diff), [self.key], "inner", match_nulls=True
        )
        self.changes.replace(
            upserts.unionByName(
                diff.where("action = 'delete'"), allowMissingColumns=True
            )
        )

    def apply_changes(self) -> None:
        """Apply the stored changes atomically and idempotently. Readers see the old version until the commit."""
        changes = self.changes.read()
        if not changes.isEmpty():
            changed_keys = broadcast_if_small(changes.select(self.key))
            unchanged = join_on(
                self.table.read(),
                changed_keys,
                [self.key],
                "left_anti",
                match_nulls=True,
            )
            upserts = changes.where("action != 'delete'").drop("action")
            self.table.replace(unchanged.unionByName(upserts, allowMissingColumns=True))

    def report(self) -> DataFrame:
        """Return each key's action in the last sync ('keep' if unchanged), with the replica's current content."""
        actions = self.changes.read().select(self.key, "action").distinct()
        joined = join_on(
            self.table.read(),
            broadcast_if_small(actions),
            [self.key],
            "left",
            match_nulls=True,
        )
        current_rows = joined.fillna({"action": "keep"}).select(
            self.key, "action", *self.content
        )
        return current_rows.unionByName(
            actions.where("action = 'delete'"), allowMissingColumns=True
        )
