"""Published tables, exposed as Spark catalog views over the latest of several sorted Parquet directories.

Each publish overwrites the least recently used directory. It commits by writing a version file there, and the view
is then altered to point at it. Readers therefore always see either the old or the new rows, and a failed or
interrupted publish has no effect. Each table supports a single writer at a time.

Tables that are updated together share a *release*. Their versions are committed only once the release marker exists.
The marker is written last, which makes the multi-table update atomic.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.errors import InputError, MissingInputError
from platterlake.functions.columns import quote_identifier, quote_literal
from platterlake.sources import storage
from platterlake.sources.layouts import TableLayout, conform_to_layout

# The files of a running query survive up to MAX_RETAINED_VERSIONS - 1 subsequent publishes.
MAX_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    ``generation`` counts the full refreshes so far, and ``changes`` lists the IDs of the changes applied since.
    ``is_undo`` is true if this version is a rollback to an earlier one.
    """

    number: int = 0
    generation: int = 0
    changes: Sequence[str] = ()
    release: str | None = None
    is_undo: bool = False


@dataclass(frozen=True)
class Warehouse:
    """A catalog database that stores each table in its own directory under ``location``.

    ``deliveries`` lists the IDs of the deliveries already included in the data passed to ``publish``. After a
    publish, those deliveries are skipped. Any other can be applied, even if the replaced table included it.
    """

    spark: SparkSession
    location: str
    database: str = "default"
    deliveries: Sequence[str] = ()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an isolated warehouse in the shared scratch space that lasts until the application ends."""
        return cls(
            spark,
            storage.create_session_folder(spark, "warehouse"),
            f"platterlake_{uuid.uuid4().hex}",
        )

    def table_name(self, layout: TableLayout) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(layout.name)}"

    def folder(self, layout: TableLayout) -> str:
        """Return the directory that contains all versions of a table."""
        return f"{storage.qualify_path(self.spark, self.location)}/{layout.name}"

    def version(self, layout: TableLayout) -> TableVersion:
        """Return the current version of a table. Its number is 0 if the table has never been published."""
        return next(self._versions(layout), TableVersion())

    def publish(self, layout: TableLayout, df: DataFrame) -> None:
        """Fully refresh a table. The old version stays current until the new rows are validated and written."""
        self.publish_together({layout: df})

    def publish_together(self, tables: Mapping[TableLayout, DataFrame]) -> None:
        """Fully refresh several tables atomically. None changes if the run ends before all are written."""
        current_versions = {layout: self.version(layout) for layout in tables}
        delivery_ids = list(self.deliveries)
        self._switch(
            tables,
            {
                layout: TableVersion(v.number + 1, v.generation + 1, delivery_ids)
                for layout, v in current_versions.items()
            },
        )

    def amend(
        self, layout: TableLayout, df: DataFrame, change_ids: Collection[str] = ()
    ) -> None:
        """Replace a table with an incrementally updated copy and record the IDs of the applied changes."""
        self.amend_together({layout: df}, change_ids)

    def amend_together(
        self, tables: Mapping[TableLayout, DataFrame], change_ids: Collection[str] = ()
    ) -> None:
        """Apply ``amend`` to several tables atomically."""
        new_versions = {}
        for layout in tables:
            current = self.version(layout)
            new_versions[layout] = TableVersion(
                current.number + 1, current.generation, [*current.changes, *change_ids]
            )
        self._switch(tables, new_versions)

    def undo(self, layouts: Sequence[TableLayout]) -> None:
        """Roll back the last publish of these tables, restoring their rows and applied delivery IDs.

        This is idempotent. Raises ``InputError`` unless all the tables were last changed by the same publish,
        and that publish replaced an earlier version.
        """
        current_versions = {layout: self.version(layout) for layout in layouts}
        if all(current.is_undo for current in current_versions.values()):
            for layout, current in current_versions.items():
                self._point(layout, current.number)
            return
        if (
            len(
                {
                    current.release or layout
                    for layout, current in current_versions.items()
                }
            )
            > 1
        ):
            raise InputError(
                "The tables were not last changed by one publication, so there is none to undo"
            )
        new_versions = {}
        for layout, current in current_versions.items():
            previous = self._previous(layout)
            if not previous.number or previous.generation == current.generation:
                raise InputError(
                    f"The last change of {layout.name} was no publication over rows that are still stored"
                )
            new_versions[layout] = TableVersion(
                current.number + 1,
                current.generation + 1,
                previous.changes,
                is_undo=True,
            )
        self._switch(
            {layout: self.read_previous(layout) for layout in layouts}, new_versions
        )

    def upsert(
        self, layout: TableLayout, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Upsert rows by the table's sort keys. Skip the change if ``change_id`` has already been applied."""
        current = self.version(layout)
        df = conform_to_layout(df, layout)
        if change_id in current.changes:
            self._point(layout, current.number)
            return
        if current.number:
            join_condition = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
                for key in layout.sort_by
            ]
            df = (
                self.read(layout)
                .alias("old")
                .join(df.alias("new"), join_condition, "left_anti")
                .unionByName(df)
            )
        self.amend(layout, df, [change_id] if change_id else [])

    def read(self, layout: TableLayout) -> DataFrame:
        """Read the declared columns of a published table, creating or updating its view if it is missing or stale.

        Fails if another warehouse has since published a table with the same name.
        """
        # Read the catalog first, so that a concurrent publish cannot make a newer view look stale.
        metadata = self._details(layout)
        version_number = self.version(layout).number
        if not version_number:
            raise MissingInputError(
                f"{layout.name} has not been published in {self.location}"
            )
        if metadata and metadata.get("view_text") not in {
            self._query(layout, slot) for slot in range(MAX_RETAINED_VERSIONS)
        }:
            name = self.table_name(layout)
            existing_target = metadata.get("view_text") or metadata.get("location")
            raise InputError(
                f"{name} stands for {existing_target}; give {self.location} a database of its own"
            )
        if metadata.get("view_text") != self._query(layout, version_number):
            self._point(layout, version_number)
        return self.spark.table(self.table_name(layout))

    def read_previous(self, layout: TableLayout) -> DataFrame:
        """Read the previous version of a table. The result is empty if the table has only one version."""
        if not (version_number := self._previous(layout).number):
            return self.read(layout).limit(0)
        return self.spark.read.schema(layout.schema).parquet(
            storage.without_patterns(self._rows(layout, version_number))
        )

    def _versions(self, layout: TableLayout) -> Iterator[TableVersion]:
        """Yield the committed versions that are still retained, newest first."""
        version_numbers = storage.list_numeric_suffixes(
            self.spark, f"{storage.without_patterns(self.folder(layout))}/*/_version-*"
        )
        for version_number in reversed(version_numbers):
            version = TableVersion(
                **json.loads(
                    storage.read_text(
                        self.spark, self._version_file(layout, version_number)
                    )
                )
            )
            if not version.release or storage.exists(
                self.spark, self._release_marker(version.release)
            ):
                yield version

    def _previous(self, layout: TableLayout) -> TableVersion:
        return next(islice(self._versions(layout), 1, None), TableVersion())

    def _switch(
        self,
        tables: Mapping[TableLayout, DataFrame],
        new_versions: Mapping[TableLayout, TableVersion],
    ) -> None:
        for layout in tables:
            if self._details(layout).get("type") == "MANAGED":
                raise InputError(
                    f"{self.table_name(layout)} holds data of its own; choose another database"
                )
        validated_tables = {
            layout: conform_to_layout(df, layout) for layout, df in tables.items()
        }
        release_id = uuid.uuid4().hex if len(tables) > 1 else None
        for layout, df in validated_tables.items():
            version = replace(new_versions[layout], release=release_id)
            df.orderBy(*layout.sort_by).write.mode("overwrite").parquet(
                self._rows(layout, version.number)
            )
            storage.commit_text(
                self.spark,
                self._version_file(layout, version.number),
                json.dumps(asdict(version)),
            )
        if release_id:
            storage.write_marker(self.spark, self._release_marker(release_id))
        for layout in tables:
            self._point(layout, new_versions[layout].number)

    def _point(self, layout: TableLayout, version_number: int) -> None:
        name = self.table_name(layout)
        table_type = self._details(layout).get("type")
        if table_type == "EXTERNAL":
            # Dropping an external table frees its name without deleting its files.
            self.spark.sql(f"DROP TABLE {name}")
        elif not table_type and not self.spark.catalog.databaseExists(
            quote_identifier(self.database)
        ):
            location = quote_literal(storage.qualify_path(self.spark, self.location))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {location}"
            )
        # Avoid CREATE OR REPLACE, which drops the view first and leaves it briefly missing.
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS {self._query(layout, version_number)}"
        )

    def _details(self, layout: TableLayout) -> dict:
        name = self.table_name(layout)
        if not self.spark.catalog.tableExists(name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _query(self, layout: TableLayout, version_number: int) -> str:
        return f"SELECT * FROM parquet.{quote_identifier(storage.without_patterns(self._rows(layout, version_number)))}"

    def _rows(self, layout: TableLayout, version_number: int) -> str:
        return f"{self.folder(layout)}/slot-{version_number % MAX_RETAINED_VERSIONS}"

    def _version_file(self, layout: TableLayout, version_number: int) -> str:
        return f"{self._rows(layout, version_number)}/_version-{version_number}"

    def _release_marker(self, release_id: str) -> str:
        return f"{self.location}/_releases/{release_id}"
