"""Large partitioned tables that support overwriting partitions without writing the data twice.

A change writes its partitions to a new directory under ``_versions``, then points the catalog partitions at them
with ``ALTER TABLE ... SET LOCATION``. The swap is atomic per partition: a reader sees either the old files or the
new ones, and a running query keeps the files it started with.

Spark's in-memory catalog is lost when the application ends. A change is therefore committed by writing a small version
file with the locations of all relocated partitions, and the catalog is synced to that file whenever the lake is used.
A change interrupted before the commit leaves the lake unchanged. Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import re
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platterlake.errors import InputError, MissingInputError
from platterlake.functions.columns import named, quote_identifier, quote_literal
from platterlake.functions.text import parse_date
from platterlake.sources import storage
from platterlake.sources.files import NULL_PARTITION_VALUE, extract_partition_value
from platterlake.sources.tables import to_struct_type, create_empty_df

log = logging.getLogger(__name__)

# The partition count is capped because the catalog and every job hold an entry for each partition.
MAX_PARTITIONS = 100_000

# Parquet stores min/max statistics per page. Small pages let a date filter skip all but a few rows of a file.
_PAGE_OPTION = "parquet.page.row.count.limit"
_PAGE_ROWS = 4096
_VERSION_PROPERTY = "platterlake.version"


@dataclass(frozen=True)
class _LakeVersion:
    """Snapshot of the lake after the change that wrote ``folder``. ``changes`` lists all change IDs applied so far.

    ``moved`` maps each changed partition to its current location, and ``left_behind`` to the file count and size of
    its original directory at the time it was relocated.
    """

    number: int = 0
    folder: str = ""
    previous: str = ""
    moved: dict[str, str] = field(default_factory=dict)
    left_behind: dict[str, list[int]] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    columns: dict | None = None


@dataclass(frozen=True)
class Lake:
    """A Parquet table partitioned by ``partition_by`` and registered in the catalog as ``name``.

    Any directory that Spark has written with that single partition column is a valid lake. Once it has been changed,
    read and append through this class or the catalog table, not by path. Without a ``schema``, the schemas of all its
    files are merged and partition values are strings. The default name is derived from the path.
    """

    spark: SparkSession
    path: str
    partition_by: str = "source_archive"
    schema: StructType | str | None = None
    name: str | None = None

    @property
    def table_name(self) -> str:
        slug = re.sub("[^a-z0-9]+", "_", self._root.rpartition("/")[2].lower())
        return (
            self.name
            or f"default.lake_{slug}_{hashlib.sha256(self._root.encode()).hexdigest()[:12]}"
        )

    def require(self) -> None:
        """Validate that the path exists and is partitioned only by ``partition_by``."""
        if not storage.exists(self.spark, self.path):
            raise MissingInputError(f"There is no lake at {self.path}")
        has_other_keys = any(
            not name.startswith(f"{self.partition_by}=") for name in self._names("*=*")
        )
        if has_other_keys or self._names("*=*/*=*"):
            raise InputError(
                f"{self.path} has folders by more columns than {self.partition_by}"
            )
        if message := self._stray_files():
            log.warning(message)

    def read(self) -> DataFrame:
        """Read the current version through the catalog table. Partition pruning avoids listing other directories."""
        self.require()
        self._register(self._columns())
        return self.spark.table(self.table_name)

    def files(self) -> DataFrame:
        """Return the string partition value, ``path`` and ``bytes`` of each current file, without opening any."""
        self.require()
        if not (folders := self._locations(self._version()).values()):
            return create_empty_df(
                self.spark,
                f"{quote_identifier(self.partition_by)} string, path string, bytes bigint",
            )
        partition_value = extract_partition_value(
            F.substring_index("path", "/", -2), self.partition_by
        ).alias(self.partition_by)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_df = reader.load(
            [storage.without_patterns(folder) for folder in folders]
        )
        return listing_df.select(
            partition_value, "path", F.col("length").alias("bytes")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, each covering a date range. A lake without a ``schema`` gains any new columns."""
        storage.make_folder(self.spark, self.path)
        self.require()
        self._register(table_schema := self._columns(df.schema))
        null_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in _find_missing_fields(table_schema, df.schema)
        }
        df = repartition_by_date_range(df, self.partition_by).withColumns(null_columns)
        df.select(
            *map(named, self.spark.table(self.table_name).columns)
        ).write.insertInto(self.table_name)
        if not self._locations(self._version()):
            # With no data files to infer it from, the schema must be recorded in a version for later readers.
            self.replace(df.limit(0))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable,
        change_ids: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``, which may also add new partitions.

        ``df`` may be read from this lake. It is written once, without repartitioning. Nothing is committed if the write
        fails or files were added to those partitions concurrently. On success, ``has_applied`` is true for ``change_ids``.
        """
        base_version = self._version()
        target_values = {
            NULL_PARTITION_VALUE if value is None else str(value)
            for value in partition_values
        }
        locations = self._locations(base_version)
        initial_stats = {
            value: storage.get_file_count_and_size(self.spark, locations[value])
            for value in target_values & locations.keys()
        }
        folder = storage.ManagedFolder(self.spark, f"{self.path}/_versions", "rows")
        try:
            df.write.option(_PAGE_OPTION, _PAGE_ROWS).parquet(
                folder.path, "append", self.partition_by
            )
            partition_dirs = self._folders(f"_versions/{folder.name}")
            if (
                unexpected_values := partition_dirs.keys()
                & locations.keys() - target_values
            ):
                raise ValueError(
                    f"The rows would also replace the partitions {sorted(unexpected_values)}"
                )
            if any(
                storage.get_file_count_and_size(self.spark, locations[value]) != stats
                for value, stats in initial_stats.items()
            ):
                raise RuntimeError(
                    f"Another job has written to {self.path} meanwhile, so nothing was changed"
                )
        except Exception:
            folder.remove()
            raise
        for value in initial_stats.keys() - partition_dirs.keys():
            partition_dirs[value] = locations[value].rpartition("/")[2]
            storage.write_marker(
                self.spark, f"{folder.path}/{partition_dirs[value]}/_EMPTIED"
            )

        table_schema = self._in_table_order(self.schema or df.schema)
        version = _LakeVersion(
            number=base_version.number + 1,
            folder=folder.name,
            previous=base_version.folder,
            moved=base_version.moved
            | {
                value: f"{folder.name}/{name}" for value, name in partition_dirs.items()
            },
            left_behind=base_version.left_behind
            | {
                value: initial_stats[value]
                for value in initial_stats.keys() - base_version.moved.keys()
            },
            changes=[*base_version.changes, *change_ids],
            columns=table_schema.jsonValue(),
        )
        storage.commit_text(
            self.spark,
            f"{self.path}/_versions/version-{version.number}",
            json.dumps(asdict(version)),
        )
        self._register(table_schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self._locations(self._version()))

    def has_applied(self, change_id: str) -> bool:
        return change_id in self._version().changes

    def superseded(self) -> list[str]:
        """Return the directories superseded by later changes or orphaned by interrupted ones.

        The library never deletes them, since it cannot know when their last reader has finished. Call this only while no
        change is in progress. Raises ``InputError`` if a superseded directory has gained files that are not in the lake.
        """
        if message := self._stray_files():
            raise InputError(message)
        root, moved = self._root, self._version().moved
        superseded_dirs = [
            f"{root}/{name}"
            for value, name in self._folders().items()
            if value in moved
        ]
        active_folders = {location.partition("/")[0] for location in moved.values()}
        for folder in self._names("_versions/rows-*"):
            locations = {
                value: f"{folder}/{name}"
                for value, name in self._folders(f"_versions/{folder}").items()
            }
            stale = [
                location
                for value, location in locations.items()
                if moved.get(value) != location
            ]
            superseded_dirs += [
                f"{root}/_versions/{location}"
                for location in (stale if folder in active_folders else [folder])
            ]
        return superseded_dirs

    @property
    def _root(self) -> str:
        return storage.qualify_path(self.spark, self.path).rstrip("/")

    def _names(self, pattern: str) -> list[str]:
        return storage.list_matching_names(
            self.spark, f"{storage.without_patterns(self.path)}/{pattern}"
        )

    def _folders(self, subdir: str = ".") -> dict[str, str]:
        """Map each partition value to its directory name. Writers differ in which characters they escape."""
        names = self._names(f"{subdir}/*=*")
        if len(folders := {_parse_partition_value(name): name for name in names}) < len(
            names
        ):
            raise InputError(
                f"{self.path} has two folders for one value of {self.partition_by}"
            )
        return folders

    def _version(self) -> _LakeVersion:
        if not (
            numbers := storage.list_numeric_suffixes(
                self.spark, f"{storage.without_patterns(self.path)}/_versions/version-*"
            )
        ):
            return _LakeVersion()
        return _LakeVersion(
            **json.loads(
                storage.read_text(
                    self.spark, f"{self.path}/_versions/version-{max(numbers)}"
                )
            )
        )

    def _locations(self, version: _LakeVersion) -> dict[str, str]:
        """Map each partition value to its location in the given version."""
        root = self._root
        locations = {value: f"{root}/{name}" for value, name in self._folders().items()}
        locations |= {
            value: f"{root}/_versions/{location}"
            for value, location in version.moved.items()
        }
        if len(locations) > MAX_PARTITIONS:
            raise InputError(
                f"{self.path} has over {MAX_PARTITIONS} partitions; {self.partition_by} is too fine a key"
            )
        return locations

    def _columns(self, incoming_schema: StructType | None = None) -> StructType:
        if self.schema:
            return self._in_table_order(self.schema)
        version = self._version()
        fields = list(StructType.fromJson(version.columns)) if version.columns else []
        folders = self._locations(version).values()
        inferred_schema = []
        if any(
            storage.get_file_count_and_size(self.spark, folder)[1] for folder in folders
        ):
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            inferred_schema = reader.parquet(
                *map(storage.without_patterns, folders)
            ).schema
        for candidate_fields in (inferred_schema, incoming_schema or []):
            fields += _find_missing_fields(candidate_fields, fields)
        data_fields = [f for f in fields if f.name != self.partition_by]
        return StructType(
            [*data_fields, StructField(self.partition_by, StringType())]
        ).toNullable()

    def _in_table_order(self, schema: StructType | str) -> StructType:
        return StructType(
            sorted(to_struct_type(schema), key=lambda f: f.name == self.partition_by)
        ).toNullable()

    def _register(self, table_schema: StructType) -> None:
        """Create the catalog table if needed and sync it to the current version, regardless of its previous one."""
        sql, table = self.spark.sql, self.table_name
        if len(table_schema) == 1:
            raise MissingInputError(f"There are no files in the lake at {self.path}")
        if not self.spark.catalog.tableExists(table):
            sql(
                f"CREATE TABLE {table} ({_format_columns_ddl(table_schema)}) USING parquet OPTIONS ('{_PAGE_OPTION}' {_PAGE_ROWS})"
                f" PARTITIONED BY ({quote_identifier(self.partition_by)}) LOCATION {quote_literal(self._root)}"
            )
        details = json.loads(sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
        if (
            storage.qualify_path(self.spark, details.get("location") or "/").rstrip("/")
            != self._root
        ):
            raise InputError(f"{table} does not stand for {self.path}")
        if new_columns := _find_missing_fields(
            table_schema, self.spark.table(table).schema
        ):
            sql(f"ALTER TABLE {table} ADD COLUMNS ({_format_columns_ddl(new_columns)})")
        self._point_partitions(
            details.get("table_properties", {}).get(_VERSION_PROPERTY, "")
        )
        self.spark.catalog.refreshTable(table)

    def _point_partitions(self, registered_folder: str) -> None:
        """Sync the catalog's partition locations from the version that wrote ``registered_folder`` to the current one.

        The version property is updated last, so an interrupted sync is safe to retry.
        """

        def format_partition_spec(value: str) -> str:
            literal = "null" if value == NULL_PARTITION_VALUE else quote_literal(value)
            return f"PARTITION ({quote_identifier(self.partition_by)} = {literal})"

        sql = self.spark.sql
        table = self.table_name
        version = self._version()
        locations = self._locations(version)
        catalog_values = {
            _parse_partition_value(name)
            for (name,) in sql(f"SHOW PARTITIONS {table}").collect()
        }
        if new_values := sorted(locations.keys() - catalog_values):
            clauses = (
                f"{format_partition_spec(value)} LOCATION {quote_literal(locations[value])}"
                for value in new_values
            )
            sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
        if registered_folder != version.folder:
            for value in sorted(catalog_values & locations.keys()):
                if registered_folder != version.previous or version.moved.get(
                    value, ""
                ).startswith(version.folder):
                    sql(
                        f"ALTER TABLE {table} {format_partition_spec(value)} SET LOCATION {quote_literal(locations[value])}"
                    )
            sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version.folder}')"
            )

    def _stray_files(self) -> str | None:
        """Return an error message if a path-based writer has modified a relocated partition's original directory."""
        version = self._version()
        for value, name in self._folders().items():
            folder = f"{self.path}/{name}"
            expected_stats = (version.left_behind.get(value), [0, 0])
            if (
                value in version.moved
                and storage.get_file_count_and_size(self.spark, folder)
                not in expected_stats
            ):
                return f"{folder} has changed after its partition was moved; add rows through {self.table_name} instead"
        return None


def repartition_by_date_range(df: DataFrame, partition_by: str) -> DataFrame:
    """Range-partition and sort by partition column and date. A row hash splits skewed dates across tasks."""
    salted_df = with_sort_date(df).withColumn(
        "_share", F.xxhash64(*map(named, df.columns))
    )
    repartitioned_df = salted_df.repartitionByRange(
        named(partition_by), F.asc_nulls_last("_day"), "_share"
    ).drop("_share")
    return sort_partitions_by_date(repartitioned_df, partition_by)


def with_sort_date(df: DataFrame) -> DataFrame:
    """Add the sort column ``_day``, which is null when ``date`` is missing or invalid."""
    return df.withColumn(
        "_day", parse_date("date") if "date" in df.columns else F.lit(None).cast("date")
    )


def sort_partitions_by_date(df: DataFrame, partition_by: str) -> DataFrame:
    """Sort within each Spark partition by ``partition_by`` and ``_day``, then drop ``_day``.

    Valid dates sort in the same order as their strings, which enables Parquet data skipping for filters on ``date``.
    Invalid values could fall anywhere among them and widen the min/max statistics, so those rows are sorted last.
    """
    return df.sortWithinPartitions(named(partition_by), F.asc_nulls_last("_day")).drop(
        "_day"
    )


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _find_missing_fields(
    expected_fields: Iterable[StructField], existing_fields: Iterable[StructField]
) -> list[StructField]:
    existing_names = {f.name.lower() for f in existing_fields}
    return [f for f in expected_fields if f.name.lower() not in existing_names]


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )
