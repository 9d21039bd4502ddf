"""Declared schemas of the published tables, and the step that conforms a DataFrame to them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from platterlake.errors import SchemaError
from platterlake.functions.columns import named


@dataclass(frozen=True)
class TableLayout:
    """A table's name, DDL schema and sort key."""

    name: str
    columns: str
    sort_by: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


DAILY_SUMMARY = TableLayout(
    "daily_summary", "date string, drive_count bigint, drive_failures bigint", ("date",)
)
YEARLY_SUMMARY = TableLayout(
    "yearly_summary", "year int, drive_count bigint, drive_failures bigint", ("year",)
)
YEARLY_BRAND_SUMMARY = TableLayout(
    "yearly_brand_summary",
    "year int, brand string, drive_count bigint, drive_failures bigint",
    ("year", "brand"),
)
SUMMARY_LAYOUTS = (DAILY_SUMMARY, YEARLY_SUMMARY, YEARLY_BRAND_SUMMARY)


def conform_to_layout(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Select the declared columns by name and cast them. Null strings become ``''``; other nulls are preserved.

    Raises ``SchemaError`` if a declared column is missing or a cast would lose data.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_schema = layout.schema
    if missing_columns := [
        name for name in target_schema.names if name not in source_types
    ]:
        raise SchemaError(
            f"{layout.name} needs the columns {missing_columns}, but got only {df.columns}"
        )

    fields_to_validate = [
        field
        for field in target_schema
        if field.dataType not in (source_types[field.name], StringType())
    ]
    if fields_to_validate:
        uncastable_values = df.agg(
            *(
                _find_uncastable_value(field, source_types[field.name])
                for field in fields_to_validate
            )
        ).first()
        for field, value in zip(fields_to_validate, uncastable_values):
            if value is not None:
                type_name = field.dataType.simpleString()
                raise SchemaError(
                    f"{layout.name}.{field.name} is declared {type_name}, but holds {value!r}"
                )
    return df.select(
        *(
            named(field.name).cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    ).fillna("")


def _find_uncastable_value(field: StructField, source_type: DataType) -> Column:
    """Build an aggregate that returns one value that cannot be cast losslessly to the field's type, if any."""
    value = named(field.name)
    cast_value = value.try_cast(field.dataType)
    is_lossless = (
        cast_value.isNotNull()
        if source_type == StringType()
        else cast_value.try_cast(source_type).eqNullSafe(value)
    )
    return F.min(F.when(~is_lossless, value.cast("string")))
