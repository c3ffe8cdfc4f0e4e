"""The source register: a data dictionary built from the specs, with a data profile per field."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array, literal, struct
from loadsluice.functions.text import finite_or_null, is_blank
from loadsluice.session import materialize_each, new_scratch_path
from loadsluice.sources import Inputs, Reader, read_inputs, readers_for
from loadsluice.store import Store, Table

REGISTER = Table(
    "source_register",
    """source_name string, field_name string, source_kind string, owner_team string,
    natural_key array<string>, watermark_column string, refresh_window_hours int,
    late_arrival_window_hours int, dtype string, is_nullable boolean, min_value double,
    max_value double, n_records bigint, n_blank bigint, n_not_number bigint, min_seen double,
    max_seen double""",
    replaced=True,
)
_SOURCE_COLUMNS = (
    "source_name",
    "source_kind",
    "owner_team",
    "natural_key",
    "watermark_column",
    "refresh_window_hours",
    "late_arrival_window_hours",
)
_FIELD_COLUMNS = ("field_name", "dtype", "is_nullable", "min_value", "max_value")


def build_register(inputs: Inputs) -> DataFrame:
    """Return one row per declared field, profiling all readable records, including held loads."""
    profile_df = materialize_each(
        inputs.spark, [partial(_profile_fields, r) for r in readers_for(inputs)]
    )
    return (
        _declared_fields(inputs)
        .join(profile_df, ["source_name", "field_name"], "left")
        .fillna(0, ["n_records", "n_blank", "n_numbers"])
        .selectExpr(
            "*",
            "if(dtype = 'str', NULL, n_records - n_blank - n_numbers) AS n_not_number",
        )
    )


def source_register(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the register for all sources and overwrite the stored table."""
    store = Store(spark, output or new_scratch_path(spark, "register"))
    register_df = build_register(read_inputs(spark, folder))
    table = REGISTER
    if any(
        name.endswith("_hours") and dtype == "double"
        for name, dtype in register_df.dtypes
    ):
        table = replace(
            table, schema=table.schema.replace("_hours int", "_hours double")
        )
    return store.save(table, register_df)


def _declared_fields(inputs: Inputs) -> DataFrame:
    field_structs = (
        struct(
            **{name: literal(getattr(source, name)) for name in _SOURCE_COLUMNS},
            **{name: literal(getattr(spec, name)) for name in _FIELD_COLUMNS},
        )
        for source in inputs.specs
        for spec in source.fields
    )
    return inputs.spark.range(1, numPartitions=1).selectExpr(
        f"inline({array(field_structs)})"
    )


def _profile_fields(reader: Reader) -> DataFrame:
    """Profile all fields in a single aggregation, returning one row per source and field."""
    field_stats = (
        struct(
            field_name=reader.per_field(pos, lambda spec, _: literal(spec.field_name)),
            n_records="count(*)",
            n_blank=f"count_if({is_blank(f'text_{pos}')})",
            n_numbers=f"count(number_{pos})",
            min_seen=f"min({finite_or_null(f'number_{pos}')})",
            max_seen=f"max({finite_or_null(f'number_{pos}')})",
        )
        for pos in reader.positions
    )
    records_df = reader.with_numbers(
        reader.place(reader.texts(), reader.readable(), numbered=False)
    )
    stats_df = records_df.groupBy("source_name").agg(
        expr(f"{array(field_stats)} AS fields")
    )
    return stats_df.selectExpr("source_name", "inline(fields)")
