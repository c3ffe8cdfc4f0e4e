"""Change data capture for the rate catalog, which the vendor only provides as full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.sources import read_inputs
from loadsluice.sources.loads import DIVISION_CYCLE_KEY, unpivot_load_pairs
from loadsluice.vendors.drops import RATES, get_reader, get_snapshots


def rate_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rates added, removed or repriced between consecutive valid snapshots."""
    reader = get_reader(read_inputs(spark, folder), RATES)
    snapshot_pairs = get_snapshots(reader).where("previous_load_id IS NOT NULL")
    rate_struct = "struct(vendor_code, labor_category, hourly_rate_usd)"
    change_kind = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN old.hourly_rate_usd IS DISTINCT FROM new.hourly_rate_usd THEN 'repriced' END"""
    return (
        reader.records(unpivot_load_pairs(snapshot_pairs), numbered=False)
        .groupBy(*DIVISION_CYCLE_KEY, "rate_id", "previous_cycle")
        .agg(
            expr(f"max(if(is_later, NULL, {rate_struct})) AS old"),
            expr(f"max(if(is_later, {rate_struct}, NULL)) AS new"),
        )
        .selectExpr(
            "* EXCEPT (old, new)",
            f"{change_kind} AS change_kind",
            "coalesce(new, old).vendor_code AS vendor_code",
            "coalesce(new, old).labor_category AS labor_category",
            "old.hourly_rate_usd AS old_rate",
            "new.hourly_rate_usd AS new_rate",
        )
        .where("change_kind IS NOT NULL")
    )
