"""Vendor directory pipelines: master table, version history and entity resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from loadsluice.functions.text import is_blank
from loadsluice.operators.components import connected_components
from loadsluice.operators.spread import salt_by_hash, salted_join, spread_join
from loadsluice.session import materialize, new_scratch_path, union
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import FIRST_YEAR_END, filter_opened_before
from loadsluice.store import Store, Table
from loadsluice.vendors.drops import (
    DIRECTORY,
    RANK,
    RANK_TYPE,
    MergedFeed,
    get_reader,
    get_snapshots,
)

VENDOR_KEY = ("division_id", "vendor_id")
VENDOR_ATTRIBUTES = ("vendor_name", "tax_id", "status")

# Rank the region separately so that a drop without that column doesn't overwrite it with null.
VENDOR_MASTER = MergedFeed(
    DIRECTORY,
    Table(
        "vendor_master",
        f"""division_id bigint, vendor_id string, vendor_name string, tax_id string, status string,
        region string, rank {RANK_TYPE}, region_rank {RANK_TYPE}""",
        key=VENDOR_KEY,
    ),
    entry=(
        *VENDOR_KEY,
        *VENDOR_ATTRIBUTES,
        "region",
        f"{RANK} rank",
        f"nvl2(region, {RANK}, NULL) region_rank",
    ),
    combined=(
        *(
            f"max_by({attribute}, rank) AS {attribute}"
            for attribute in VENDOR_ATTRIBUTES
        ),
        "max_by(region, region_rank) AS region",
        "max(rank) AS rank",
        "max(region_rank) AS region_rank",
    ),
)
VENDOR_HISTORY = Table(
    "vendor_history",
    """division_id bigint, vendor_id string, from_cycle int, to_cycle int, vendor_name string,
    tax_id string, status string""",
    replaced=True,
)


def read_vendor_master(store: Store) -> DataFrame:
    """Read the vendor master. `is_listed` flags vendors in their division's latest accepted drop."""
    latest_load_id = expr(f"max({RANK}).load_id AS latest_load_id")
    latest_drops = (
        store.read(VENDOR_MASTER.drop_log)
        .where("accepted")
        .groupBy("division_id")
        .agg(latest_load_id)
    )
    vendors = store.read(VENDOR_MASTER.table)
    return spread_join(
        vendors, latest_drops, ["division_id"], salt_by_hash("vendor_id")
    ).selectExpr(
        *VENDOR_KEY,
        *VENDOR_ATTRIBUTES,
        "region",
        "rank.cycle_no AS last_cycle",
        "rank.load_id AS last_load_id",
        "rank.load_id = latest_load_id AS is_listed",
    )


def vendor_versions(inputs: Inputs) -> DataFrame:
    """Return one SCD Type 2 row per vendor and run of consecutive snapshots with equal attributes.

    `to_cycle` is exclusive: the cycle of the first snapshot in which the vendor changed or is
    missing, or null for the current version.
    """
    reader = get_reader(inputs, DIRECTORY)
    window = f"OVER (PARTITION BY {', '.join(VENDOR_KEY)} ORDER BY cycle_no)"
    attributes = f"struct({', '.join(VENDOR_ATTRIBUTES)})"
    is_unchanged = f"lag(cycle_no) {window} = previous_cycle AND lag({attributes}) {window} = {attributes}"
    return (
        reader.records(get_snapshots(reader), numbered=False)
        .selectExpr("*", f"if({is_unchanged}, NULL, cycle_no) AS starts")
        .selectExpr("*", f"max(starts) {window} AS from_cycle")
        .groupBy(*VENDOR_KEY, "from_cycle", *VENDOR_ATTRIBUTES)
        .agg(expr("max_by(next_cycle, cycle_no) AS to_cycle"))
    )


def vendor_master_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_YEAR_END,
) -> DataFrame:
    """Upsert directory drops into the vendor master in two batches: before `cutoff`, then the rest."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "vendors")
    VENDOR_MASTER.upsert(filter_opened_before(inputs, cutoff), output)
    return read_vendor_master(VENDOR_MASTER.upsert(inputs, output))


def vendor_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each vendor's name, tax id and status, versioned by cycle."""
    store = Store(spark, output or new_scratch_path(spark, "history"))
    return store.save(VENDOR_HISTORY, vendor_versions(read_inputs(spark, folder)))


def vendor_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group directory entries into companies by transitive matching on shared tax ids."""
    inputs = read_inputs(spark, folder)
    vendor_tax_ids = materialize(
        get_reader(inputs, DIRECTORY)
        .records(inputs["loads"].select("load_id", "division_id"), numbered=False)
        .where(f"NOT {is_blank('vendor_id')}")
        .selectExpr(*VENDOR_KEY, f"if({is_blank('tax_id')}, NULL, tax_id) AS tax_id")
        .distinct()
    )
    vendors = materialize(
        vendor_tax_ids.groupBy(*VENDOR_KEY).agg(expr("min(tax_id) AS tax_id"))
    )
    # Link each of a vendor's tax ids to its smallest one to connect them without generating all pairs.
    edges = vendor_tax_ids.join(
        vendors.withColumnRenamed("tax_id", "smallest"), list(VENDOR_KEY)
    )
    components = connected_components(edges.select("tax_id", "smallest")).toDF(
        "tax_id", "component"
    )

    def add_group_tax_id(df: DataFrame) -> DataFrame:
        joined = salted_join(
            df.where("tax_id IS NOT NULL"), components, ["tax_id"], "left"
        )
        return joined.selectExpr("*", "coalesce(component, tax_id) AS group_tax_id")

    group_sizes = (
        add_group_tax_id(vendor_tax_ids)
        .groupBy("group_tax_id")
        .agg(
            count_distinct(*VENDOR_KEY).alias("n_entries"),
            count_distinct("division_id").alias("n_divisions"),
            count_distinct("tax_id").alias("n_tax_ids"),
        )
    )
    grouped = spread_join(
        add_group_tax_id(vendors),
        group_sizes,
        ["group_tax_id"],
        salt_by_hash(*VENDOR_KEY),
    )
    singletons = vendors.where("tax_id IS NULL").selectExpr(
        *VENDOR_KEY, "1L AS n_entries", "1L AS n_divisions", "0L AS n_tax_ids"
    )
    return union([grouped, singletons]).select(*VENDOR_KEY, *group_sizes.columns)
