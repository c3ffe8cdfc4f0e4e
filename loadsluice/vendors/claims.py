"""The claims ledger and the checks that require the full ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import cycle_year
from loadsluice.functions.sql import percent
from loadsluice.operators.spread import salt_by_hash, with_group_aggregates, spread_join
from loadsluice.session import run_concurrently, materialize, new_scratch_path
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import FIRST_YEAR_END, filter_opened_before
from loadsluice.store import Table
from loadsluice.vendors.directory import VENDOR_MASTER, vendor_versions
from loadsluice.vendors.drops import CLAIMS, RANK, RANK_TYPE, MergedFeed

CLAIM_KEY = ("division_id", "claim_ref")
CLAIM_STATE_COLUMNS = ("vendor_code", "plant", "amount_cents", "status_code")
IS_PAID = "status_code = 'PD'"
IS_APPROVED_OR_PAID = "status_code IN ('AP', 'PD')"

CLAIMS_LEDGER = MergedFeed(
    CLAIMS,
    Table(
        "claims_ledger",
        f"""division_id bigint, claim_ref string, vendor_code string, plant string,
        amount_cents bigint, status_code string, first_cycle int, rank {RANK_TYPE}""",
        key=CLAIM_KEY,
    ),
    entry=(
        *CLAIM_KEY,
        "vendor_code",
        "plant",
        "bigint(amount_cents) AS amount_cents",
        "status_code",
        "cycle_no AS first_cycle",
        f"{RANK} AS rank",
    ),
    combined=(
        *(f"max_by({column}, rank) AS {column}" for column in CLAIM_STATE_COLUMNS),
        "min(first_cycle) AS first_cycle",
        "max(rank) AS rank",
    ),
)


def claims_ledger_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_YEAR_END,
) -> DataFrame:
    """Upsert the claim drops from before `cutoff`, then the rest, and return the ledger.

    The ledger has one row per claim, with its state from the latest cycle that lists it.
    """
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "ledger")
    CLAIMS_LEDGER.upsert(filter_opened_before(inputs, cutoff), output)
    return _with_last_drop(
        CLAIMS_LEDGER.upsert(inputs, output).read(CLAIMS_LEDGER.table)
    )


def claims_vendor_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find approved or paid claims whose vendor was unknown or inactive as of the claim's last cycle."""
    inputs = read_inputs(spark, folder)
    vendor_key = ["division_id", "vendor_code"]
    claims, versions = run_concurrently(
        spark,
        [
            lambda: materialize(_build_ledger(inputs).where(IS_APPROVED_OR_PAID)),
            lambda: vendor_versions(inputs).withColumnRenamed(
                "vendor_id", "vendor_code"
            ),
        ],
    )
    # A vendor has at most one version per cycle, so its history fits into one row.
    histories = versions.groupBy(*vendor_key).agg(
        expr("collect_list(struct(from_cycle, to_cycle, status)) AS history")
    )
    is_effective = (
        "v.from_cycle <= last_cycle AND (v.to_cycle IS NULL OR v.to_cycle > last_cycle)"
    )
    return (
        spread_join(
            claims, histories, vendor_key, salt_by_hash("claim_ref"), how="left"
        )
        .selectExpr("*", f"get(filter(history, v -> {is_effective}), 0) AS version")
        .where("version.status IS DISTINCT FROM 'ACTIVE'")
        .selectExpr(
            *CLAIM_KEY,
            "vendor_code",
            "amount_cents",
            "status_code",
            "last_cycle",
            "if(version IS NULL, 'unknown_vendor', 'inactive_vendor') AS problem",
            "version.status AS vendor_status",
        )
    )


def double_billed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims that duplicate another claim's vendor, plant, amount and month under a different ref."""
    claims = materialize(
        _build_ledger(read_inputs(spark, folder)).where(IS_APPROVED_OR_PAID)
    )
    billing_key = ["vendor_code", "plant", "amount_cents", "first_cycle"]
    return (
        with_group_aggregates(
            claims,
            ["division_id", *billing_key],
            salt_by_hash("claim_ref"),
            original_ref=("min", "claim_ref"),
            n_claims=("sum", "1"),
        )
        .where("claim_ref != original_ref")
        .select(*CLAIM_KEY, "original_ref", *billing_key, "n_claims")
    )


def top_vendors_by_spend(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Rank the top vendors by paid amount per division and year, with current names and spend shares."""
    inputs = read_inputs(spark, folder)
    group_keys = ["division_id", "report_year"]

    def compute_vendor_spend() -> DataFrame:
        return materialize(
            _build_ledger(inputs)
            .where(IS_PAID)
            .selectExpr("*", f"{cycle_year('last_cycle')} AS report_year")
            .groupBy(*group_keys, "vendor_code")
            .agg(expr("count(*) AS n_claims"), expr("sum(amount_cents) AS paid_cents"))
        )

    spend, vendors = run_concurrently(
        spark, [compute_vendor_spend, lambda: VENDOR_MASTER.compute(inputs)]
    )
    vendor_names = vendors.selectExpr(
        "division_id", "vendor_id AS vendor_code", "vendor_name"
    )
    rank_window = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY paid_cents DESC, vendor_code"
    )
    return (
        spend.selectExpr("*", f"row_number() OVER ({rank_window}) AS vendor_rank")
        .where(f"vendor_rank <= {top_n}")
        .join(
            spend.groupBy(*group_keys).agg(expr("sum(paid_cents) AS all_cents")),
            group_keys,
        )
        .join(vendor_names, ["division_id", "vendor_code"], "left")
        .selectExpr(
            *group_keys,
            "vendor_rank",
            "vendor_code",
            "vendor_name",
            "n_claims",
            "paid_cents",
            f"{percent('paid_cents', 'all_cents')} AS share_pct",
        )
    )


def _build_ledger(inputs: Inputs) -> DataFrame:
    return _with_last_drop(CLAIMS_LEDGER.compute(inputs))


def _with_last_drop(ledger: DataFrame) -> DataFrame:
    return ledger.selectExpr(
        "* EXCEPT (rank)", "rank.cycle_no AS last_cycle", "rank.load_id AS last_load_id"
    )
