"""Jobs that read delivered files directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.text import finite_or_null
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.session import materialize, materialize_and_count, own_scratch
from loadsluice.sources import PART, PAYLOAD, readers_for
from loadsluice.sources.landing import MANIFEST, LandingFolder
from loadsluice.sources.loads import DIVISION_CYCLE_KEY
from loadsluice.specs import SourceSpec, Specs
from loadsluice.store import Store, Table
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.tally import count_findings, tally_checked, tally_parts
from loadsluice.validation.verdicts import compute_checked_verdicts

_FILE_SCHEMA = "load_id bigint, source_name string, n_bytes bigint"
GATED_FILES = Table("gated_files", f"{_FILE_SCHEMA}, path string")
SCANNED_FILES = Table(
    "scanned_files", f"{_FILE_SCHEMA}, n_records bigint, n_failing bigint"
)


def gate_landing_folder(
    spark: SparkSession, landing: str, output: str, specs: Specs
) -> DataFrame:
    """Run the gate on landed loads without a verdict, and return all verdicts with file counts.

    Any unparseable file, including a manifest, quarantines its load with `unreadable_file`.
    """
    landing_folder = LandingFolder(spark, landing, specs)
    lakehouse = Lakehouse(spark, output, specs)
    with own_scratch(spark):
        new_files, n_files = materialize_and_count(
            landing_folder.files().join(lakehouse.verdicts(), "load_id", "left_anti")
        )
        if n_files:
            parsed = landing_folder.read(new_files)
            checked = check_payloads(parsed.inputs, unreadable=parsed.unreadable)
            verdicts = compute_checked_verdicts(checked)
            run = lakehouse.stage(checked, verdicts)
            run.write(GATED_FILES, new_files)
            lakehouse.commit(run, verdicts)
    file_count_agg = expr(f"int(count_if(source_name != '{MANIFEST}')) AS n_files")
    return (
        lakehouse.verdicts()
        .join(
            lakehouse.store.read(GATED_FILES).groupBy("load_id").agg(file_count_agg),
            "load_id",
        )
        .select(
            "load_id",
            *DIVISION_CYCLE_KEY,
            "n_files",
            "published",
            "n_failing",
            "failed",
        )
    )


def scan_landing_folder(
    spark: SparkSession, landing: str, output: str, specs: Specs
) -> DataFrame:
    """Validate each file that is new since the last scan, without waiting for the rest of its load.

    Returns the size, record count and finding count of every file scanned so far.
    """
    landing_folder = LandingFolder(spark, landing, specs)
    store = Store(spark, output)
    new_files, n_files = materialize_and_count(
        landing_folder.files()
        .where(f"source_name != '{MANIFEST}'")
        .join(store.read(SCANNED_FILES), PAYLOAD, "left_anti")
    )
    if not n_files:
        return store.read(SCANNED_FILES)
    parsed = landing_folder.read(new_files)
    part_summaries = tally_parts(readers_for(parsed.inputs), lambda: parsed.unreadable)
    counts = part_summaries.groupBy(*PAYLOAD).agg(
        expr("sum(n_records) AS n_records"),
        expr(f"sum({count_findings('causes')}) n_failing"),
    )
    return store.save(SCANNED_FILES, new_files.join(counts, PAYLOAD, "left").fillna(0))


def check_landed_source(
    spark: SparkSession, landing: str, source: SourceSpec, total_field: str
) -> DataFrame:
    """Accept or reject each landed file of one source independently, without storing results.

    `total` is the sum of `total_field`. An unreadable file has one finding and no records.
    """
    landing_folder = LandingFolder(spark, landing, Specs([source]))
    parsed = landing_folder.read(materialize(landing_folder.files()))
    checked = check_payloads(parsed.inputs, unreadable=parsed.unreadable)
    amount_expr = finite_or_null(f"number_{source.position(total_field)}")
    totals = checked.rows.groupBy(*PART).agg(expr(f"sum({amount_expr}) AS amount"))
    return (
        tally_checked(checked)
        .where(f"source_name != '{MANIFEST}'")
        .join(totals, PART, "left")
        .groupBy("load_id")
        .agg(
            expr("flatten(collect_list(causes)) AS causes"),
            expr("sum(n_records) AS n_records"),
            expr("coalesce(sum(if(is_readable, amount, NULL)), 0D) AS total"),
        )
        .selectExpr(
            "load_id",
            "size(causes) = 0 AS accepted",
            "n_records",
            f"{count_findings('causes')} AS n_failing",
            "sort_array(array_distinct(causes.check_name)) AS failed",
            "total",
        )
    )
