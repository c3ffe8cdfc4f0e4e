"""Validate edited spec files and test new sources before deployment."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from loadsluice.functions.cycles import cycle_end, add_hours
from loadsluice.functions.sql import literal, quoted
from loadsluice.plans.gate import run_gate
from loadsluice.quality.timeliness import monthly_arrivals
from loadsluice.sources import Inputs
from loadsluice.sources.spec_files import parse_spec_file
from loadsluice.sources.tables import read_spec_files
from loadsluice.specs import SourceSpec, SpecError, Specs

_REVIEW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "source_name": pa.string(),
        "problems": pa.list_(pa.string()),
        "window_hours": pa.float64(),
    }
)


def review_spec_files(inputs: Inputs, folder: str) -> DataFrame:
    """Validate each `.yaml` file in `folder` independently, using the gate's spec parser.

    An invalid file has `problems`. A valid one has its late-arrival `window_hours` and `n_late`,
    the number of its source's past monthly payloads that would have been late under that window.
    """
    # Spec files are configuration and few in number, so read them on the driver and broadcast.
    reviews = [
        _review_spec_file(*file)
        for file in read_spec_files(inputs.spark, folder).items()
    ]
    reviews_df = inputs.spark.createDataFrame(
        pa.Table.from_pylist(reviews, _REVIEW_SCHEMA)
    )
    late_counts = (
        monthly_arrivals(inputs)
        .join(broadcast(reviews_df), "source_name")
        .where(f"first_landed_at > {add_hours(cycle_end('cycle_no'), 'window_hours')}")
        .groupBy("file_name")
        .count()
    )
    return reviews_df.join(late_counts, "file_name", "left").selectExpr(
        "file_name",
        "problems",
        "window_hours",
        "nvl2(window_hours, nvl(count, 0), NULL) AS n_late",
    )


def run_gate_with_extract(
    inputs: Inputs,
    output: str,
    extract_spec: SourceSpec,
    workbook_name: str,
    total_column: str,
) -> DataFrame:
    """Run the gate with a new system of record for `workbook_name`, and report the impact per load.

    `inputs["csv_files"]` must contain the extract's files. `stored_total` sums `total_column` over
    the load's live rows in the extract's table, and is null if there are none.
    """
    extract_name = extract_spec.source_name
    specs = Specs([*inputs.specs, extract_spec])
    specs = specs.with_source(
        workbook_name, sor_source=extract_name, sor_column=total_column
    )
    lakehouse = run_gate(inputs.with_specs(specs), output).as_of()
    is_mismatch = f"source_name = {literal(workbook_name)} AND check_name = 'reconciliation_mismatch'"
    finding_counts = (
        lakehouse.quarantine()
        .groupBy("load_id")
        .agg(
            expr(
                f"count_if(source_name = {literal(extract_name)}) AS n_extract_findings"
            ),
            expr(f"count_if({is_mismatch}) AS n_mismatches"),
        )
    )
    stored_total = F.sum(quoted(total_column)).alias("stored_total")
    return (
        lakehouse.verdicts()
        .select("load_id", "published", "n_failing")
        .join(finding_counts, "load_id", "left")
        .fillna(0)
        .join(
            lakehouse.read(extract_name).groupBy("load_id").agg(stored_total),
            "load_id",
            "left",
        )
    )


def _review_spec_file(file_name: str, text: str) -> dict:
    try:
        spec = parse_spec_file(file_name, text)
    except SpecError as error:
        return {"file_name": file_name, "problems": error.problems}
    return {
        "file_name": file_name,
        "source_name": spec.source_name,
        "problems": [],
        "window_hours": spec.late_arrival_window_hours,
    }
