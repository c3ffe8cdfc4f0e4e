"""Views over the latest load for each division and cycle, whether or not it passed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import is_in, percent
from loadsluice.functions.text import ascii_lower, trim
from loadsluice.operators.spread import salt_by_hash, with_group_aggregates
from loadsluice.reports.measures import COMPLAINTS, MEASURE_KEY, raw_report_values
from loadsluice.session import materialize
from loadsluice.sources import Workbooks, read_inputs
from loadsluice.sources.loads import DIVISION_CYCLE_KEY, get_latest_loads

SEVERITIES = ("low", "medium", "high")


def measure_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each measure with its prior-month value, prior-year value and 3-month moving average.

    The windows use range frames over the cycle number, so a missing month is neither treated as 0
    nor replaced by an earlier month.
    """
    inputs = read_inputs(spark, folder)

    def window_avg_expr(start_offset: int, end_offset: int) -> str:
        return f"""avg(measure_value) OVER (PARTITION BY division_id, {', '.join(MEASURE_KEY)}
            ORDER BY cycle_no RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"""

    return raw_report_values(inputs, get_latest_loads(inputs["loads"])).selectExpr(
        *DIVISION_CYCLE_KEY,
        *MEASURE_KEY,
        "measure_value",
        f"{window_avg_expr(1, 1)} AS previous_value",
        f"{window_avg_expr(12, 12)} AS year_ago_value",
        f"{window_avg_expr(2, 0)} AS mean_3",
    )


def complaint_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each plant's monthly complaints by trimmed, lowercased category and severity."""
    inputs = read_inputs(spark, folder)
    complaints = Workbooks(inputs, [inputs.specs[COMPLAINTS]])
    normalized_labels = (
        f"nullif({ascii_lower(trim(c))}, '') AS {c}" for c in ("category", "severity")
    )
    counts_df = materialize(
        complaints.records(get_latest_loads(inputs["loads"]), numbered=False)
        .selectExpr("cycle_no", "tab_name AS plant", *normalized_labels)
        .groupBy("cycle_no", "plant", "category")
        .agg(
            expr("count(*) AS n_complaints"),
            *(
                expr(f"count_if(severity = '{level}') AS n_{level}")
                for level in SEVERITIES
            ),
            expr(f"count_if({is_in('severity', SEVERITIES)} IS NOT TRUE) AS n_other"),
        )
    )
    return with_group_aggregates(
        counts_df,
        ["cycle_no", "plant"],
        salt_by_hash("category"),
        n_all=("sum", "n_complaints"),
    ).selectExpr(*counts_df.columns, f"{percent('n_complaints', 'n_all')} AS share_pct")
