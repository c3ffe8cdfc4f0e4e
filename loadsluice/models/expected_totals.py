"""Forecast each plant's monthly totals, for sources with and without a system of record.

Log totals are modelled as a per-series level plus a trend and yearly seasonality shared by all
series. The level is an exponentially weighted mean, computed after clipping outliers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal
from loadsluice.reports.measures import tab_totals
from loadsluice.session import materialize
from loadsluice.sources import Workbooks, read_inputs
from loadsluice.sources.loads import get_latest_loads

SERIES_KEYS = ["division_id", "source_name", "plant"]
MIN_TRAINING_TOTALS = 6
# Weight of each month relative to the following month.
DECAY = 0.8
# Log totals are clipped to within this distance of their series' median.
MAX_DEVIATION = 0.8
# L2 penalty that shrinks the trend and seasonality toward zero when training data is scarce.
RIDGE = 20.0

_TREND_SEASONALITY_TERMS = (
    "cycle_no / 12",
    "sin(cycle_no * pi() / 6)",
    "cos(cycle_no * pi() / 6)",
)
_SERIES_WINDOW = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"


def expected_totals_model(
    spark: SparkSession, input_dir: str, first_cycle: int = 21, n_cycles: int = 3
) -> DataFrame:
    """Forecast `n_cycles` totals per series from earlier cycles and join the actual totals."""
    inputs = read_inputs(spark, input_dir)
    workbooks = Workbooks.with_units(inputs)
    totals_df = tab_totals(
        workbooks.rows, workbooks.readable(get_latest_loads(inputs["loads"]))
    )
    totals_df = materialize(totals_df.withColumnRenamed("tab_name", "plant"))
    # Totals <= 0 have no logarithm. They count toward MIN_TRAINING_TOTALS but not toward the level.
    training_df = totals_df.where(f"cycle_no < {first_cycle}").selectExpr(
        *SERIES_KEYS, "cycle_no", "if(total < 1e300, ln(total), NULL) AS y"
    )
    trend_seasonality = _fit_trend_and_seasonality(training_df)
    weight = f"nvl2(y, pow({DECAY}, {first_cycle} - cycle_no), NULL)"
    return (
        _clip_outliers(training_df.withColumn("y", expr(f"y - {trend_seasonality}")))
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("count(*) n"),
            expr(f"try_divide(sum(y * {weight}), sum({weight})) AS level"),
        )
        .where(f"n >= {MIN_TRAINING_TOTALS}")
        .selectExpr(
            "*",
            f"explode({literal(range(first_cycle, first_cycle + n_cycles))}) cycle_no",
        )
        .join(totals_df, [*SERIES_KEYS, "cycle_no"], "left")
        .selectExpr(
            *SERIES_KEYS,
            "cycle_no",
            "total AS actual_total",
            f"coalesce(exp(level + {trend_seasonality}), 0D) AS expected_total",
        )
    )


def _clip_outliers(log_totals_df: DataFrame) -> DataFrame:
    clipped = f"least(greatest(y, middle - {MAX_DEVIATION}), middle + {MAX_DEVIATION})"
    with_median_df = log_totals_df.selectExpr(
        "*", f"percentile(y, 0.5) {_SERIES_WINDOW} AS middle"
    )
    return with_median_df.withColumn("y", expr(f"nvl2(y, {clipped}, NULL)"))


def _fit_trend_and_seasonality(training_df: DataFrame) -> str:
    """Fit a ridge regression on series-centred data and return a SQL expression of `cycle_no`."""
    terms = [*_TREND_SEASONALITY_TERMS, "y"]
    centred_df = _clip_outliers(training_df.where("y IS NOT NULL")).selectExpr(
        *(
            f"{term} - avg({term}) {_SERIES_WINDOW} AS x{i}"
            for i, term in enumerate(terms)
        )
    )
    n = len(_TREND_SEASONALITY_TERMS)
    products = (
        f"coalesce(sum(x{i} * x{j}), 0D)" for i in range(n) for j in range(n + 1)
    )
    moments = np.reshape(centred_df.selectExpr(*products).first(), (n, n + 1))
    weights = np.linalg.solve(moments[:, :n] + RIDGE * np.eye(n), moments[:, n])
    return f"({' + '.join(f'{literal(float(w))} * {t}' for w, t in zip(weights, _TREND_SEASONALITY_TERMS))})"
