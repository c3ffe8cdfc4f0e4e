"""Score each load's defect risk from its arrival metadata alone, to prioritise reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import cycle_end, hours_between
from loadsluice.functions.sql import literal
from loadsluice.operators.spread import salt_by_hash, with_group_aggregates
from loadsluice.session import materialize
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import (
    ARRIVAL_ORDER,
    DIVISION_CYCLE_KEY,
    declared_deliveries,
)

# Prior weight, in labels, used to smooth each division's defect rate toward the overall rate.
PRIOR_LABELS = 10
REGULARIZATION = 0.02


def defect_risk_model(
    spark: SparkSession, input_dir: str, first_cycle: int = 18
) -> DataFrame:
    """Estimate the probability that each load from `first_cycle` on is defective.

    Fits a logistic regression on the labelled loads of earlier cycles. If they do not include both
    clean and defective examples, every load gets the smoothed overall defect rate.
    """
    inputs = read_inputs(spark, input_dir)
    label_expr = (
        f"if(cycle_no < {first_cycle}, double(review_label != 'clean'), NULL) AS label"
    )
    labelled_df = inputs["loads"].join(inputs["load_reviews"], "load_id", "left")
    loads_df = materialize(
        _with_arrival_stats(inputs, labelled_df.selectExpr("*", label_expr))
    )
    n_labels, n_defective = loads_df.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    risk = base_rate = literal((n_defective + 1) / (n_labels + 2))

    features = _build_feature_exprs(len(inputs.specs), base_rate)
    loads_df = with_group_aggregates(
        loads_df,
        ["division_id"],
        salt_by_hash("load_id"),
        n_labels=("sum", "int(label IS NOT NULL)"),
        n_defective=("sum", "coalesce(label, 0)"),
    ).selectExpr(
        "load_id",
        *DIVISION_CYCLE_KEY,
        "label",
        *(f"double({v}) AS {k}" for k, v in features.items()),
    )
    if 0 < n_defective < n_labels:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        training_df = assembler.transform(
            materialize(loads_df.where("label IS NOT NULL"))
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-9).fit(training_df)
        terms = (
            f"{literal(float(w))} * {name}"
            for name, w in zip(features, model.coefficients)
        )
        risk = f"1 / (1 + exp(-({' + '.join([literal(model.intercept), *terms])})))"
    return loads_df.where(f"cycle_no >= {first_cycle}").selectExpr(
        "load_id", *DIVISION_CYCLE_KEY, f"{risk} AS risk"
    )


def _with_arrival_stats(inputs: Inputs, loads_df: DataFrame) -> DataFrame:
    delivery_stats_df = (
        declared_deliveries(inputs)
        .distinct()
        .groupBy("load_id")
        .agg(
            expr("count(*) AS n_deliveries"),
            expr("size(collect_set(source_name)) AS n_sources"),
            expr("count_if(channel = 'mail') AS n_mailed"),
            expr(
                f"{hours_between('min(landed_at)', 'max(landed_at)')} AS hours_to_land"
            ),
        )
    )
    return (
        with_group_aggregates(
            loads_df,
            DIVISION_CYCLE_KEY,
            salt_by_hash("load_id"),
            n_attempts=("sum", "1"),
            first_attempt=("min", ARRIVAL_ORDER),
            last_attempt=("max", ARRIVAL_ORDER),
        )
        .join(delivery_stats_df, "load_id", "left")
        .fillna(0, delivery_stats_df.columns)
    )


def _build_feature_exprs(n_declared_sources: int, base_rate: str) -> dict[str, str]:
    """Build each feature's SQL expression. The division rate excludes the load's own label."""
    delay_hours = hours_between(cycle_end("cycle_no"), "opened_at")
    return {
        "is_correction": "load_id != first_attempt.load_id",
        "was_corrected": "load_id != last_attempt.load_id",
        "attempts": "ln(n_attempts)",
        "delay": f"log1p(greatest({delay_hours}, 0))",
        "lacks_source": f"n_sources < {n_declared_sources}",
        "resends": "log1p(n_deliveries - n_sources)",
        "mailed_share": "n_mailed / greatest(n_deliveries, 1)",
        "time_to_land": "log1p(hours_to_land)",
        "division_rate": f"""(n_defective - coalesce(label, 0) + {PRIOR_LABELS} * {base_rate})
            / (n_labels - int(label IS NOT NULL) + {PRIOR_LABELS})""",
    }
