"""Compute high watermarks over ordered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsluice.operators.spread import with_preceding_aggregates
from loadsluice.session import union

IS_ABOVE_WATERMARK = "(mark IS NULL OR cycle_no > mark)"


def with_watermarks(
    events: DataFrame,
    stored_watermarks: DataFrame | None,
    keys: Sequence[str],
    order: tuple[str, str],
    moves_mark: str = "true",
) -> DataFrame:
    """Add the watermark before (`mark`) and after (`watermark`) each event. Both may be null.

    A group's watermark starts at its value in `stored_watermarks` and advances to the `cycle_no` of
    each event that satisfies `moves_mark`, never decreasing. `order` names a timestamp column and
    a tie-breaker.
    """
    timestamp_col = order[0]
    updates = events.selectExpr("*", f"if({moves_mark}, cycle_no, NULL) AS watermark")
    if stored_watermarks is not None:
        # Stored watermarks get a null timestamp, so they sort before all events.
        updates = union([updates, stored_watermarks.select(*keys, "watermark")])
    return (
        with_preceding_aggregates(updates, keys, order, mark=("max", "watermark"))
        .where(f"{timestamp_col} IS NOT NULL")
        .selectExpr("* EXCEPT (watermark)", "greatest(mark, watermark) AS watermark")
    )
