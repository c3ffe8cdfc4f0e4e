"""Reconstruct catalogs from the request log of a cursor-paginated JSON API."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadsluice.functions.sql import array, quoted
from loadsluice.functions.text import finite_or_null
from loadsluice.operators.chains import follow_chains
from loadsluice.session import materialize, union
from loadsluice.sources.json_text import read_page
from loadsluice.sources.reader import NO_FAULTS, NO_TAB, PART, PAYLOAD, Reader, fault
from loadsluice.specs import REST_API, FieldSpec

FIRST_CURSOR = 0


class PagedCatalogs(Reader):
    """Reader for `rate_pages`. Only pulls whose cursor chain reaches a final page yield records."""

    kind = REST_API

    @cached_property
    def responses(self) -> DataFrame:
        """Logged requests as cursor-to-cursor links, materialized so each is parsed only once."""
        keys = list(
            dict.fromkeys(key for s in self.sources for key in s.expected_columns)
        )
        return materialize(to_chain_links(self.raw("rate_pages"), parse_page(keys)))

    @cached_property
    def pages(self) -> DataFrame:
        """The pages in each pull's cursor chain, using the earliest valid response per cursor."""
        return materialize(follow_chains(self.responses, PAYLOAD, FIRST_CURSOR))

    def pulls(self) -> DataFrame:
        """Return one row per pull with its pagination status and request counts."""
        requests = self.responses.select(
            *PAYLOAD, "priority.request_id", "http_status"
        ).distinct()
        request_stats = requests.groupBy(*PAYLOAD).agg(
            expr("count(*) AS n_requests"),
            expr("count_if(http_status = 429) AS n_throttled"),
        )
        chain_stats = self.pages.groupBy(*PAYLOAD, "ending").agg(
            expr("max_by(next_node, step) AS stop_cursor"),
            expr("count(*) AS n_pages"),
            expr("sum(size(items)) AS n_records"),
        )
        return request_stats.join(chain_stats, PAYLOAD, "left").selectExpr(
            *PAYLOAD,
            "coalesce(ending, 'broken') AS pull_status",
            f"if(ending IS NULL, {FIRST_CURSOR}, stop_cursor) AS stop_cursor",
            "coalesce(n_pages, 0) AS n_pages",
            "coalesce(n_records, 0) AS n_records",
            "n_requests",
            "n_throttled",
        )

    def parts(self) -> DataFrame:
        pull_fault = fault(
            "incomplete_pull", "concat(pull_status, ' at cursor ', stop_cursor)"
        )
        faults = f"if(pull_status = 'complete', {NO_FAULTS}, array({pull_fault}))"
        return self.pulls().selectExpr(*PAYLOAD, NO_TAB, f"{faults} AS faults")

    def texts(self) -> DataFrame:
        text_exprs = (
            f"{self.per_field(no, lambda spec, _: f'item.{quoted(spec.field_name)}')} AS text_{no}"
            for no in self.positions
        )
        return (
            self.pages.where("ending = 'complete'")
            .selectExpr(*PAYLOAD, "offset", "posexplode(items) AS (no, item)")
            .selectExpr(*PAYLOAD, NO_TAB, "offset + no AS row_no", *text_exprs)
        )

    def contents(self) -> DataFrame:
        values = array(self.per_field(no, _value_as_text) for no in self.positions)
        records = self.rows.selectExpr(
            *PART, "row_no AS row_idx", f"to_json({values}) AS content"
        )
        pulls = self.responses.selectExpr(*PAYLOAD, NO_TAB).distinct()
        return union([records, pulls])


def parse_page(keys: Sequence[str] | None = None) -> Column:
    """Parse a response into `next_node` and `items`, or null if it is not a valid page.

    Each item is a struct of the string values of `keys`, or a map of all fields if none are given.
    """
    fields = ", ".join(f"{quoted(key)}: string" for key in keys or ())
    item_type = f"struct<{fields}>" if keys else "map<string, string>"
    schema = StructType.fromDDL(f"next_node bigint, items array<{item_type}>")
    arrow_type = to_arrow_type(schema)

    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [read_page(body, keys) for body in bodies.to_pylist()], arrow_type
        )

    body = expr("if(http_status = 200, try_validate_utf8(body_text), NULL)")
    return arrow_udf(parse, schema)(body)


def to_chain_links(requests: DataFrame, page: Column) -> DataFrame:
    """Convert logged requests to the `follow_chains` input schema, using `page` as the link."""
    return requests.select(
        *PAYLOAD,
        "http_status",
        col("page_cursor").alias("node"),
        struct("fetched_at", "request_id").alias("priority"),
        page.alias("link"),
    )


def _value_as_text(spec: FieldSpec, no: int) -> str:
    return (
        f"string({finite_or_null(f'number_{no}')} + 0D)"
        if spec.is_numeric
        else f"text_{no}"
    )
