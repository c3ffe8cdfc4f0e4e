"""Infer a draft spec for each source from its historical payloads, ignoring any existing spec.

Historical payloads contain errors, so the draft follows the majority. Nullability and keys are
evaluated per part (tab, file, page or drop), since one bad bulk load could dominate the row counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from loadsluice.functions.shapes import masked, shape
from loadsluice.functions.sql import literal
from loadsluice.functions.text import finite_or_null, number, trim
from loadsluice.operators.spread import (
    broadcast_if_small,
    salt_by_hash,
    salt_by_position,
    join_groups,
    with_group_aggregates,
    spread_join,
)
from loadsluice.session import materialize, materialize_and_count, materialize_each
from loadsluice.sources import PART, read_table
from loadsluice.sources.delimited import read_fields, read_headers
from loadsluice.sources.paged_json import parse_page
from loadsluice.sources.workbooks import rebuild_headers
from loadsluice.specs import CSV, DRIFTING_CSV, EXCEL, FIXED_WIDTH, REST_API
from loadsluice.vendors.drops import CLAIMS, RATES

# Shares below the low threshold are treated as noise; those at or above the high one as the norm.
LOW_SHARE_THRESHOLD = 0.05
HIGH_SHARE_THRESHOLD = 0.9
# Bounds are the next power of ten beyond the per-part extremes, ignoring this share at each tail.
TAIL_QUANTILE = 0.02

FIELD_KEYS = ["source_name", "field_name"]


def infer_source_spec(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer one row per source and field: type, nullability, bounds, pattern, aliases and key.

    Fixed-width files have no header, so their fields are numbered and include offsets and lengths.
    """
    read = partial(read_table, spark, input_dir)
    return materialize_each(
        spark,
        [
            lambda: _draft_spec(
                *_infer_workbook_layout(read("sheet_tabs"), read("sheet_rows"))
            ),
            lambda: _draft_spec(*_infer_csv_layout(read("csv_files"))),
            lambda: _draft_spec(
                *_infer_catalog_layout(
                    read("rate_pages").fillna(RATES, ["source_name"])
                )
            ),
            lambda: _draft_spec(
                *_infer_fixed_width_layout(
                    read("claim_lines").fillna(CLAIMS, ["source_name"])
                )
            ),
        ],
    )


def _draft_spec(layout_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Infer the spec for `layout_df` from cells with `FIELD_KEYS`, `part`, `record` and `text`."""
    if "slice_start" not in layout_df.columns:
        layout_df = layout_df.selectExpr(
            "*", "int(NULL) AS slice_start", "int(NULL) AS slice_length"
        )
    fields_df, n_keyless = materialize_and_count(
        _build_spec(_merge_aliases(_profile_columns(layout_df, cells_df))), "lacks_key"
    )
    if n_keyless:
        keys_df = _infer_composite_keys(
            fields_df.where("lacks_key AND is_required AND NOT is_nullable"), cells_df
        )
        is_key = expr("is_key OR array_contains(pair, field_no) IS TRUE")
        fields_df = fields_df.join(keys_df, "source_name", "left").withColumn(
            "is_key", is_key
        )
    return fields_df.drop("lacks_key", "pair")


def _infer_composite_keys(candidates_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return each source's first `pair` of field numbers that is a unique key in most parts."""
    record_cells = expr("sort_array(collect_list(struct(field_no, text))) AS cells")
    return (
        join_groups(cells_df, candidates_df.select(*FIELD_KEYS, "field_no"), FIELD_KEYS)
        .groupBy("source_name", "part", "record")
        .agg(record_cells)
        .selectExpr("*", "explode(cells) AS a")
        .selectExpr(
            "*", "explode(filter(cells, cell -> cell.field_no > a.field_no)) AS b"
        )
        .groupBy("source_name", "part", "a", "b")
        .count()
        .groupBy("source_name", "part", expr("array(a.field_no, b.field_no) AS pair"))
        .agg(expr("every(count = 1) AS is_unique"))
        .groupBy("source_name", "pair")
        .agg(expr("avg(int(is_unique)) AS share"))
        .where(f"share >= {HIGH_SHARE_THRESHOLD}")
        .groupBy("source_name")
        .agg(expr("min(pair) AS pair"))
    )


def _find_frequent_values(
    df: DataFrame, *value_cols: str, least: float = LOW_SHARE_THRESHOLD
) -> DataFrame:
    """Return values whose `share` of a source's samples is >= `least`, with their `mean_place`.

    Each sample, such as a file, has one row per column; `place` is the column's 0-based position.
    """
    counts_df = df.groupBy("source_name", *value_cols).agg(
        expr("count(*) AS n_votes"),
        expr("count_if(place = 0) AS n_firsts"),
        expr("avg(place) AS mean_place"),
    )
    aggregates = {"n_voters": ("sum", "n_firsts")}
    return (
        with_group_aggregates(
            materialize(counts_df),
            ["source_name"],
            salt_by_hash(*value_cols),
            **aggregates,
        )
        .selectExpr(
            "source_name", *value_cols, "n_votes / n_voters AS share", "mean_place"
        )
        .where(f"share >= {least}")
    )


def _find_most_frequent_value(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per source with the most frequent value of `value_col`."""
    frequencies_df = _find_frequent_values(
        df.selectExpr("*", "0 AS place"), value_col, least=0
    )
    mode_expr = expr(f"max(struct(share, {value_col})).{value_col} AS {value_col}")
    return broadcast_if_small(
        *materialize_and_count(frequencies_df.groupBy("source_name").agg(mode_expr))
    )


def _infer_workbook_layout(
    tabs_df: DataFrame, rows_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the layout and cells of the tabs that use their source's most common header."""
    tabs_df = materialize(rebuild_headers(tabs_df))
    valid_tabs_df = tabs_df.join(
        _find_most_frequent_value(tabs_df, "header"), ["source_name", "header"]
    )
    layout_df = (
        valid_tabs_df.select("source_name", "header")
        .distinct()
        .selectExpr(
            "source_name",
            f"'{EXCEL}' AS source_kind",
            "1D AS share",
            "posexplode(header) AS (mean_place, field_name)",
        )
    )
    cells_df = (
        spread_join(
            rows_df.where("array_max(cells) IS NOT NULL"),
            valid_tabs_df,
            PART,
            salt_by_position(),
        )
        .selectExpr("*", "posexplode(header) AS (no, field_name)")
        .selectExpr("*", "xxhash64(load_id, tab_name) AS part")
        .selectExpr(*FIELD_KEYS, "part", "row_no AS record", "get(cells, no) AS text")
    )
    return layout_df, cells_df


def _infer_csv_layout(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the CSV layout and cells, flagging schema drift if any column position is unstable."""
    files_df = read_headers(files_df).withColumnRenamed("load_id", "part")
    explode_header = "posexplode(header) AS (place, field_name)"
    columns_df = files_df.selectExpr("source_name", explode_header)
    stable_df = _find_frequent_values(columns_df, "field_name", "place").where(
        f"share >= {HIGH_SHARE_THRESHOLD}"
    )
    source_kind = f"""if(every(place IS NOT NULL) OVER (PARTITION BY source_name),
        '{CSV}', '{DRIFTING_CSV}') AS source_kind"""
    layout_df = (
        _find_frequent_values(columns_df, "field_name")
        .join(stable_df.select(*FIELD_KEYS, "place"), FIELD_KEYS, "left")
        .selectExpr("* EXCEPT (place)", source_kind)
    )
    cells_df = read_fields(files_df).selectExpr("*", "row_no AS record", explode_header)
    return layout_df, cells_df.selectExpr(
        *FIELD_KEYS, "part", "record", "get(fields, place) AS text"
    )


def _infer_catalog_layout(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog layout and cells, using the JSON keys found in most records as fields."""
    cells_df = materialize(
        requests_df.where("http_status = 200")
        .dropDuplicates(["request_id"])
        .select("source_name", "request_id", parse_page().alias("page"))
        .selectExpr(
            "source_name",
            "request_id AS part",
            "posexplode(page.items) AS (record, item)",
        )
        .selectExpr("* EXCEPT (item)", "posexplode(item) AS (place, field_name, text)")
    )
    layout_df = _find_frequent_values(cells_df, "field_name").where("share > 0.5")
    return layout_df.withColumn("source_kind", lit(REST_API)), cells_df


def _infer_fixed_width_layout(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines of the most common length into fields where the dominant character class changes.

    Constant letters are treated as a prefix of the field that follows them.
    """
    lines_df = lines_df.where("line_text != ''").selectExpr(
        "*", "length(line_text) AS width"
    )
    lines_df = lines_df.join(
        _find_most_frequent_value(lines_df, "width"), ["source_name", "width"]
    )
    position_window = "OVER (PARTITION BY source_name ORDER BY place)"
    layout_df, n_fields = materialize_and_count(
        lines_df.groupBy("source_name", expr(f"{masked('line_text')} AS masked"))
        .count()
        .selectExpr(
            "source_name", "count", "posexplode(split(masked, '')) AS (place, symbol)"
        )
        .groupBy("source_name", "place", "symbol")
        .agg(expr("sum(count) AS n"))
        .groupBy("source_name", "place")
        .agg(
            expr(
                f"""CASE WHEN 2 * sum(if(symbol = '9', n, 0)) > sum(n) THEN 'digit'
            WHEN max(n) >= {HIGH_SHARE_THRESHOLD} * sum(n) THEN 'prefix' ELSE 'text' END AS sort"""
            )
        )
        .selectExpr("*", f"lag(sort) {position_window} IN (sort, 'prefix') AS goes_on")
        .selectExpr("*", f"count_if(goes_on IS NOT TRUE) {position_window} AS no")
        .groupBy("source_name", expr("concat('field_', no) AS field_name"))
        .agg(expr("min(place) AS slice_start"), expr("int(count(*)) AS slice_length"))
        .selectExpr(
            "*",
            "slice_start AS mean_place",
            "1D AS share",
            f"'{FIXED_WIDTH}' source_kind",
        )
    )
    cells_df = lines_df.join(
        broadcast_if_small(layout_df, n_fields), "source_name"
    ).selectExpr(
        *FIELD_KEYS,
        "load_id AS part",
        "line_no AS record",
        "substring(line_text, slice_start + 1, slice_length) AS text",
    )
    return layout_df, cells_df


def _profile_columns(layout_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add column statistics to `layout_df`, counting each distinct value once per part."""
    mask_stats_df = materialize(
        cells_df.groupBy(*FIELD_KEYS, "part", "text")
        .count()
        .selectExpr("*", f"{finite_or_null(number('text'))} AS value")
        .groupBy(
            *FIELD_KEYS, "part", expr(f"nullif({masked(trim('text'))}, '') AS masked")
        )
        .agg(
            expr("any(count > 1) AS has_repeats"),
            expr("count(*) AS n_values"),
            expr("count(value) AS n_numbers"),
            expr("count_if(value = rint(value)) AS n_whole"),
            expr("min(value) AS least"),
            expr("max(value) AS most"),
        )
    )
    constraints_df = (
        mask_stats_df.groupBy(*FIELD_KEYS, "part")
        .agg(
            expr("any(has_repeats) AS has_repeats"),
            expr("any(masked IS NULL) AS has_blanks"),
            expr("sum(n_values) = 1 AS has_one_value"),
        )
        .groupBy(*FIELD_KEYS)
        .agg(
            expr(f"avg(int(has_blanks)) >= {LOW_SHARE_THRESHOLD} AS is_nullable"),
            expr(f"avg(int(NOT has_repeats)) >= {HIGH_SHARE_THRESHOLD} AS is_unique"),
            expr("avg(int(has_one_value)) > 0.5 AS is_steady"),
        )
    )
    count_exprs = [
        F.sum(name).alias(name) for name in ("n_values", "n_numbers", "n_whole")
    ]
    bound_exprs = [
        expr(f"percentile_approx(least, {TAIL_QUANTILE}) AS least"),
        expr(f"percentile_approx(most, {1 - TAIL_QUANTILE}) AS most"),
    ]
    shape_stats_df = materialize(
        mask_stats_df.where("masked IS NOT NULL")
        .groupBy(*FIELD_KEYS, "part", expr(f"{shape('masked')} AS shape"))
        .agg(*count_exprs, expr("min(least) AS least"), expr("max(most) AS most"))
    )
    dominant_shape_df = (
        shape_stats_df.groupBy(*FIELD_KEYS, "shape")
        .agg(*count_exprs, *bound_exprs)
        .groupBy(*FIELD_KEYS)
        .agg(expr("max(struct(n_values, shape, least, most)) AS usual"))
    )
    # If nearly all values share one shape, exclude the rest from the bounds as malformed.
    has_pattern = f"usual.n_values >= {1 - LOW_SHARE_THRESHOLD} * n_values"
    return (
        layout_df.join(constraints_df, FIELD_KEYS, "left")
        .join(
            shape_stats_df.groupBy(*FIELD_KEYS).agg(*count_exprs, *bound_exprs),
            FIELD_KEYS,
            "left",
        )
        .join(dominant_shape_df, FIELD_KEYS, "left")
        .fillna({"n_values": 0, "n_numbers": 0, "is_nullable": True})
        .selectExpr(
            "* EXCEPT (least, most, usual)",
            "usual.shape",
            f"{has_pattern} AS has_pattern",
            *(
                f"if({has_pattern}, usual.{bound}, {bound}) AS {bound}"
                for bound in ("least", "most")
            ),
        )
    )


def _merge_aliases(columns_df: DataFrame) -> DataFrame:
    """Merge a drifting feed's intermittent columns into one field if their values share a shape.

    The canonical name is the one that most files use. Without a majority, the most frequent name
    varies between samples, so the longest is chosen as the least likely to be an abbreviation.
    """
    rank = "struct(if(share > 0.5, share, 0), length(field_name), share, field_name)"
    is_alias_candidate = f"source_kind = '{DRIFTING_CSV}' AND share < {HIGH_SHARE_THRESHOLD} AND shape IS NOT NULL"
    window = f"OVER (PARTITION BY source_name, shape, if({is_alias_candidate}, NULL, field_name))"
    return columns_df.selectExpr(
        "*",
        f"max({rank}) {window} AS chosen",
        f"sort_array(array_remove(collect_list(field_name) {window}, field_name)) AS aliases",
        f"sum(share) {window} >= {HIGH_SHARE_THRESHOLD} AS is_required",
    ).where("field_name = chosen.field_name")


def _build_spec(fields_df: DataFrame) -> DataFrame:
    """Build the spec, using the first required, non-nullable, unique string field as natural key.

    If all other fields are numeric, the source holds totals per label. Labels recur in every
    payload, so the key also includes the period: the first integer field constant within a payload.
    """
    dtype = f"""CASE WHEN n_numbers <= {HIGH_SHARE_THRESHOLD} * n_values THEN 'str'
        WHEN n_whole >= {1 - LOW_SHARE_THRESHOLD} * n_numbers THEN 'int' ELSE 'float' END AS dtype"""
    is_key_candidate = "dtype = 'str' AND is_required AND is_unique AND NOT is_nullable"
    is_period_candidate = "dtype = 'int' AND is_steady AND NOT is_nullable"
    is_key = "field_no = key_no OR key_no IS NOT NULL AND lists_totals AND field_no = period_no"
    partition_by = "PARTITION BY source_name"
    return (
        fields_df.selectExpr(
            "*",
            dtype,
            f"row_number() OVER ({partition_by} ORDER BY mean_place, field_name) field_no",
        )
        .selectExpr(
            "*",
            f"min(if({is_key_candidate}, field_no, NULL)) OVER ({partition_by}) AS key_no",
            f"min(if({is_period_candidate}, field_no, NULL)) OVER ({partition_by}) AS period_no",
            f"count_if(dtype = 'str') OVER ({partition_by}) = 1 AS lists_totals",
        )
        .selectExpr(
            "source_name",
            "source_kind",
            "field_no",
            "field_name",
            "dtype",
            "is_nullable",
            "is_required",
            f"if(dtype = 'str', NULL, 0 - {_next_power_of_ten('-least')}) AS min_value",
            f"if(dtype = 'str', NULL, {_next_power_of_ten('most')}) AS max_value",
            "slice_start",
            "slice_length",
            f"if(has_pattern, {_shape_to_regex('shape')}, NULL) AS pattern",
            "aliases",
            f"({is_key}) IS TRUE AS is_key",
            "n_values",
            "key_no IS NULL AS lacks_key",
        )
    )


def _next_power_of_ten(value: str) -> str:
    return f"if({value} > 0, pow(10, floor(log10({value})) + 1), 0D)"


def _shape_to_regex(shape_expr: str) -> str:
    """Build a SQL expression that converts a `shape` to a regex matching values of that shape."""
    regex_by_symbol = {
        "A": r"\p{Lu}+",
        "a": r"[\p{L}&&\P{Lu}]+",
        "9": "[0-9]+",
        "-": "-",
        " ": " ",
    }
    cases = " ".join(
        f"WHEN {literal(symbol)} THEN {literal(regex)}"
        for symbol, regex in regex_by_symbol.items()
    )
    symbol_regex = f"CASE sign {cases} ELSE concat({literal(chr(92))}, sign) END"
    return f"array_join(transform(split({shape_expr}, ''), sign -> {symbol_regex}), '')"
