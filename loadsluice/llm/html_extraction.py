"""Extract the main text of web pages using per-host wrapper induction.

Each task merges its pages into one partial wrapper per host, and a two-stage aggregation merges the
partial wrappers, so every page contributes while only small wrappers are shuffled. Each page is
then aligned with its host's wrapper. The wrapper separates variable content from template text, and
the page's main text is read from the slots in the main content region.

A host whose wrapper exceeds the size limit is re-aggregated into one wrapper per layout. These
share statistics for common terms, so even a single-page layout benefits from the whole host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
)

from loadsluice.llm.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    flatten_struct,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.html_tokens import ARTICLE, FURNITURE, HEADER, HEADINGS, MAIN, TEXT
from loadsluice.llm.text_arrays import decoded
from loadsluice.llm.wrappers import (
    CONTAINER_TAGS,
    GROUP,
    MAX_TERMS,
    Term,
    align,
    from_bytes,
    apply_host_stats,
    compute_layout_hash,
    page_wrapper,
    get_keyed_terms,
    to_bytes,
)
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize, materialize_and_count

MERGE_SALT_BUCKETS = 256
MAX_BUFFERED_WRAPPERS = 256
SIZE_CHECK_INTERVAL = 32
# Down-weight repeated records, such as comments and teasers, when selecting the main region.
RECORD_WEIGHT = 0.1
# A record starts with a byline (name or date) of at most this many characters on average.
BYLINE_CHARS = 40
# A container with one of these siblings holds only part of the article.
PROSE_SIBLING_TAGS = ("p", "section", GROUP)

_WRAPPERS_SCHEMA = "host string, layout bigint, n_pages bigint, wrapper binary"
_TERM_STATS_SCHEMA = """id bigint, key bigint, repeated boolean, seen bigint, chars bigint, linked bigint,
    constant bigint, witnesses array<bigint>"""


def infer_wrappers(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return `host`, `layout`, `n_pages` and the inferred `wrapper`, readable with `from_bytes`.

    Each host has one row with a null `layout`, or one row per layout if its wrapper would exceed
    `max_terms`. Per-layout wrappers have no size limit.
    """
    host_pages = pages.select(
        _extract_host(url_col), to_utf8_bytes(html_col).alias("html")
    ).where("host IS NOT NULL")
    by_host, n_oversized = materialize_and_count(
        _aggregate_wrappers(host_pages, max_terms), "wrapper IS NULL"
    )
    if not n_oversized:
        return by_host
    oversized_host_pages = salted_join(
        host_pages, by_host.where("wrapper IS NULL").select("host"), ["host"]
    )
    by_layout = _with_host_stats(
        _aggregate_wrappers(oversized_host_pages, max_terms=None, by_layout=True)
    )
    return materialize(by_host.where("wrapper IS NOT NULL").unionByName(by_layout))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Add or replace `text` with the article's text blocks, space-separated in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    excluded. Null or empty HTML produces an empty string. A page with no host, or whose host is
    missing from `wrappers`, is used as its own wrapper. Duplicate pages don't cause an article to be
    classified as template text. Ties between regions of equal weight go to the first.

    `wrappers` is inferred from `pages` if omitted. A page with a known host but an unknown layout
    falls back to the wrapper of the host's most common layout.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_col, html_col)
    rows = pages.select(
        _extract_host(url_col),
        to_utf8_bytes(html_col).alias("html"),
        struct("*").alias("row"),
    )
    joined = _join_wrappers(rows, wrappers)
    extracted = with_computed_columns(
        joined, struct("html", "wrapper"), _extract_batch_texts, "text string"
    )
    result_col = temp_column_name()
    return flatten_struct(
        extracted.select("row.*", struct("text").alias(result_col)),
        result_col,
        ["text"],
    )


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the main text of a single page, using its host's `wrapper` if provided."""
    page = page_wrapper(html, keep_text=True)
    aligned = align(wrapper, page) if wrapper else page
    regions = _find_main_regions(aligned, _find_declared_articles(aligned))
    blocks = (
        block
        for region in regions
        for block in _extract_text_blocks(region, region.role == ARTICLE)
    )
    return " ".join(text for _, text in sorted(blocks))


def _extract_host(url_col: str) -> Column:
    host = lower(regexp_extract(col(url_col).cast("string"), "://([^/?#]*)", 1))
    return nullif(host, lit("")).alias("host")


def _aggregate_wrappers(
    host_pages: DataFrame, max_terms: int | None, by_layout: bool = False
) -> DataFrame:
    """Build one wrapper per host, or per host and layout; null if it exceeds `max_terms`."""
    merge_pages = partial(_merge_pages, max_terms=max_terms, by_layout=by_layout)
    wrappers = map_partitions(host_pages, merge_pages, _WRAPPERS_SCHEMA)
    for salt in (spark_partition_id() % MERGE_SALT_BUCKETS, lit(0)):
        salted = wrappers.withColumn("salt", salt).repartition("host", "layout", "salt")
        ordered = salted.sortWithinPartitions(
            "host", "layout", desc("n_pages"), "wrapper"
        )
        wrappers = map_partitions(
            ordered,
            partial(_merge_partial_wrappers, max_terms=max_terms),
            _WRAPPERS_SCHEMA,
        )
    return wrappers


def _merge_pages(
    batches: Iterator[pa.RecordBatch], max_terms: int | None, by_layout: bool
) -> Iterator[Columns]:
    keyed_wrappers = (
        ((host, compute_layout_hash(page) if by_layout else None), page)
        for chunk in iter_chunks(batches)
        for host, page in zip(
            chunk["host"].to_pylist(), map(page_wrapper, decoded(chunk["html"]))
        )
    )
    return _merge_by_key(keyed_wrappers, max_terms)


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch], max_terms: int | None
) -> Iterator[Columns]:
    keyed_wrappers = (
        ((row["host"], row["layout"]), row["wrapper"] and from_bytes(row["wrapper"]))
        for batch in batches
        for row in batch.to_pylist()
    )
    return _merge_by_key(keyed_wrappers, max_terms)


def _merge_by_key(
    keyed_wrappers: Iterable[tuple[tuple, Term | None]], max_terms: int | None
) -> Iterator[Columns]:
    """Merge wrappers by host and layout, flushing the buffer when it is full.

    None represents a wrapper that has exceeded `max_terms`.
    """
    buffer: dict[tuple, Term | None] = {}

    def enforce_size_limit(wrapper: Term | None) -> Term | None:
        if (
            wrapper
            and max_terms is not None
            and sum(1 for _ in wrapper.walk()) > max_terms
        ):
            return None
        return wrapper

    def serialize_buffer() -> Columns:
        wrappers = list(map(enforce_size_limit, buffer.values()))
        hosts = [host for host, _ in buffer]
        layouts = [layout for _, layout in buffer]
        n_pages = [w and w.seen for w in wrappers]
        serialized = [w and to_bytes(w) for w in wrappers]
        return hosts, layouts, n_pages, serialized

    for key, wrapper in keyed_wrappers:
        if key in buffer:
            aligned = buffer[key] and wrapper and align(buffer[key], wrapper)
            should_check_size = aligned and (
                wrapper.seen > 1 or buffer[key].seen % SIZE_CHECK_INTERVAL == 0
            )
            buffer[key] = enforce_size_limit(aligned) if should_check_size else aligned
            continue
        if len(buffer) == MAX_BUFFERED_WRAPPERS:
            yield serialize_buffer()
            buffer.clear()
        buffer[key] = enforce_size_limit(wrapper)
    yield serialize_buffer()


def _with_host_stats(wrappers: DataFrame) -> DataFrame:
    """Apply host-level statistics to wrappers, aggregating by term so no task needs them all."""
    wrappers = materialize(wrappers.withColumn("id", monotonically_increasing_id()))
    term_stats = materialize(
        map_chunks(wrappers, _extract_term_stats, _TERM_STATS_SCHEMA)
    )
    agg_exprs = [
        "any(repeated) AS repeated",
        *(f"sum({name}) AS {name}" for name in ("seen", "chars", "linked")),
        "if(min(nvl(constant, -1)) = max(constant), max(constant), NULL) AS constant",
        # Template detection needs only two distinct witnesses, so the min and max are enough.
        "array_distinct(array(min(array_min(witnesses)), max(array_max(witnesses)))) AS witnesses",
    ]
    host_stats = (
        term_stats.groupBy("key")
        .agg(*map(expr, agg_exprs))
        .select("key", struct("*").alias("known"))
    )
    wrapper_stats = salted_join(
        term_stats.select("id", "key").distinct(), host_stats, ["key"]
    )
    joined = wrappers.join(
        wrapper_stats.groupBy("id").agg(collect_list("known").alias("known")), "id"
    )
    input_col = struct("host", "wrapper", "known")
    return with_computed_columns(
        joined, input_col, _apply_stats_to_wrappers, "wrapper binary"
    ).drop("id", "known")


def _extract_term_stats(rows: pa.RecordBatch) -> Iterator[Columns]:
    for row in rows.to_pylist():
        term_stats = (
            (
                row["id"],
                key,
                t.repeated,
                t.seen,
                t.chars,
                t.linked,
                t.constant,
                t.witnesses,
            )
            for key, t in get_keyed_terms(from_bytes(row["wrapper"]), row["host"])
        )
        yield list(map(list, zip(*term_stats)))


def _apply_stats_to_wrappers(rows: pa.StructArray) -> Columns:
    wrappers = (
        apply_host_stats(
            from_bytes(row["wrapper"]),
            row["host"],
            {stats["key"]: stats for stats in row["known"]},
        )
        for row in (scalar.as_py() for scalar in rows)
    )
    return (list(map(to_bytes, wrappers)),)


def _join_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its layout's `wrapper`, falling back to its host's most common one."""
    by_layout = wrappers.where("layout IS NOT NULL").selectExpr(
        "host", "layout", "wrapper AS own"
    )
    if by_layout.isEmpty():
        return salted_join(rows, wrappers.select("host", "wrapper"), ["host"], "left")
    by_host = wrappers.groupBy("host").agg(
        expr("max_by(wrapper, struct(n_pages, layout)) AS commonest"),
        expr("count(layout) > 0 AS is_split"),
    )
    with_host_wrapper = salted_join(rows, materialize(by_host), ["host"], "left")
    html = when(col("is_split"), col("html"))
    with_layout = with_computed_columns(
        with_host_wrapper, html, _compute_layout_hashes, "layout bigint"
    )
    joined = salted_join(with_layout, by_layout, ["host", "layout"], "left")
    return joined.withColumn("wrapper", coalesce("own", "commonest"))


def _compute_layout_hashes(pages: pa.Array) -> Columns:
    layouts = (
        compute_layout_hash(page_wrapper(html)) for html in decoded(pages.drop_null())
    )
    return (
        [
            next(layouts) if is_valid else None
            for is_valid in pages.is_valid().to_pylist()
        ],
    )


def _extract_batch_texts(rows: pa.StructArray) -> Columns:
    pages, wrappers = rows.flatten()
    deserialize = cache(from_bytes)
    pairs = zip(decoded(pages), wrappers.to_pylist())
    return (
        [
            extract_page_text(html, serialized and deserialize(serialized))
            for html, serialized in pairs
        ],
    )


def _get_matched_children(term: Term) -> list[Term]:
    """Return the children present in the current page, excluding boilerplate and headers."""
    return [
        c
        for c in term.children
        if c.filling is not None and c.role not in (FURNITURE, HEADER)
    ]


def _content_weight(term: Term, record_weight: float = RECORD_WEIGHT) -> float:
    """Score `term` by variable text length across the host, excluding links and boilerplate."""
    if term.role in (FURNITURE, HEADER) or term.is_template_text:
        return 0
    if term.tag == TEXT:
        return term.chars - term.linked
    label_counts = Counter(child.label for child in term.children)
    total = 0
    for child in term.children:
        is_record = (child.repeated or label_counts[child.label] > 1) and _has_byline(
            child
        )
        total += _content_weight(child, record_weight) * (
            record_weight if is_record else 1
        )
    return total


def _has_byline(term: Term) -> bool:
    if term.tag not in ("article", "div") or len(term.children) < 2:
        return False
    first = term.children[0]
    is_short = 0 < first.chars <= BYLINE_CHARS * first.seen
    return is_short and not any(node.tag in HEADINGS for node in term.walk())


def _link_weight(term: Term) -> int:
    """Return the link text length in `term` across the host's pages, excluding boilerplate."""
    if not term.linked or term.role in (FURNITURE, HEADER):
        return 0
    return term.linked if term.tag == TEXT else sum(map(_link_weight, term.children))


def _find_titles(term: Term, tags: Collection[str] = ("h1",)) -> Iterator[Term]:
    """Yield the current page's non-template headings in `term`."""
    if term.tag not in tags:
        for child in _get_matched_children(term):
            yield from _find_titles(child, tags)
    elif not _is_template(term):
        yield term


def _has_title(term: Term) -> bool:
    return any(_find_titles(term))


def _is_template(term: Term) -> bool:
    return all(node.is_template_text for node in term.walk() if node.tag == TEXT)


def _has_varying_text(term: Term) -> bool:
    """Check if text differs across pages. With only one page, nothing is variable or template."""
    return any(node.constant is None for node in term.walk() if node.tag == TEXT)


def _is_plain_prose(term: Term) -> bool:
    children = _get_matched_children(term)
    return bool(children) and all(
        child.tag in ("p", TEXT) and not _is_template(child) for child in children
    )


def _find_declared_articles(page: Term) -> list[Term]:
    """Return the best group of same-label articles outside boilerplate, unless they are teasers."""
    groups: dict[tuple[int, str], list[Term]] = {}
    queue = [page]
    for parent in queue:
        for child in _get_matched_children(parent):
            if child.role == ARTICLE:
                groups.setdefault((id(parent), child.label), []).append(child)
            else:
                queue.append(child)
    if not groups:
        return []
    best_group = max(
        groups.values(),
        key=lambda g: (any(map(_has_title, g)), sum(map(_content_weight, g))),
    )
    first = best_group[0]
    if _has_title(first) or not _has_title(page):
        return best_group
    has_linked_title = any(title.linked for title in _find_titles(first, HEADINGS))
    is_teaser = has_linked_title and 2 * _content_weight(first) < _content_weight(page)
    return [] if is_teaser or len(best_group) > 1 or first.repeated else best_group


def _find_main_regions(term: Term, articles: list[Term]) -> list[Term]:
    """Recursively find the main content container, then add its lead-in and continuations."""
    if articles and term is articles[0]:
        return articles
    declared = next(
        (
            child
            for child in _get_matched_children(term)
            if _contains_declared_content(child, articles)
        ),
        None,
    )
    container = declared or _find_content_container(term)
    if container is None:
        headers = () if _has_title(term) else term.children
        return [
            term,
            *(t for h in headers for t in _find_header_titles(h, term.tag != "body")),
        ]
    regions = _find_main_regions(container, articles)
    index = next(i for i, child in enumerate(term.children) if child is container)
    if not any(map(_has_title, regions)):
        regions = _find_lead_in(term, index, is_declared=bool(declared)) + regions
    return (
        regions
        if declared
        else regions + _find_continuations(container, term.children[index + 1 :])
    )


def _contains_declared_content(term: Term, articles: list[Term]) -> bool:
    """Check if `term` contains the declared articles or, if there are none, the `main` element."""
    if articles:
        return any(node is articles[0] for node in term.walk())
    return any(node.role == MAIN and node.filling is not None for node in term.walk())


def _find_content_container(term: Term) -> Term | None:
    """Find the child containing the title and body text, or else most of the variable text."""
    children = _get_matched_children(term)
    weights = list(map(_content_weight, children))
    indices = range(len(children))
    total = sum(weights)
    title_indices = [
        i for i in indices if weights[i] >= 0.2 * total and _has_title(children[i])
    ]
    if not children or not title_indices and max(weights) < 0.6 * total:
        return None
    best_index = max(title_indices or indices, key=weights.__getitem__)
    has_prose_siblings = any(
        weights[i] and children[i].tag in PROSE_SIBLING_TAGS
        for i in indices
        if i != best_index
    )
    container = children[best_index]
    return (
        None
        if has_prose_siblings
        or container.tag not in CONTAINER_TAGS
        or container.repeated
        else container
    )


def _find_header_titles(term: Term, is_in_content: bool) -> list[Term]:
    """Return the article titles in `term` if it is a header, excluding the site name."""
    titles = _find_titles(term) if term.role == HEADER else ()
    return [
        title
        for title in titles
        if _has_varying_text(title) or is_in_content and not title.linked
    ]


def _find_lead_in(parent: Term, index: int, is_declared: bool) -> list[Term]:
    """Return the headline preceding the container at `index`, plus any prose between them."""
    has_heading = any(
        child.tag in HEADINGS
        for child in _get_matched_children(parent.children[index])[:1]
    )
    lead_blocks = []
    for sibling in reversed(parent.children[:index]):
        if titles := _find_header_titles(sibling, parent.role == MAIN):
            return titles + lead_blocks
        if sibling.filling is None or not _content_weight(sibling):
            continue
        is_adjacent = not lead_blocks and not is_declared
        if titles := list(
            _find_titles(sibling, ("h1", "h2") if is_adjacent else ("h1",))
        ):
            is_sole_heading = sibling.tag in HEADINGS and not has_heading
            return (
                [sibling, *lead_blocks]
                if is_adjacent or is_sole_heading or any(map(_has_varying_text, titles))
                else []
            )
        if not _is_plain_prose(sibling):
            break
        lead_blocks.append(sibling)
    return []


def _find_continuations(container: Term, next_siblings: Sequence[Term]) -> list[Term]:
    """Return the following plain-prose siblings with the same class or a higher content weight."""
    weight = _content_weight(container)
    label = container.label if "." in container.label else None
    prose = (
        term
        for term in next_siblings
        if _is_plain_prose(term) and _content_weight(term)
    )
    return [
        term for term in prose if term.label == label or _content_weight(term) > weight
    ]


def _is_comment_thread(term: Term, in_article: bool) -> bool:
    """Detect posts with bylines. In a declared article, require a caption to rule out interviews."""
    caption = [
        node for first in term.children[:1] for node in first.walk() if node.tag == TEXT
    ]
    has_caption = bool(caption) and all(text.is_template_text for text in caption)
    return (has_caption or not in_article) and _content_weight(
        term, 0
    ) < 0.1 * _content_weight(term, 1)


def _extract_text_blocks(term: Term, in_article: bool) -> Iterator[tuple[int, str]]:
    """Yield the page's text blocks in a region, skipping template, menu and comment containers."""
    yield from term.filling
    for child in _get_matched_children(term):
        is_container = (
            child.tag in ("div", "section") or "." in child.label and child.tag != GROUP
        )
        is_prose = child.tag in ("p", "li", "td", "th", TEXT) or child.tag in HEADINGS
        # Inside a declared article, only whole containers are filtered out.
        if (
            is_container
            or not in_article
            and term.tag in ("body", "div", "main", "section", "td")
        ):
            is_menu = not is_prose and _link_weight(child) > 4 * _content_weight(
                child, 1
            )
            if is_menu or _is_comment_thread(child, in_article) or _is_template(child):
                continue
        if child.role != ARTICLE:
            yield from _extract_text_blocks(child, in_article)
