"""Main text extraction from web pages using per-host wrapper induction.

For each node in a host's template, the wrapper records the text length, the link text length and
which texts are constant across pages. The region with the most variable prose is selected as the
article, even on a page where it happens to be shorter than an adjacent advert. That region is
then expanded to include the article's headline and remaining sections.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from candlewright.llm import wrappers
from candlewright.llm.execution import prepare_python_workers, materialize
from candlewright.llm.expressions import null_to_empty, sanitize_utf8
from candlewright.llm.html_tokens import CONTENT, FURNITURE, SUSPECT, parse
from candlewright.llm.wrappers import TEXT_LABEL, Part, checksum, length_of
from candlewright.operators.joins import join_dimension

# Approximate number of wrappers merged per group in each aggregation round.
FAN_IN = 64
# Text found on every page, given at least MIN_TEMPLATE_PAGES, is template text. If it exceeds
# MAX_TEMPLATE_SHARE of the article, the pages are treated as duplicates and the text is kept.
MIN_TEMPLATE_PAGES, MAX_TEMPLATE_SHARE = 4, 0.3
MAX_LINK_DENSITY = 0.6
# Score multiplier for prose inside elements marked up as an article or the main content.
CONTENT_MARKUP_BONUS = 5

_PROSE_TAGS = {
    TEXT_LABEL,
    *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre".split(),
}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one (host, wrapper) row per ``url`` host, inferred from the ``html`` of its pages.

    Pages are reduced to their structure before any shuffle, and identical structures are
    deduplicated. Each host's structures are merged by tree aggregation, so each merge handles only
    one small group, even for the largest host. Groups are assigned by hash and sorted, so the
    result does not depend on partitioning. Pages without a host get no wrapper.

    A class or id found in only one of a host's structures is not part of the template. It is
    replaced with a placeholder so that per-page hashes and slugs do not inflate the wrapper.
    """
    prepare_python_workers(pages.sparkSession)

    @arrow_udf("wrapper string, labels array<string>")
    def parse_structure_udf(htmls: pa.Array) -> pa.Array:
        trees = map(parse, htmls.to_pylist())
        rows = [
            (wrappers.dumps(page), sorted(wrappers.collect_labels(page)))
            for page in trees
        ]
        return pa.array(
            rows, pa.struct({"wrapper": pa.string(), "labels": pa.list_(pa.string())})
        )

    @arrow_udf("string")
    def merge_udf(groups: pa.Array, singleton_labels: pa.Array) -> pa.Array:
        rows = zip(groups.to_pylist(), singleton_labels.to_pylist())
        return pa.array(
            [_merged(group, set(labels or ())) for group, labels in rows], pa.string()
        )

    host_pages_df = pages.select(
        _extract_host(), sanitize_utf8("html").alias("html")
    ).filter(col("host") != "")
    n_groups = host_pages_df.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    parsed_df = host_pages_df.select("host", parse_structure_udf("html").alias("page"))
    parsed_df = materialize(parsed_df).select("host", "page.*")
    wrappers_df = structures_df = parsed_df.drop("labels")
    while n_groups > 1:
        n_groups = -(-n_groups // FAN_IN)
        group = pmod(xxhash64("wrapper"), lit(n_groups)).alias("group")
        members = sort_array(collect_set("wrapper")).alias("members")
        grouped_df = wrappers_df.groupBy("host", group).agg(members)
        if wrappers_df is structures_df:
            grouped_df = grouped_df.join(
                _find_singleton_labels(parsed_df, n_groups), ["host", "group"], "left"
            )
        else:
            grouped_df = grouped_df.withColumn("lone", lit(None).cast("array<string>"))
        wrappers_df = grouped_df.select(
            "host", merge_udf("members", "lone").alias("wrapper")
        )
    return materialize(wrappers_df)


def extract_main_text(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Add ``text``: the article extracted from the full ``html``, one block per line in page order.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. If the host has no wrapper or ``url`` is null, the page's own structure is used.
    Null or empty HTML, or a page without an article, yields an empty string. Ties between regions
    go to the earlier one. All rows are preserved, including duplicates, and empty input yields
    empty output. Other columns pass through, but an existing ``text`` column is overwritten.
    """
    prepare_python_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(maxsize=256)(wrappers.loads)
        rows = zip(htmls.to_pylist(), serialized_wrappers.to_pylist())
        return pa.array(
            [extract_page_text(html, w and load_wrapper(w)) for html, w in rows],
            pa.string(),
        )

    keyed_df = pages.select(_extract_host(), struct("*").alias("row"))
    return (
        join_dimension(keyed_df, host_wrappers, ["host"], "left")
        .withColumn("text", extract_text_udf(sanitize_utf8("row.html"), "wrapper"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def extract_page_text(html: str, wrapper: Part | None = None) -> str:
    """Extract the article text from one page, using its host's wrapper if provided."""
    page = parse(html)
    if wrapper:
        wrappers.generalise_names(
            page, wrappers.collect_labels(page) - wrappers.collect_labels(wrapper)
        )
    root = _match_wrapper(page, wrapper or page, page_chars=(wrapper or page).chars)
    _, region = max(_score_regions(root, None, 1), key=lambda candidate: candidate[0])
    # If the paragraphs sit directly in the body, exclude their sibling containers.
    slots = list(
        _iter_text_slots(
            _expand_to_article(_find_ancestor_path(root, region)),
            only_prose=region is root,
        )
    )
    blocks = sorted(
        (position, text, checksum(text) in _template_texts(slot.learnt))
        for slot in slots
        for position, text in slot.own.blocks
    )
    avg_chars = sum(slot.learnt.chars for slot in slots) / region.learnt.pages
    avg_chars = max(
        avg_chars, _count_variable_prose_chars(region.learnt) / region.learnt.pages
    )
    template_chars = sum(len(text) for _, text, is_template in blocks if is_template)
    are_duplicates = template_chars > MAX_TEMPLATE_SHARE * avg_chars
    return "\n".join(
        text for _, text, is_template in blocks if are_duplicates or not is_template
    )


class _Place(NamedTuple):
    """A node pairing a page part with its matching wrapper part and its child content nodes."""

    own: Part
    learnt: Part
    is_prose: bool
    inner: list["_Place"]


def _extract_host() -> Column:
    return lower(regexp_extract(null_to_empty("url"), r"://([^/?#]*)", 1)).alias("host")


def _find_singleton_labels(parsed_df: DataFrame, n_groups: int) -> DataFrame:
    """Return, per (host, group), the labels that occur in only one of the host's structures."""
    return (
        parsed_df.select("host", xxhash64("wrapper").alias("page"), "labels")
        .select("host", "page", explode("labels").alias("label"))
        .groupBy("host", "label")
        .agg(F.min("page").alias("page"), F.max("page").alias("last_page"))
        .filter(col("page") == col("last_page"))
        .groupBy("host", pmod("page", lit(n_groups)).alias("group"))
        .agg(collect_list("label").alias("lone"))
    )


def _merged(serialized_wrappers: list[str], singleton_labels: set[str]) -> str:
    trees = (
        wrappers.generalise_names(wrappers.loads(text), singleton_labels)
        for text in serialized_wrappers
    )
    return wrappers.dumps(reduce(wrappers.generalise, trees))


def _match_wrapper(
    page_part: Part, wrapper_part: Part, page_chars: int, is_prose: bool = False
) -> _Place:
    """Recursively align a page part with a wrapper part, skipping boilerplate."""
    children = []
    for i, j in wrappers.align(page_part, wrapper_part):
        if i is None:
            continue
        part = page_part.parts[i]
        if j is None:
            candidates = (
                k
                for k, child in enumerate(wrapper_part.parts)
                if child.label == part.label
            )
            j = next((k for k in candidates if wrapper_part.is_repeated(k)), None)
        parent, index = (page_part, i) if j is None else (wrapper_part, j)
        matched_part = parent.parts[index]
        if not _is_boilerplate(matched_part, page_chars):
            children.append(
                _match_wrapper(part, matched_part, page_chars, _is_prose(parent, index))
            )
        elif (
            page_part.label.endswith(CONTENT)
            and "header" in (part.written or part.label).lower()
        ):
            children.extend(
                _iter_headlines(_match_wrapper(part, matched_part, page_chars))
            )
    return _Place(page_part, wrapper_part, is_prose, children)


def _is_boilerplate(part: Part, page_chars: int) -> bool:
    """Return whether a part is marked as boilerplate and does not contain the main content.

    A marked part can contain the main content if it is a form wrapping the whole page, a container
    named after its sidebar, or an unclosed menu.
    """
    if not part.label.endswith((FURNITURE, SUSPECT)):
        return False
    tags = {descendant.tag for descendant in _descendants(part)}
    content_tags = {"h1"} if part.label.endswith(SUSPECT) else {"h1", "article"}
    return "main" not in tags and not (
        content_tags <= tags and 2 * part.chars > page_chars
    )


def _descendants(part: Part) -> Iterator[Part]:
    for child in part.parts:
        yield child
        yield from _descendants(child)


def _is_prose(parent: Part, index: int) -> bool:
    """Return whether a child is prose. A repeated single-slot container counts as a paragraph."""
    part = parent.parts[index]
    return part.tag in _PROSE_TAGS or (
        parent.is_repeated(index) and _is_single_slot(part)
    )


def _is_single_slot(part: Part) -> bool:
    return part.label == TEXT_LABEL or (
        len(part.parts) == 1 and _is_single_slot(part.parts[0])
    )


def _template_texts(slot: Part) -> set[int]:
    return slot.fixed if slot.pages >= MIN_TEMPLATE_PAGES else set()


def _count_variable_prose_chars(part: Part) -> float:
    """Count prose characters directly in a part across all pages, minus link and template text."""
    if part.label == TEXT_LABEL:
        non_link_chars = part.chars - part.link_chars
        template_chars = part.pages * sum(map(length_of, _template_texts(part)))
        # Template text keeps a small weight, to handle hosts whose pages are all duplicates.
        return max(non_link_chars - template_chars, non_link_chars / 20)
    return sum(
        _count_variable_prose_chars(child)
        for index, child in enumerate(part.parts)
        if _is_prose(part, index) and not child.label.endswith((FURNITURE, SUSPECT))
    )


def _score_regions(
    place: _Place, article: _Place | None, weight: int
) -> Iterator[tuple[float, _Place]]:
    """Yield (score, candidate region) per container, scored by average variable prose length."""
    if place.own.label.endswith(CONTENT):
        weight = CONTENT_MARKUP_BONUS
        article = article if place.own.tag == "main" else place
    yield weight * _count_variable_prose_chars(
        place.learnt
    ) / place.learnt.occurrences, article or place
    for container in _iter_containers(place):
        yield from _score_regions(container, article, weight)


def _iter_containers(place: _Place) -> Iterator[_Place]:
    for child in place.inner:
        yield from _iter_containers(child) if child.is_prose else [child]


def _find_ancestor_path(place: _Place, target: _Place) -> list[_Place]:
    """Return the path from ``target`` up to ``place``, or an empty list if it is not found."""
    if place is target:
        return [place]
    for child in place.inner:
        if path := _find_ancestor_path(child, target):
            return [*path, place]
    return []


def _expand_to_article(ancestor_path: list[_Place]) -> _Place:
    """Expand a region upwards, adding sibling prose and sections until it includes a headline.

    If no headline is found, only the region's matching sibling sections are added.
    """
    region = article = ancestor_path[0]
    if len(ancestor_path) == 1 or any(_iter_headlines(region)):
        return region
    for child, parent in pairwise(ancestor_path):
        children, precedes_article = [], True
        for sibling in parent.inner:
            if sibling is child:
                children.append(article)
                precedes_article = False
            elif sibling.is_prose or _are_matching_sections(sibling.own, child.own):
                children.append(sibling)
            elif precedes_article and not sibling.own.label.endswith(CONTENT):
                children.extend(_iter_headlines(sibling))
        article = parent._replace(inner=children)
        if not all(map(_is_site_name, _iter_headlines(article))):
            return article
    sections = [
        sibling
        for sibling in ancestor_path[1].inner
        if _are_matching_sections(sibling.own, region.own)
    ]
    return ancestor_path[1]._replace(inner=sections) if sections else region


def _are_matching_sections(left: Part, right: Part) -> bool:
    """Return whether siblings are sections with the same label. Unnamed divs are too generic."""
    is_section = left.tag == "section" or (left.tag == "div" and left.name != "")
    return is_section and left.label == right.label


def _iter_headlines(place: _Place) -> Iterator[_Place]:
    for child in place.inner:
        yield from [child] if child.own.tag == "h1" else _iter_headlines(child)


def _is_site_name(headline: _Place) -> bool:
    return any(
        _template_texts(slot.learnt)
        for slot in _iter_text_slots(headline, only_prose=False)
    )


def _iter_text_slots(place: _Place, only_prose: bool) -> Iterator[_Place]:
    """Yield the text slots under a node, skipping non-headline slots with high link density."""
    for child in place.inner:
        if child.own.label == TEXT_LABEL:
            is_menu = child.learnt.link_chars > MAX_LINK_DENSITY * child.learnt.chars
            if not is_menu or place.own.tag == "h1":
                yield child
        elif child.is_prose or not only_prose:
            yield from _iter_text_slots(child, only_prose)
