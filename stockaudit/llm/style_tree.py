"""Main text extraction from web pages, using a style tree per site.

Text that a site repeats in the same position across its pages is treated as its template. A host's pages
are merged into one tree, each node gets an importance score from the entropy of its layouts and texts,
and low-importance branches are pruned from every page (Yi, Liu and Li, "Eliminating Noisy Information
in Web Pages for Data Mining", 2003).

The tree is a table with one row per node, built with aggregations, so no task has to hold a whole site.
Entropy cannot distinguish reader comments from an article, and is uninformative for sites with few pages.
Markup covers those cases: text marked as boilerplate gets zero importance, and the remaining text is
narrowed to the branch that contains both the headline and the most information.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockaudit.llm.arrays import iter_slices
from stockaudit.llm.expressions import null_to_empty
from stockaudit.llm.outline import ARTICLE, FURNITURE, MAIN, UNMARKED, outline
from stockaudit.operators.skew import join_group_aggregates
from stockaudit.sources.scratch import materialize, materialize_as_parquet

BRANCH_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "mark": pa.int32(),
        "has_title": pa.bool_(),
    }
)
BLOCK_TYPE = pa.struct({"branch": pa.int32(), "text": pa.string()})
OUTLINE_TYPE = pa.struct(
    {"branches": pa.list_(BRANCH_TYPE), "blocks": pa.list_(BLOCK_TYPE)}
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning a page. Importance ranges from 0 (identical on all pages) to 1 (always different).

    A branch's direct text is dropped if its importance is below ``threshold``. The whole branch is dropped
    if both its composite and text importance are below it, unless it holds at least ``vital_share`` of the
    page's information. In the composite, children are weighted by ``attenuation`` to the power of the node's
    layout count. A node seen on fewer than ``min_pages`` distinct pages is treated as important, and a block
    seen on at least ``template_pages`` pages has zero importance, which catches rotating ads.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    vital_share: float = 0.1
    min_pages: int = 5
    template_pages: int = 8
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Null html yields ``''``. Pages without a host are not compared with each other, so they are pruned by
    markup alone. Duplicate rows are all returned, but duplicate pages count only once in the tree.
    """
    outlines = materialize_as_parquet(_parse_outlines(pages))
    unique_pages = materialize(_deduplicate_pages(outlines))
    layout_aggs = [first("branches").alias("branches"), count("*").alias("pages")]
    layouts = materialize(unique_pages.groupBy("layout").agg(*layout_aggs))

    branches = layouts.select(
        "layout", posexplode("branches").alias("number", "branch")
    )
    scored_df = join_group_aggregates(
        branches.select("layout", "number", "branch.*"),
        _build_style_tree(layouts, unique_pages, config),
        ["node"],
    )
    entry = struct("number", *scored_df.drop("number", "layout", "style").columns)
    masks_df = scored_df.groupBy("layout").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    masks_df = masks_df.select(
        "layout", _branch_keep_mask(col("entries"), config).alias("is_kept")
    )

    main_blocks = F.filter("blocks", lambda block: col("is_kept")[block["branch"]])
    joined_df = join_group_aggregates(outlines.drop("branches"), masks_df, ["layout"])
    return joined_df.select(
        "page_id", "url", array_join(main_blocks["text"], " ").alias("text")
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into an outline. Pages sharing a ``layout`` have the same site, branches and pruning result."""

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sites, html in batches:
            for row_slice in iter_slices(html):
                raw_pages = zip(
                    *(
                        column[row_slice].cast(pa.binary()).to_pylist()
                        for column in (sites, html)
                    )
                )
                yield pa.array(
                    [
                        outline(*(value.decode(errors="replace") for value in page))
                        for page in raw_pages
                    ],
                    OUTLINE_TYPE,
                )

    host = lower(regexp_extract(null_to_empty("url"), r"://([^/?#]*)", 1))
    site = when(host != "", host).otherwise(sha2(null_to_empty("html"), 256))
    parsed_df = pages.select(
        "page_id", "url", parse(site, null_to_empty("html")).alias("outline")
    )
    return parsed_df.select("page_id", "url", "outline.*").withColumn(
        "layout", xxhash64("branches")
    )


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Deduplicate pages and reduce their blocks to ``features``. Blocks that differ only in numbers hash the same."""

    def to_feature(block: Column) -> Column:
        return struct(
            col("branches")[block["branch"]]["node"].alias("node"),
            xxhash64(regexp_replace(block["text"], "[0-9]+", "0")).alias("feature"),
            length(block["text"]).alias("chars"),
        )

    features = transform("blocks", to_feature).alias("features")
    page_hash = xxhash64("layout", "blocks").alias("page")
    return outlines.select(page_hash, "layout", "branches", features).dropDuplicates(
        ["page"]
    )


def _build_style_tree(
    layouts: DataFrame, unique_pages: DataFrame, config: PruningConfig
) -> DataFrame:
    """Return one row per ``node`` of each site, with entropies that use the node's page count as the log base.

    ``presentation`` is the entropy of its ``styles``. ``variety`` is 1 minus a block's entropy across pages,
    averaged over the node's distinct blocks and weighted by length. ``content`` is the same, with page counts
    capped at ``template_pages``. ``chars`` is the mean text length per page.
    """
    pages = col("pages")
    chars = col("chars")
    page_cap = lit(config.template_pages)
    presentation_df = (
        layouts.select("pages", inline("branches"))
        .groupBy("node", "style")
        .agg(F.sum(pages).alias("pages"))
        .groupBy("node")
        .agg(
            F.sum(pages).alias("total"),
            count("*").alias("styles"),
            _weighted_mean(log(pages), pages).alias("style_log"),
        )
    )
    content_df = (
        unique_pages.select(inline("features"))
        .groupBy("node", "feature")
        .agg(count("*").alias("pages"), F.max("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.sum(pages * chars).alias("chars"),
            _weighted_mean(log(pages), chars).alias("block_log"),
            _weighted_mean(log(least(pages, page_cap)), chars).alias("bounded_log"),
        )
    )

    def compute_importance(mean_log_col: str, base: Column) -> Column:
        score = greatest(1 - coalesce(mean_log_col, lit(0.0)) / log(base), lit(0.0))
        return when(col("total") >= max(2, config.min_pages), score).otherwise(1.0)

    return presentation_df.join(content_df, "node", "left").select(
        "node",
        "styles",
        compute_importance("style_log", col("total")).alias("presentation"),
        compute_importance("block_log", col("total")).alias("variety"),
        compute_importance("bounded_log", least("total", page_cap)).alias("content"),
        coalesce(chars / col("total"), lit(0.0)).alias("chars"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def _branch_keep_mask(entries: Column, config: PruningConfig) -> Column:
    @arrow_udf("array<boolean>")
    def prune(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [_prune(branches.as_py(), config) for branches in layouts],
            pa.list_(pa.bool_()),
        )

    return prune(entries)


def _relative_content_importance(
    branches: list[dict], marks: list[int], config: PruningConfig
) -> list[float]:
    """Normalize each branch's content importance by that of the likely article, which the site may also repeat.

    The likely article is the longest non-boilerplate branch if the markup identifies main text, and otherwise
    the longest such branch whose text varies across pages.
    """
    text_branches = [
        branch
        for branch, mark in zip(branches, marks)
        if mark != FURNITURE and branch["chars"]
    ]
    varying_branches = [
        branch for branch in text_branches if branch["variety"] >= config.threshold
    ]
    candidates = text_branches if max(marks) >= MAIN else varying_branches
    baseline = (
        max(candidates, key=itemgetter("chars"))["content"] if candidates else 1.0
    )
    ratios = [
        branch["content"] / baseline if branch["content"] < baseline else 1.0
        for branch in branches
    ]
    return [0.0 if mark == FURNITURE else ratio for ratio, mark in zip(ratios, marks)]


def _prune(branches: list[dict], config: PruningConfig) -> list[bool]:
    """Return whether to keep the text of each branch in a layout."""
    marks = [branch["mark"] if config.use_markup else UNMARKED for branch in branches]
    content = _relative_content_importance(branches, marks, config)

    # Subtree totals: character count, and characters weighted by content and by composite importance.
    chars = [branch["chars"] for branch in branches]
    information = [size * importance for size, importance in zip(chars, content)]
    composite = list(information)
    parent_indices = {branch["parent"] for branch in branches}
    for i, branch in reversed(list(enumerate(branches))):
        if i in parent_indices:
            weight = config.attenuation ** branch["styles"]
            composite[i] = (1 - weight) * branch["presentation"] * chars[
                i
            ] + weight * composite[i]
        for totals in (chars, information, composite) if i else ():
            totals[branch["parent"]] += totals[i]

    is_pruned = [False] * len(branches)
    for i, branch in enumerate(branches):
        is_below_threshold = (
            max(composite[i], information[i]) < config.threshold * chars[i]
        )
        is_protected = (
            information[i] >= config.vital_share * information[0] or marks[i] >= MAIN
        )
        is_pruned[i] = is_pruned[branch["parent"]] or (
            is_below_threshold and not is_protected
        )
    keep_mask = [
        not pruned and importance >= config.threshold
        for pruned, importance in zip(is_pruned, content)
    ]
    return _narrow_to_headline(branches, keep_mask) if config.use_markup else keep_mask


def _narrow_to_headline(branches: list[dict], keep_mask: list[bool]) -> list[bool]:
    """Restrict the mask to the smallest subtree containing the most informative branch and a headline, if any.

    A marked article is never narrowed. Siblings that map to the same tree node are also kept, as continuations.
    """
    contains_title = [
        keep and branch["has_title"] for branch, keep in zip(branches, keep_mask)
    ]
    for i in range(len(branches) - 1, 0, -1):
        contains_title[branches[i]["parent"]] |= contains_title[i]
    information = [
        keep * branch["chars"] * branch["content"]
        for branch, keep in zip(branches, keep_mask)
    ]
    subtree_root = information.index(max(information))
    while subtree_root and (
        not contains_title[subtree_root]
        or branches[branches[subtree_root]["parent"]]["mark"] == ARTICLE
    ):
        subtree_root = branches[subtree_root]["parent"]
    subtree_mask = [False] * len(branches)
    for i, branch in enumerate(branches):
        subtree_mask[i] = (
            branch["node"] == branches[subtree_root]["node"]
            or subtree_mask[branch["parent"]]
        )
    return [keep and in_subtree for keep, in_subtree in zip(keep_mask, subtree_mask)]
