"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOM trees of all pages on a host are merged: elements with the same label path become one node, which counts its
observed child layouts and text blocks. Boilerplate has the same layout and text on many pages and content does not,
so a node's importance is derived from two entropies:

* Presentation: the entropy of the node's layouts, normalised by the maximum possible for its page count.
* Content: a block found on c pages has an entropy of H = log c over them. The node's score is the mean of exp(-H)
  over its characters, scaled to 0 if its text is the same on all pages and 1 if none of it repeats.

A branch's importance is the mean over all of its text, boosted by varied presentation. Low-importance branches are
then removed from every page, as are blocks that appear on nearly all of a node's pages. Repetition cannot detect
rotating adverts, reader comments or boilerplate on a single-page host, so importance is also weighted by hints in
the branch's markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from curbflow.llm.dom import CONTENT, FURNITURE, SUSPECT, Element, parse
from curbflow.llm.urls import extract_host
from curbflow.llm.workspace import Store, workspace
from curbflow.storage import stored

# For a node with l layouts, presentation entropy is weighted by 1 - ATTENUATION ** (l - 1).
ATTENUATION = 0.9
# Text with at least this link density is treated as a menu.
_MENU_LINK_SHARE = 0.7
# Lower bound on importance, so that scores remain comparable on a fully duplicated page.
_IMPORTANCE_FLOOR = 1e-3
# Minimum fraction and minimum number of a node's pages on which a block must appear to count as fixed.
_FIXED_SHARE, _FIXED_PAGES = 0.8, 5

_OBSERVATION_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("node", "site", "parent", "depth", "feature", "chars")
    ]
)
_PAGE_NODES_SCHEMA = pa.schema(
    [("site", pa.int64()), ("digest", pa.binary()), ("nodes", pa.list_(pa.int64()))]
)


def learn_style_trees(pages_df: DataFrame, *, path: str | None = None) -> DataFrame:
    """Build style trees from `url` and `html`, and write them to `path` with one row per `site` and `node`.

    Each row holds the importance of the node's `branch` and of its own `text`, plus its `fixed` blocks. Every node
    found on two or more pages is included, regardless of site size. Single-page nodes have no repeated text and are
    treated as fully important. All aggregations are keyed by node and feature, so large hosts do not cause skew.
    """
    site_pages_df = pages_df.select(_site_hash(), _html_bytes()).where(
        col("site").isNotNull()
    )
    observations_df = site_pages_df.mapInArrow(
        _extract_observations, from_arrow_schema(_OBSERVATION_SCHEMA)
    )
    features_df = observations_df.groupBy(_OBSERVATION_SCHEMA.names[:-1]).agg(
        count("*").alias("n"), F.sum("chars").alias("chars")
    )
    with workspace(pages_df.sparkSession) as store:
        features_df = store(features_df)
        nodes_df = store(_aggregate_node_totals(features_df).where("pages > 1"))
        fixed_df = (
            features_df.where(f"site IS NULL AND n >= {_FIXED_PAGES}")
            .join(nodes_df.select("node", "pages"), "node")
            .where(f"n >= {_FIXED_SHARE} * pages")
        )
        fixed_df = (
            store(fixed_df.select("node", "feature"))
            .groupBy("node")
            .agg(collect_list("feature").alias("fixed"))
        )
        trees = _compute_node_importance(nodes_df, store).join(fixed_df, "node", "left")
        return stored(trees.select("site", "node", "branch", "text", "fixed"), path)


def extract_main_text(
    pages_df: DataFrame,
    trees: DataFrame,
    *,
    threshold: float = 0.3,
    markup_weight: float = 0.25,
) -> DataFrame:
    """Remove boilerplate from each page's `html`, and return its `page_id`, `url` and remaining `text`.

    A branch is dropped if its importance is below `threshold` times that of the page's main text, so a page that is
    fully duplicated on its host keeps its article. Boilerplate hints in the markup multiply importance by
    `markup_weight`; at 1, only the trees are used. Character references are decoded, whitespace is collapsed to
    single spaces, and blocks are joined with newlines.

    Null or empty HTML produces empty text. Pages with no URL, or whose host has no tree, are scored on markup alone.
    There is no limit on page length or depth. Every row is returned, including duplicates. Empty input returns no
    rows, and extra columns are ignored.

    Each page is joined only to its own nodes, so trees can be of any size. This lookup runs eagerly.
    """
    # Page IDs may be duplicated or null, so use the site and content digest as the join key.
    pages_df = pages_df.select(
        "page_id", "url", _site_hash(), _html_bytes()
    ).withColumn("digest", unhex(sha2("html", 256)))
    pages_df = pages_df.join(
        stored(_join_page_nodes(pages_df, trees)), ["site", "digest"], "left"
    )
    schema = StructType(
        [
            pages_df.schema["page_id"],
            pages_df.schema["url"],
            StructField("text", StringType()),
        ]
    )
    return pages_df.mapInArrow(
        partial(_clean_pages, threshold=threshold, markup_weight=markup_weight), schema
    )


def _site_hash() -> Column:
    host = extract_host(col("url"))
    return when(host.isNotNull(), shiftrightunsigned(xxhash64(host), 1)).alias("site")


def _html_bytes() -> Column:
    return coalesce(col("html").cast("binary"), lit(b"")).alias("html")


def _hash(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) >> 1


def _block(text: str) -> int:
    """Hash a text block without its digits, so blocks that differ only in dates or counters share a feature."""
    return _hash(text.encode().translate(None, b"0123456789"))


def _parse_page(
    html: pa.Scalar, site: int
) -> tuple[dict[Element, int], list[tuple[Element, str]]]:
    """Return the style tree node ID of each element that contains text (parents first), and the page's text blocks."""
    elements, blocks = parse(html.as_py().decode("utf-8-sig", errors="replace"))
    node_ids: dict[Element, int] = {}
    for element in elements:
        if element.chars:
            node_ids[element] = _hash(
                f"{element.label} {element.place}".encode(),
                node_ids.get(element.parent, site),
            )
    return node_ids, blocks


def _extract_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for page in zip(batch["html"], batch["site"].to_pylist())
    )
    for rows in batched(
        (row for html, site in pages for row in _extract_page_observations(html, site)),
        20_000,
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_OBSERVATION_SCHEMA)


def _extract_page_observations(html: pa.Scalar, site: int) -> Iterator[tuple]:
    """Yield one layout row per node on the page, and one row with a null site per distinct block of each node."""
    node_ids, blocks = _parse_page(html, site)
    positions = {}
    layouts = {}
    node_chars = Counter()
    block_chars = Counter()
    for element, node_id in node_ids.items():
        parent_id = node_ids.get(element.parent)
        positions[node_id] = parent_id, (
            positions[parent_id][1] + 1 if element.parent else 0
        )
        layouts[node_id] = _hash(
            " ".join(element.style).encode(), layouts.get(node_id, 0)
        )
        node_chars[node_id] += element.chars
    for element, text in blocks:
        block_chars[node_ids[element], _block(text)] += len(text)
    yield from (
        (node_id, site, *positions[node_id], layout, node_chars[node_id])
        for node_id, layout in layouts.items()
    )
    yield from (
        (node_id, None, None, None, block_hash, size)
        for (node_id, block_hash), size in block_chars.items()
    )


def _aggregate_node_totals(features_df: DataFrame) -> DataFrame:
    """Aggregate the per-node layout and block totals needed for the presentation and content entropies."""
    return features_df.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("site", "parent", "depth")),
        expr("count(site) AS layouts"),
        expr("sum(if(site IS NULL, 0, n)) AS pages"),
        expr("sum(if(site IS NULL, 0, n * ln(n))) AS layout_mass"),
        expr("sum(if(site IS NULL, 0, chars)) AS chars"),
        expr("sum(if(site IS NULL, chars, 0)) AS own_chars"),
        expr("sum(if(site IS NULL, chars / n, 0)) AS rare_chars"),
    )


def _compute_node_importance(nodes_df: DataFrame, store: Store) -> DataFrame:
    """Compute each node's `branch` and `text` importance as the fraction of characters that are not repeated."""
    presentation_entropy = expr("1 - layout_mass / (pages * ln(pages))")
    nodes_df = nodes_df.withColumn(
        "sameness", 1 - presentation_entropy * (1 - ATTENUATION ** (col("layouts") - 1))
    )
    nodes_df = nodes_df.withColumn(
        "repeated", expr("(own_chars - rare_chars) * pages / (pages - 1)")
    )
    return nodes_df.join(
        _sum_branch_repeated_chars(nodes_df, store), "node"
    ).selectExpr(
        "site",
        "node",
        "round(1 - in_branch * sameness / chars, 6) AS branch",
        "round(1 - repeated * sameness / greatest(own_chars, 1), 6) AS text",
    )


def _sum_branch_repeated_chars(nodes_df: DataFrame, store: Store) -> DataFrame:
    """Compute `in_branch`: a node's own `repeated` characters, plus `in_branch * sameness` of each child.

    Uses pointer jumping: in each iteration, a node adds a `share` of its sum to its `ancestor`, then points to the
    ancestor twice as far up. The number of iterations is therefore logarithmic in the tree depth.
    """
    sums_df = nodes_df.selectExpr(
        "node", "parent AS ancestor", "sameness AS share", "repeated AS in_branch"
    )
    max_depth = nodes_df.agg(F.max("depth")).first()[0] or 0
    for _ in range(max_depth.bit_length()):
        contributions_df = sums_df.where("ancestor IS NOT NULL").selectExpr(
            "ancestor AS node", "share * in_branch AS in_branch"
        )
        next_ancestors_df = sums_df.selectExpr(
            "node AS ancestor", "ancestor AS next_ancestor", "share AS next_share"
        )
        sums_df = store(
            sums_df.where("ancestor IS NOT NULL")
            .join(next_ancestors_df, "ancestor")
            .selectExpr(
                "node", "next_ancestor AS ancestor", "share * next_share AS share"
            )
            .unionByName(
                sums_df.select("node", "in_branch").union(contributions_df),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("ancestor", "share")),
                F.sum("in_branch").alias("in_branch"),
            )
        )
    return sums_df.select("node", "in_branch")


def _join_page_nodes(pages_df: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the style tree `nodes` that appear on each page, keyed by `site` and `digest`."""
    site_pages_df = pages_df.select("site", "digest", "html").where(
        col("site").isNotNull()
    )
    page_nodes_df = site_pages_df.mapInArrow(
        _extract_page_nodes, from_arrow_schema(_PAGE_NODES_SCHEMA)
    ).distinct()
    return (
        page_nodes_df.select("site", "digest", explode("nodes").alias("node"))
        .join(trees, ["site", "node"])
        .groupBy("site", "digest")
        .agg(collect_list(struct("node", "branch", "text", "fixed")).alias("nodes"))
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, 1_000)
        for batch in batches
        for start in range(0, batch.num_rows, 1_000)
    )


def _extract_page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        node_ids = [
            list(_parse_page(html, site)[0].values())
            for html, site in zip(batch["html"], batch["site"].to_pylist())
        ]
        yield pa.record_batch(
            [batch["site"], batch["digest"], node_ids], schema=_PAGE_NODES_SCHEMA
        )


def _clean_pages(
    batches: Iterator[pa.RecordBatch], threshold: float, markup_weight: float
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        texts = []
        for site, html, nodes in zip(
            batch["site"].to_pylist(), batch["html"], batch["nodes"]
        ):
            tree = {node["node"]: node for node in nodes.as_py() or ()}
            texts.append(
                _remove_boilerplate(
                    *_parse_page(html, site or 0), tree, threshold, markup_weight
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _remove_boilerplate(
    node_ids: Mapping[Element, int],
    blocks: list[tuple[Element, str]],
    tree: Mapping[int, dict],
    threshold: float,
    markup_weight: float,
) -> str:
    default_stats = {"branch": 1.0, "text": 1.0, "fixed": None}
    element_stats = {
        element: tree.get(node_id, default_stats)
        for element, node_id in node_ids.items()
    }
    important_elements = _select_important_elements(
        element_stats, threshold, markup_weight
    )

    def is_fixed(element: Element, text: str) -> bool:
        return (
            not element.in_content
            and element_stats[element]["fixed"]
            and _block(text) in element_stats[element]["fixed"]
        )

    blocks = [block for block in blocks if block[0] in important_elements]
    return "\n".join(
        text
        for _, text in [block for block in blocks if not is_fixed(*block)] or blocks
    )


def _select_important_elements(
    element_stats: Mapping[Element, dict], threshold: float, markup_weight: float
) -> set[Element]:
    """Select the elements whose own text is retained, based on their `branch` and `text` importance.

    `element_stats` must list parents before their children.
    """
    boilerplate, suspect = _find_boilerplate_by_markup(list(element_stats))
    candidates = [
        element
        for element in element_stats
        if element.own_chars and element not in suspect
    ]
    main_element = max(
        candidates,
        key=lambda element: element.own_chars
        * (element_stats[element]["text"] + _IMPORTANCE_FLOOR),
        default=None,
    )
    main_importance = max(
        element_stats[main_element]["text"] if main_element else 1.0, _IMPORTANCE_FLOOR
    )
    main_path = []
    while main_element:
        main_path.append(main_element)
        main_element = main_element.parent
    suspect |= _find_peripheral_elements(list(element_stats), main_path)

    def meets_threshold(importance: float, is_flagged: bool) -> bool:
        return (
            min(max(importance, _IMPORTANCE_FLOOR) / main_importance, 1)
            * (markup_weight if is_flagged else 1)
            >= threshold
        )

    retained_branches = {None, *main_path}
    important_elements = set()
    for element, stats in element_stats.items():
        # Unnamed lists and tables inside an article count as content, even if other articles repeat them.
        is_article_content = (
            element.in_content and not element.named and element not in boilerplate
        )
        branch_importance, text_importance = (
            (1.0, 1.0) if is_article_content else (stats["branch"], stats["text"])
        )
        if element.parent in retained_branches and meets_threshold(
            branch_importance, element in boilerplate
        ):
            retained_branches.add(element)
        if element in retained_branches and meets_threshold(
            text_importance, element in suspect
        ):
            important_elements.add(element)
    return important_elements


def _find_boilerplate_by_markup(
    elements: list[Element],
) -> tuple[set[Element], set[Element]]:
    """Return the elements in branches marked as boilerplate, and the superset whose own text is suspect."""
    boilerplate: set[Element] = set()
    for element in elements:
        # Tag and class names can mislead: a form, or a class such as `has-sidebar`, may wrap the article.
        wraps_article = element.has_headline and 3 * element.chars >= elements[0].chars
        if (
            element.parent in boilerplate
            or element.hint == FURNITURE
            or element.hint == SUSPECT
            and not wraps_article
        ):
            boilerplate.add(element)
    candidates = [element for element in elements if element not in boilerplate]
    content_chars = sum(
        element.own_chars for element in candidates if element.in_content
    )
    other_chars = sum(element.own_chars for element in candidates) - content_chars
    has_content_markup = 2 * content_chars > other_chars or any(
        element.hint == CONTENT and element.has_headline for element in candidates
    )

    def is_suspect(element: Element) -> bool:
        is_menu = element.link_chars >= _MENU_LINK_SHARE * element.own_chars
        if element.in_content:
            return is_menu and element.named and not element.has_headline
        return is_menu or has_content_markup

    return boilerplate, boilerplate.union(filter(is_suspect, candidates))


def _find_peripheral_elements(
    elements: list[Element], main_path: list[Element]
) -> set[Element]:
    """Return the elements outside the article container that are not marked as content.

    The container is the smallest element that holds both the main text and a headline. If it is named or is a
    `section`, siblings with the same label count as part of it.
    """
    container = next((element for element in main_path if element.has_headline), None)
    if container is None:
        return set()
    article_elements = {container}
    include_siblings = container.named or container.label == "section"
    for element in elements:
        if (
            element.parent in article_elements
            or include_siblings
            and (element.parent, element.label) == (container.parent, container.label)
        ):
            article_elements.add(element)
    return {
        element
        for element in elements
        if element not in article_elements and not element.in_content
    }
