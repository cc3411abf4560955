"""Extract the main text of web pages using wrapper induction on each host's templates.

1. Parse each page into an outline: its tree with text replaced by hashes. Duplicates count once.
2. Group each host's pages into families that share a trait. A page's traits are its label paths and
   its layout (the set of all its paths), so a template has a family even if optional sections give
   it many layouts. A family's exemplar is the smallest page with its most common layout.
3. Align each outline with its families' exemplars using simple tree matching. For each exemplar
   node, Spark aggregates how many pages have the same text there and how much other prose they have.
   These aggregates form the wrapper: constant nodes are template, and the rest are slots.
4. Align each page with its wrappers, remove the template, and extract the text of the main slots.

All pages contribute, but only per-node aggregates are collected, never all of a host's pages. A page
is matched against at most one exemplar per trait, regardless of how many exemplars its host has.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache, partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
)

from reelmill.llm import html_tree
from reelmill.llm.html_content import extract_article_blocks, mark_boilerplate
from reelmill.llm.html_tree import Node
from reelmill.llm.html_vocabulary import HEADING_TAGS
from reelmill.llm.steps import Columns, keep, map_texts
from reelmill.operators.joins import join_groups

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
_LAYOUT = ["host", "layout"]
_FAMILY = ["host", "family"]
_TRAIT = ["host", "trait"]
_CONSTANT_SHARE, _MIN_PAGES = 0.8, 3


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each page's article, removing menus, notices, ads, comments and other boilerplate.

    ``wrappers`` is the output of ``induce_wrappers`` and is induced from ``pages`` by default. If a
    page's host has no wrapper or its ``url`` is null, only its own markup and text are used.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row. The text has one line
    per block, with entities decoded and whitespace collapsed; ``<br>`` ends a block. It is empty if
    ``html`` is null, empty or all boilerplate. Long and malformed pages are parsed in full, and ties
    between regions go to the first. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty DataFrame.
    """
    outlines = _build_outlines(pages)
    if wrappers is None:
        wrappers = _induce_from_outlines(outlines, _CONSTANT_SHARE, _MIN_PAGES)
    layout_exemplars = _collect_exemplars_by_layout(
        outlines, wrappers, "constant", "prose"
    )
    schema = "page_id long, url string, host string, text binary, layout long"
    with_layouts = map_texts(_with_host(pages), _add_layouts, schema)
    with_exemplars = join_groups(
        with_layouts,
        layout_exemplars,
        _LAYOUT,
        "left",
        spread_by=["page_id", "url"],
        size="copies",
    )
    texts = map_texts(
        with_exemplars, _extract_articles, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def induce_wrappers(
    pages: DataFrame,
    constant_share: float = _CONSTANT_SHARE,
    min_pages: int = _MIN_PAGES,
) -> DataFrame:
    """Materialize a wrapper per ``host`` and ``family`` with at least ``min_pages`` distinct pages.

    A node is constant if at least ``min_pages`` pages have its text at its position, and they make
    up at least ``constant_share`` of the family's pages with that position. A wrapper applies to
    every page on its host that has one of its ``traits``, even if the layout is rare or unseen.
    """
    return _induce_from_outlines(_build_outlines(pages), constant_share, min_pages)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Materialize outlines deduplicated by host, layout and content, with a ``copies`` count."""
    schema = "host string, content binary, layout long, paths array<long>, size int, outline string"
    smallest_page = F.min(struct("size", "outline", "paths"))
    return keep(
        map_texts(_with_host(pages).filter("host != ''"), _outline_pages, schema)
        .groupBy(*_LAYOUT, "content")
        .agg(count("*").alias("copies"), smallest_page.alias("page"))
        .select(*_LAYOUT, "content", "copies", "page.*")
    )


def _induce_from_outlines(
    outlines: DataFrame, constant_share: float, min_pages: int
) -> DataFrame:
    deduplicated = keep(
        outlines.groupBy("host", "content")
        .agg(F.min(struct("size", "outline", "layout", "paths")).alias("page"))
        .select("host", "content", lit(1).alias("copies"), "page.*")
    )
    families = _build_layout_families(deduplicated, min_pages)
    layout_exemplars = _collect_exemplars_by_layout(deduplicated, families)
    joined = join_groups(
        deduplicated, layout_exemplars, _LAYOUT, spread_by=["content"], size="copies"
    )
    partial_counts = map_texts(
        joined.select("host", "exemplars", col("outline").alias("text")),
        _count_nodes,
        "host string, family long, node int, placed long, same long, prose long",
    )
    n_matches = F.sum("same")
    node_stats = partial_counts.groupBy(*_FAMILY, "node").agg(
        (
            (n_matches >= min_pages) & (n_matches >= constant_share * F.sum("placed"))
        ).alias("constant"),
        F.sum("prose").alias("prose"),
    )
    mean_prose = transform("nodes.prose", lambda prose: prose / col("pages"))
    return keep(
        node_stats.groupBy(*_FAMILY)
        .agg(
            sort_array(collect_list(struct("node", "constant", "prose"))).alias("nodes")
        )
        .join(families, _FAMILY)
        .select(*families.columns, "nodes.constant", mean_prose.alias("prose"))
    )


def _build_layout_families(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Materialize each family's ``traits``, ``pages`` count and ``exemplar``."""
    smallest_page = F.min(struct("size", "outline", "paths"))
    layouts = keep(
        outlines.groupBy(*_LAYOUT)
        .agg(count("*").alias("pages"), smallest_page.alias("page"))
        .select(*_LAYOUT, "pages", "page.paths", col("page.outline").alias("exemplar"))
    )
    # The family id is the XOR of its layouts, so traits covering the same pages form one family.
    traits = (
        _explode_traits(layouts, "pages")
        .groupBy(*_TRAIT)
        .agg(
            bit_xor("layout").alias("family"),
            F.max(struct("pages", "layout"))["layout"].alias("layout"),
            F.sum("pages").alias("pages"),
        )
    )
    return keep(
        traits.filter(col("pages") >= min_pages)
        .groupBy(*_FAMILY, "layout", "pages")
        .agg(sort_array(collect_list("trait")).alias("traits"))
        .join(layouts.select(*_LAYOUT, "exemplar"), _LAYOUT)
        .drop("layout")
    )


def _explode_traits(layouts: DataFrame, *columns: str) -> DataFrame:
    trait = explode(array_append("paths", col("layout")))
    return layouts.select(*_LAYOUT, *columns, trait.alias("trait"))


def _collect_exemplars_by_layout(
    outlines: DataFrame, families: DataFrame, *columns: str
) -> DataFrame:
    """Return each layout's ``copies`` count and its ``exemplars``, with family columns, as JSON."""
    layouts = outlines.groupBy(*_LAYOUT, "paths").agg(F.sum("copies").alias("copies"))
    join = partial(join_groups, spread_by=["layout"], size="pages")
    traits = families.select(*_FAMILY, "pages", explode("traits").alias("trait"))
    members = join(_explode_traits(layouts, "copies"), traits, _TRAIT).select(
        *_LAYOUT, "copies", "family"
    )
    exemplars = sort_array(collect_list(struct("exemplar", "families")))
    return keep(
        join(members.distinct(), families, _FAMILY)
        .groupBy(*_LAYOUT, "copies", "exemplar")
        .agg(
            sort_array(collect_list(struct("family", "pages", *columns))).alias(
                "families"
            )
        )
        .groupBy(*_LAYOUT, "copies")
        .agg(to_json(exemplars).alias("exemplars"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        lower(regexp_extract(url, _HOST, 1)).alias("host"),
        col("html").alias("text"),
    )


def _parse_html(html: bytes) -> Node:
    root = html_tree.parse_page(html.decode(errors="replace"))
    mark_boilerplate(root)
    return root


def _hash_layout(paths: dict[Node, int]) -> int:
    return xxhash.xxh3_64_intdigest(repr(sorted({*paths.values()})).encode()) - 2**63


def _add_layouts(block: pa.RecordBatch, pages: list[bytes]) -> Iterator[Columns]:
    yield *block.columns, [
        _hash_layout(html_tree.label_paths(root)) for root in map(_parse_html, pages)
    ]


def _outline_pages(block: pa.RecordBatch, pages: list[bytes]) -> Iterator[Columns]:
    rows = []
    for root in map(_parse_html, pages):
        paths = html_tree.label_paths(root)
        digests = [node.digest for node in paths if node.prose]
        content_hash = xxhash.xxh3_64_digest(repr(digests).encode())
        outline = html_tree.to_outline(root)
        rows.append(
            (
                content_hash,
                _hash_layout(paths),
                sorted({*paths.values()}),
                len(paths),
                outline,
            )
        )
    yield block["host"], *zip(*rows)


def _count_nodes(block: pa.RecordBatch, outlines: list[bytes]) -> Iterator[Columns]:
    by_layout = defaultdict(list)
    by_exemplar = defaultdict(list)
    layout_keys = zip(block["host"].to_pylist(), block["exemplars"].to_pylist())
    for layout_key, outline in zip(layout_keys, outlines):
        by_layout[layout_key].append(outline)
    for (host, exemplars), pages in by_layout.items():
        for entry in json.loads(exemplars):
            families = [family["family"] for family in entry["families"]]
            by_exemplar[host, entry["exemplar"]] += [(page, families) for page in pages]

    rows = []
    for (host, exemplar), pages in by_exemplar.items():
        template = html_tree.from_outline(exemplar)
        family_stats = defaultdict(
            lambda: (Counter(), defaultdict(int), defaultdict(int))
        )
        for outline, families in pages:
            page = html_tree.from_outline(outline)
            page_paths = set(html_tree.label_paths(page).values())
            pairs = html_tree.match_trees(template, page)
            for path_counts, match_counts, prose in (
                family_stats[family] for family in families
            ):
                path_counts.update(page_paths)
                for node, page_node in pairs:
                    match_counts[node] += node.digest == page_node.digest != 0
                    prose[node] += page_node.prose
        paths = html_tree.label_paths(template)
        for family, (path_counts, match_counts, prose) in family_stats.items():
            for index, node in enumerate(html_tree.preorder(template)):
                rows.append(
                    (
                        host,
                        family,
                        index,
                        path_counts[paths[node]],
                        match_counts[node],
                        prose[node],
                    )
                )
    yield list(zip(*rows))


def _extract_articles(block: pa.RecordBatch, pages: list[bytes]) -> Iterator[Columns]:
    texts = [
        "\n".join(
            extract_article_blocks(root, *_apply_wrappers(root, exemplars or "[]"))
        )
        for root, exemplars in zip(
            map(_parse_html, pages), block["exemplars"].to_pylist()
        )
    ]
    yield block["page_id"], block["url"], texts


def _apply_wrappers(root: Node, exemplars: str) -> tuple[set[Node], dict[Node, float]]:
    """Return the page's constant leaves and each node's expected prose in its smallest family."""
    constant_nodes, expected_prose = set(), {}
    headings = {
        node
        for node in html_tree.preorder(root)
        if node.tag in HEADING_TAGS and node.prose
    }
    align = cache(lambda template: html_tree.match_trees(template, root))
    for template, template_constants, variable_prose in _load_templates(exemplars):
        pairs = align(template)
        matched = {
            match
            for node, match in pairs
            if node in template_constants and node.digest == match.digest
        }
        # If pages share a headline and most of their text where a larger family has a slot, they
        # are versions of one article, so the shared text is not template.
        headlines = headings - constant_nodes
        is_versioned = headlines <= matched and not headlines.isdisjoint(expected_prose)
        if (
            is_versioned
            and sum(leaf.prose for leaf in matched - constant_nodes)
            > variable_prose[template]
        ):
            continue
        constant_nodes |= matched
        expected_prose.update((match, variable_prose[node]) for node, match in pairs)
    return constant_nodes, expected_prose


@lru_cache(maxsize=256)
def _load_templates(exemplars: str) -> list[tuple[Node, set[Node], dict[Node, float]]]:
    """Load each family's tree, constant leaves and mean variable prose length per subtree.

    Families are sorted largest first. Those with the same exemplar share one tree instance.
    """
    templates = {}
    for entry in json.loads(exemplars):
        nodes = _parse_exemplar_nodes(entry["exemplar"])
        for family in entry["families"]:
            constant_nodes = {
                node
                for node, is_constant in zip(nodes, family["constant"])
                if is_constant
            }
            constant_prose = {}
            for node in reversed(nodes):
                node_prose = node.prose if node in constant_nodes else 0
                constant_prose[node] = node_prose + sum(
                    constant_prose[child] for child in node.children
                )
            means = zip(nodes, family["prose"])
            variable_prose = {
                node: max(0, mean - constant_prose[node]) for node, mean in means
            }
            templates[family["pages"], family["family"]] = (
                nodes[0],
                constant_nodes,
                variable_prose,
            )
    return [templates[key] for key in sorted(templates, reverse=True)]


@lru_cache(maxsize=256)
def _parse_exemplar_nodes(exemplar: str) -> list[Node]:
    return html_tree.preorder(html_tree.from_outline(exemplar))
