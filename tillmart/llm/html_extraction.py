"""Extract the main text of web pages by wrapper induction.

A host's most frequent DOM tree is its first seed. The host's other trees are aligned to it by simple tree matching, and
are assigned to its layout if the match covers their main text. The most frequent unassigned tree becomes the next seed,
until all trees are assigned. The texts aligned to each seed node are counted across all pages of the layout. Nodes with
nearly constant text are template nodes. The rest are slots, and the wrapper records which of them hold the article.

Pages are parsed in their input partitions, only hashes of their texts are aggregated, and large hosts are salted when
pages are joined to their wrappers. No single task therefore has to hold all pages of a host.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache, partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    length,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tillmart.llm.article_slots import (
    find_article_nodes,
    find_article_prose_nodes,
    filter_body_nodes,
    find_top_container_nodes,
    count_content_chars,
    compute_slot_weights,
    get_signature_blocks,
    find_candidate_containers,
)
from tillmart.llm.columns import apply_text_udf, url_host, with_struct_fields
from tillmart.llm.dom import Page, Shape, parse_page
from tillmart.llm.tree_matching import UNMATCHED, align, has_counterpart
from tillmart.operators.frames import with_optimizer_barrier, union_all
from tillmart.operators.hot_keys import WIDE_ROW_HOT_KEY_THRESHOLD, salted_lookup
from tillmart.sources.workspace import materialize

OUTLINE_SCHEMA = "shape string, places array<int>, story long, texts array<struct<node: int, digest: long, weight: double>>"
ALIGNMENT_SCHEMA = "seed_number int, partners array<int>"
ROLES_SCHEMA = "template array<struct<node: int, digest: long>>, content array<int>"
# Number of candidate seed trees per host in each pass. Affects the number of passes, but not the result.
SEEDS_PER_PASS = 64


def induce_wrappers(pages: DataFrame, min_template_fraction: float = 0.8) -> DataFrame:
    """Learn and materialize one wrapper per ``host`` and ``layout`` with at least two distinct pages.

    Reads ``url`` and ``html``. A wrapper holds the ``seed`` tree as JSON, the indices of its ``content`` nodes, and its
    ``template`` nodes, each with the digest of its most frequent text. A template node has the same text in at least
    two pages, and in at least ``min_template_fraction`` of the pages that have the node. Duplicates and
    near-duplicates count once. Pages without a host are ignored.
    """
    sources = pages.select(
        url_host("url").alias("host"), col("html").alias("text")
    ).where("host != ''")
    outlines = materialize(
        with_struct_fields(sources, apply_text_udf(_extract_outlines, OUTLINE_SCHEMA))
        .drop("text")
        .distinct(),
        "outlines",
    )

    trees = _with_layouts(
        materialize(outlines.groupBy("host", "shape", "places").count(), "shapes")
    )
    seeds = (
        trees.groupBy("host", "layout")
        .agg(
            F.max(when(col("is_seed"), col("shape"))).alias("seed"),
            F.sum("count").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    tree_key = sha2(to_json(struct("host", "shape", "places")), 256)
    alignments = materialize(
        trees.select(tree_key.alias("tree"), "layout", "partners"), "alignments"
    )

    slots = (
        salted_lookup(outlines, tree_key, alignments, "alignment")
        .select(
            "host", "alignment.layout", "story", "alignment.partners", inline("texts")
        )
        .groupBy("host", "layout", "story", expr("partners[node] AS slot"))
        .agg(F.min("digest").alias("digest"), F.max("weight").alias("weight"))
        .where(col("slot") != UNMATCHED)
        .groupBy("host", "layout", "slot", "digest")
        .agg(count("*").alias("pages"), F.max("weight").alias("weight"))
        .groupBy("host", "layout", "slot")
        .agg(
            (
                (F.max("pages") > 1)
                & (F.max("pages") >= min_template_fraction * F.sum("pages"))
            ).alias("constant"),
            F.max(struct("pages", "digest"))["digest"].alias("digest"),
            F.sum(ceil("weight")).alias("weight"),
        )
        .groupBy("host", "layout")
        .agg(
            collect_list(struct("slot", "constant", "digest", "weight")).alias("slots")
        )
    )
    roles = arrow_udf(_assign_node_roles, ROLES_SCHEMA)("seed", "slots")
    return materialize(
        with_struct_fields(seeds.join(slots, ["host", "layout"]), roles).drop("slots"),
        "wrappers",
    )


def with_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. A template node's text is removed
    only if it matches the learned boilerplate. If none of the host's wrappers match, the page serves as its own
    template, with all other text treated as variable. Null html and pages without an article produce an empty string.
    Duplicate rows are preserved.
    """
    sorted_wrappers = sort_array(
        collect_list(struct("layout", "seed", "template", "content"))
    )
    sites = materialize(
        wrappers.groupBy("host").agg(to_json(sorted_wrappers).alias("wrappers")),
        "sites",
    )
    joined = salted_lookup(
        pages, url_host("url"), sites, "text", WIDE_ROW_HOT_KEY_THRESHOLD
    )
    return joined.withColumn(
        "text",
        with_optimizer_barrier(
            arrow_udf(_extract_main_texts, "string")("html", "text.wrappers")
        ),
    )


def _with_layouts(trees: DataFrame) -> DataFrame:
    """Add the ``layout`` of the first seed covering each tree's ``places``, and the node alignment (``partners``)."""
    frequency_window = Window.partitionBy("host").orderBy(
        desc("count"), length("shape"), desc("shape"), "places"
    )
    sorted_trees = sort_array(collect_list(struct("rank", "shape", "places")))
    seed = col("site.seeds")[col("seed_number")]
    is_seed = (seed["shape"] == col("shape")) & (seed["places"] == col("places"))
    assigned_dfs = []
    while not assigned_dfs or not trees.isEmpty():
        candidates = trees.withColumn(
            "rank", row_number().over(frequency_window)
        ).where(f"rank <= {SEEDS_PER_PASS}")
        candidates = candidates.groupBy("host").agg(sorted_trees.alias("trees"))
        selected_seeds = arrow_udf(
            _select_seeds, candidates.schema["trees"].dataType.simpleString()
        )("trees")
        seeds = materialize(
            candidates.select("host", selected_seeds.alias("seeds")), "seeds"
        )
        joined = salted_lookup(
            trees, col("host"), seeds, "site", WIDE_ROW_HOT_KEY_THRESHOLD
        )
        aligned = with_struct_fields(
            joined,
            arrow_udf(_align_to_seeds, ALIGNMENT_SCHEMA)(
                "shape", "places", "site.seeds.shape"
            ),
        )
        layout = col("seed_number") + len(assigned_dfs) * SEEDS_PER_PASS
        aligned = aligned.select(
            *trees.columns, layout.alias("layout"), is_seed.alias("is_seed"), "partners"
        )
        aligned = materialize(aligned, "layouts")
        assigned_dfs.append(aligned.where("layout IS NOT NULL"))
        trees = aligned.where("layout IS NULL").select(trees.columns)
    return union_all(assigned_dfs)


def _load(shape: str) -> Shape:
    return [tuple(node) for node in json.loads(shape)]


def _digest(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts).encode()) >> 1


def _compute_node_digests(page: Page) -> dict[int, int]:
    texts_by_node = defaultdict(list)
    for node, text in page.blocks:
        texts_by_node[node].append(text)
    return {node: _digest(blocks) for node, blocks in texts_by_node.items()}


def _extract_outlines(htmls: pa.Array) -> dict:
    shapes = []
    containers = []
    signatures = []
    texts = []
    for page in map(parse_page, htmls.to_pylist()):
        weights = compute_slot_weights(page, count_content_chars(page))
        signature_blocks = get_signature_blocks(page, weights)
        shapes.append(json.dumps(page.shape))
        containers.append(find_candidate_containers(page.shape, signature_blocks))
        signatures.append(_digest([text for _, text in signature_blocks]))
        texts.append(
            [
                (node, digest, weights.get(node, 0))
                for node, digest in _compute_node_digests(page).items()
            ]
        )
    return {"shape": shapes, "places": containers, "story": signatures, "texts": texts}


def _find_covering_seed(
    shape: Shape, places: list[int], seeds: Iterable[Shape]
) -> tuple[int, list[int]] | None:
    for seed_index, seed in enumerate(seeds):
        alignment = align(shape, seed)
        if all(
            has_counterpart(shape, seed, alignment, container) for container in places
        ):
            return seed_index, alignment
    return None


def _select_seeds(candidates: pa.Array) -> pa.Array:
    seeds_per_host = []
    for trees in candidates.to_pylist():
        seeds, shapes = [], []
        for tree in trees:
            if not _find_covering_seed(
                shape := _load(tree["shape"]), tree["places"], shapes
            ):
                seeds.append(tree)
                shapes.append(shape)
        seeds_per_host.append(seeds)
    fields = [
        ("rank", pa.int32()),
        ("shape", pa.string()),
        ("places", pa.list_(pa.int32())),
    ]
    return pa.array(seeds_per_host, pa.list_(pa.struct(fields)))


def _align_to_seeds(shapes: pa.Array, places: pa.Array, seeds: pa.Array) -> pa.Array:
    matches = [
        _find_covering_seed(_load(shape), containers, map(_load, host_seeds.as_py()))
        or (None, None)
        for shape, containers, host_seeds in zip(
            shapes.to_pylist(), places.to_pylist(), seeds
        )
    ]
    return pa.array(
        matches,
        pa.struct([("seed_number", pa.int32()), ("partners", pa.list_(pa.int32()))]),
    )


def _assign_node_roles(seeds: pa.Array, slots: pa.Array) -> pa.Array:
    templates, contents = [], []
    for seed, slot_stats in zip(map(_load, seeds.to_pylist()), slots.to_pylist()):
        constant_digests = {
            slot["slot"]: slot["digest"] for slot in slot_stats if slot["constant"]
        }
        weights = {slot["slot"]: slot["weight"] for slot in slot_stats}
        templates.append(
            [
                (node, constant_digests[node])
                for node in sorted(
                    constant_digests.keys() - find_article_prose_nodes(seed)
                )
            ]
        )
        contents.append(
            sorted(find_article_nodes(seed, weights, frozenset(constant_digests)))
        )
    template_node_type = pa.struct([("node", pa.int32()), ("digest", pa.int64())])
    columns = [
        pa.array(templates, pa.list_(template_node_type)),
        pa.array(contents, pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays(columns, ["template", "content"])


def _load_wrappers(wrappers: str) -> list[tuple[tuple, dict[int, int], set[int]]]:
    """Deserialize JSON wrappers into (seed, template digests by node, content nodes) tuples."""
    return [
        (
            tuple(_load(wrapper["seed"])),
            {entry["node"]: entry["digest"] for entry in wrapper["template"]},
            set(wrapper["content"]),
        )
        for wrapper in json.loads(wrappers)
    ]


def _find_content_nodes(
    shape: Shape, alignment: list[int], seed_content: set[int]
) -> set[int]:
    """Return the nodes aligned to the seed's content nodes. Unmatched nodes are included if their parent is."""
    content_nodes = set()
    for node, seed_node in enumerate(alignment):
        if seed_node in seed_content or (
            seed_node == UNMATCHED and shape[node][1] in content_nodes
        ):
            content_nodes.add(node)
    return content_nodes


def _select_article_nodes(page: Page, wrappers: list, align_fn: Callable) -> set[int]:
    """Select a page's article nodes using its host's wrappers.

    A wrapper matches if it keeps the page's highest-weight non-template text or identifies it as non-article text.
    The wrapper for the page's own layout takes precedence over other matches. Text that a more frequent layout marks
    as its article is always kept, since the higher-weight text specific to this page may only be supplementary.
    """
    shape = tuple(page.shape)
    digests = _compute_node_digests(page)
    remaining_weights = weights = compute_slot_weights(page, count_content_chars(page))
    containers = (
        find_candidate_containers(shape, get_signature_blocks(page, weights))
        if len(wrappers) > 1
        else []
    )
    known_article_nodes, fallback_nodes = set(), set()
    for seed, template_digests, seed_content in wrappers:
        alignment = align_fn(shape, seed)
        is_covered = partial(has_counterpart, shape, seed, alignment)
        non_template_weights = {
            node: weight
            for node, weight in weights.items()
            if digests[node] != template_digests.get(alignment[node])
        }
        content_nodes, top_nodes = _find_content_nodes(
            shape, alignment, seed_content
        ) & non_template_weights.keys(), find_top_container_nodes(
            shape, non_template_weights
        )
        body_nodes = filter_body_nodes(shape, content_nodes)
        if (content_nodes and not top_nodes) or (
            body_nodes
            and (content_nodes.issuperset(top_nodes) or is_covered(top_nodes[0]))
        ):
            # The main text may be in a node that holds a placeholder on most other pages.
            content_nodes |= {
                node for node in top_nodes if alignment[node] in template_digests
            }
            if all(map(is_covered, containers)):
                return known_article_nodes | content_nodes
            fallback_nodes = fallback_nodes or content_nodes
        elif any(map(is_covered, body_nodes)):
            known_article_nodes = known_article_nodes or content_nodes
        remaining_weights = {
            node: weight
            for node, weight in remaining_weights.items()
            if node in non_template_weights
        }
    weights = (
        remaining_weights if filter_body_nodes(shape, remaining_weights) else weights
    )
    return known_article_nodes | (
        fallback_nodes or find_article_nodes(shape, weights) & weights.keys()
    )


def _extract_main_texts(htmls: pa.Array, sites: pa.Array) -> pa.Array:
    texts = []
    cached_load_wrappers = lru_cache(_load_wrappers)
    cached_align = lru_cache(4096)(align)
    for html, wrappers in zip(htmls, sites):
        page = parse_page(html.as_py() or "")
        article_nodes = _select_article_nodes(
            page, cached_load_wrappers(wrappers.as_py() or "[]"), cached_align
        )
        texts.append(
            "\n\n".join(
                text for node, text in page.blocks if node in article_nodes
            ).encode()
        )
    return pa.array(texts, pa.string())
