"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are assigned to groups of bounded size, and the matrix records which tokens occur in each group. The
overlap with a group's token union is an upper bound on the overlap with any of its members, so groups whose bound is
too low are pruned. See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Order tokens by ascending frequency. Linked sets (those that meet the similarity threshold) must share several of
   their rarest tokens (the prefix filter of Wang, Li and Feng, 2012), so only those columns of the matrix are
   shuffled, which excludes boilerplate.
3. Prune sets that share too few rare tokens to have a link. Group the rest by their anchor, the most widely shared of
   their rare tokens, and split oversized groups.
4. Join on the rare tokens to generate candidate group pairs. Filter each pair again by bounding each set against the
   full token unions, then verify the remaining candidates exactly. Comparisons emit star graphs rather than all
   pairs, and these are merged into connected components.

Token order and grouping affect only performance, never which links are found.
A family is a large cluster of near-duplicates whose groups are never compared with each other. When links are counted,
a family is a clique, whose links are inferred from a lower bound. Deduplication needs only the components, so there
any sets known to be connected form a family. An anchor is hot if its sets need more than one group. Any of its sets
that belong to no family are compared with all of its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablescribe.functions.expressions import integer_divide
from tablescribe.llm.columns import broadcast_if_small, unique_column_name
from tablescribe.llm.shingles import build_shingle_sets
from tablescribe.llm.token_groups import (
    CLUSTER_MEMBERS_SCHEMA,
    GROUP_MEMBERS,
    GROUP_TOKENS,
    LINKED_SETS_SCHEMA,
    PACKED_GROUP_TYPE,
    clique_members,
    compare_groups,
    group_cores,
    pack_groups,
)
from tablescribe.llm.workers import (
    tree_aggregate_texts,
    build_list_array,
    map_texts,
    broadcast_worker_singleton,
)
from tablescribe.operators.components import connected_components
from tablescribe.session import staged

# Extra prefix length beyond the minimum, as a percentage of set size. Linked sets must share that many prefix tokens.
_MARGIN_PERCENT = 3
# Number of a hot anchor's groups that are compared with the same parent group in the initial tree pass.
_FAN_OUT = 16
_SIGNATURE_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("rare", pa.list_(pa.int64()))]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are linked when the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent`` percent. Token frequencies are estimated with a sketch of ``2**sketch_bits`` buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_bits: int = 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 per cent."
            )

    def rare_tokens(self, size: int) -> int:
        """Return the prefix length: the number of rarest tokens to index for a set of this size."""
        return min(
            size,
            size
            - (self.percent * size + 99) // 100
            + (_MARGIN_PERCENT * size + 99) // 100,
        )

    def rare_overlap(self, size: Column) -> Column:
        """Return the minimum number of prefix tokens that a set of this size shares with any linked set."""
        return integer_divide(
            _MARGIN_PERCENT * integer_divide(self.percent * size + 99, 100) + 99, 100
        )


# Takes the texts and the candidate sets, some of which have a hot anchor, and returns ``LINKED_SETS_SCHEMA`` rows.
LinkSearch = Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (count of other linked rows) per document.

    The component id is the smallest ``doc_id`` in the document's connected component, including its own. Texts that
    are null or contain no words have no links. Rows with a null id have no links and a null component id. Duplicate
    rows count as links and collapse into one output row, while rows with the same id but different text are reported
    separately. Other columns are ignored.
    """
    clusters = _compute_clusters(docs, similarity, _find_all_links)
    return clusters.select(
        "node.doc_id", "n_shingles", col("root.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, unchanged. Rows with a null id are always kept.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON.
    """
    clusters = _compute_clusters(docs, similarity, _find_spanning_links).filter(
        col("node.doc_id").isNotNull()
    )
    join_key = unique_column_name(docs, "_key")
    flagged_keys = clusters.select(
        col("node").alias(join_key),
        (col("root") == col("node")).alias("stays"),
        "copies",
    )
    duplicate_keys = staged(
        flagged_keys.filter(~col("stays") | (col("copies") > 1)), "surplus"
    )
    keyed_docs = docs.withColumn(join_key, struct(*_row_key()))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
    ).drop(join_key)
    tied_keys = duplicate_keys.filter("stays").select(join_key)
    if tied_keys.isEmpty():
        return unique_docs
    row_structs = docs.select(
        struct(*_row_key()).alias(join_key), struct("*").alias("row")
    )
    tied_rows = row_structs.join(broadcast_if_small(tied_keys), join_key, "left_semi")
    return unique_docs.union(
        tied_rows.groupBy(join_key)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, find_links: LinkSearch
) -> DataFrame:
    """Return each distinct row's key as ``node``, the smallest key in its component as ``root``, and its counts."""
    texts = docs.select(*_row_key(), "text")
    rows, sets = _deduplicate_rows_and_sets(_compute_signatures(texts, similarity))
    linked_sets = _find_linked_sets(
        texts, _find_candidate_sets(sets, similarity), similarity, find_links
    )
    return rows.join(
        staged(_summarize_duplicate_sets(sets, linked_sets), "related"),
        "digest",
        "left",
    ).select(
        "node",
        "copies",
        col("size").alias("n_shingles"),
        coalesce("root", "node").alias("root"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ]


def _node_key(doc_id: str = "doc_id", text_hash: str = "text_hash") -> Column:
    return struct(col(doc_id).alias("doc_id"), col(text_hash).alias("text_hash"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key with the ``size``, 128-bit ``digest`` and ``rare`` tokens of its shingle set."""
    mask = 2**similarity.sketch_bits - 1

    def count_tokens(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(mask + 1, np.uint32)
        for batch in batches:
            np.add.at(
                counts,
                build_shingle_sets(batch, similarity.shingle_words).tokens & mask,
                np.uint32(1),
            )
        return counts

    get_sketch = broadcast_worker_singleton(
        texts.sparkSession,
        partial(np.asarray, tree_aggregate_texts(texts, count_tokens, np.add)),
    )

    def build_signatures(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        # Tokens are sorted within each set, so position breaks frequency ties consistently across sets.
        sort_keys = get_sketch().take(sets.tokens & mask).astype(
            np.int64
        ) << 31 | np.arange(len(sets.tokens))
        prefixes = [
            np.sort(keys)[: similarity.rare_tokens(len(keys))]
            for keys in sets.each(sort_keys)
        ]
        rare_tokens = build_list_array(
            sets.tokens[np.concatenate(prefixes) & (2**31 - 1)],
            np.array([len(keys) for keys in prefixes]),
        )
        digests = pa.array([xxhash.xxh3_128_digest(tokens) for tokens in sets.each()])
        return pa.StructArray.from_arrays(
            [np.diff(sets.bounds), digests, rare_tokens], fields=list(_SIGNATURE_TYPE)
        )

    signatures = texts.select(
        "doc_id",
        "text_hash",
        map_texts("text", build_signatures, _SIGNATURE_TYPE).alias("signature"),
    )
    return signatures.select("doc_id", "text_hash", "signature.*")


def _deduplicate_rows_and_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows and the distinct sets, each with a ``copies`` count and its smallest key as ``node``.

    A single aggregation produces both, so the rare tokens are shuffled and stored only once, with the sets. The
    compact surrogate ``set_key`` is stable because the table is materialized. Rows that cannot have links get a null
    digest.
    """
    digest = when(col("doc_id").isNotNull() & (col("size") > 0), col("digest"))
    exploded = signatures.withColumn("digest", digest).withColumn(
        "row", explode(array(_node_key(), lit(None)))
    )
    is_set = col("row").isNull()
    aggregated = exploded.groupBy("digest", "size", "row").agg(
        F.min(_node_key()).alias("node"),
        count("*").alias("copies"),
        F.first(when(is_set, col("rare"))).alias("rare"),
    )
    flagged = aggregated.withColumns(
        {"is_set": is_set, "set_key": monotonically_increasing_id()}
    )
    materialized = staged(flagged.drop("row"), "sets")
    return materialized.filter("NOT is_set"), materialized.filter(
        "is_set AND digest IS NOT NULL"
    )


def _find_candidate_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that pass the prefix filter, with their shared ``tokens`` and the most frequent as ``anchor``."""
    postings = sets.select("set_key", explode("rare").alias("token"))
    shared_tokens = staged(
        postings.groupBy("token").count().filter(col("count") > 1), "shared-tokens"
    )
    by_set = postings.join(shared_tokens, "token").groupBy("set_key")
    tokens_per_set = by_set.agg(
        collect_list("token").alias("tokens"),
        F.max(struct("count", "token")).alias("anchor"),
    )
    linkable = tokens_per_set.join(
        sets.select("set_key", "node", "copies", "size"), "set_key"
    )
    linkable = linkable.filter(F.size("tokens") >= similarity.rare_overlap(col("size")))
    columns = [
        "node.*",
        "copies",
        "size",
        "tokens",
        col("anchor.token").alias("anchor"),
    ]
    return staged(linkable.select(*columns), "linkable")


def _find_linked_sets(
    texts: DataFrame,
    linkable: DataFrame,
    similarity: SimilarityConfig,
    find_links: LinkSearch,
) -> DataFrame:
    """Return ``LINKED_SETS_SCHEMA`` rows. Without hot anchors there are no families, so ``find_links`` is skipped."""
    members = _assign_groups(linkable)
    if _filter_hot_anchor_members(members).isEmpty():
        return _find_links_by_comparison(
            texts, members.withColumn("family", lit(None).cast("long")), similarity
        )
    return find_links(
        texts,
        _reassign_to_hot_anchors(linkable, _filter_hot_anchor_members(members)),
        similarity,
    )


def _reassign_to_hot_anchors(linkable: DataFrame, hot_members: DataFrame) -> DataFrame:
    """Reassign each set to the hot anchor whose members most often contain the set's current anchor, if any do.

    This lets a near-duplicate join its family even if an edit removed the anchor token that the others share.
    """
    by_anchor_pair = hot_members.select(
        col("anchor").alias("crowd"), explode("tokens").alias("anchor")
    ).groupBy("anchor", "crowd")
    best_hot_anchors = (
        by_anchor_pair.count()
        .groupBy("anchor")
        .agg(F.max(struct("count", "crowd"))["crowd"].alias("crowd"))
    )
    anchor_mapping = staged(
        best_hot_anchors.join(
            linkable.select("anchor").distinct(), "anchor", "left_semi"
        ),
        "moves",
    )
    with_hot_anchor = linkable.join(
        broadcast_if_small(anchor_mapping), "anchor", "left"
    )
    return with_hot_anchor.withColumn("anchor", coalesce("crowd", "anchor")).drop(
        "crowd"
    )


def _find_all_links(
    texts: DataFrame, linkable: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count every link exactly once, using totals between the groups of a clique and direct comparison elsewhere."""
    members = _regroup_by_family(
        linkable,
        _find_cliques(
            texts, _filter_hot_anchor_members(_assign_groups(linkable)), similarity
        ),
    )
    return _find_links_by_comparison(texts, members, similarity).union(
        _infer_clique_links(members)
    )


def _find_cliques(
    texts: DataFrame, hot_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the key and ``family`` of sets close enough to their hot anchor's core to guarantee pairwise links.

    Any core yields a valid clique, so it is computed from one of the anchor's groups and replicated to the others.
    """
    groups = _materialize_groups(texts, hot_members, similarity)
    family_groups = hot_members.select(
        xxhash64("anchor").alias("family"), "group"
    ).distinct()
    seed_groups = groups.join(
        family_groups.groupBy("family").agg(F.min("group").alias("group")), "group"
    )
    cores = seed_groups.select(
        "family", arrow_udf(group_cores, "binary")("packed").alias("core")
    )
    groups_with_core = groups.join(
        family_groups.join(cores, "family").hint("shuffle_hash"), "group"
    ).select("family", "core", "packed")
    return staged(
        groups_with_core.mapInArrow(
            partial(clique_members, percent=similarity.percent), CLUSTER_MEMBERS_SCHEMA
        ),
        "cliques",
    )


def _infer_clique_links(members: DataFrame) -> DataFrame:
    """Link each set in a clique to all documents in the clique's other groups."""
    clique_sets = members.filter(col("family").isNotNull())
    groups = clique_sets.groupBy("family", "group").agg(
        F.sum("copies").alias("own"), F.min(_node_key()).alias("first")
    )
    cliques = groups.groupBy("family").agg(
        F.sum("own").alias("total"), F.min("first").alias("root")
    )
    cross_group_links = groups.join(cliques, "family").selectExpr(
        "group", "root", "total - own AS links"
    )
    return clique_sets.join(cross_group_links, "group").selectExpr(
        "doc_id",
        "text_hash",
        "root.doc_id AS root_id",
        "root.text_hash AS root_hash",
        "links",
    )


def _find_spanning_links(
    texts: DataFrame, linkable: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full graph.

    The groups of each hot anchor are first compared along the edges of a tree. Each resulting component that needs
    more than one group becomes a family.
    """
    hot_members = _filter_hot_anchor_members(_assign_groups(linkable))
    parent_group = xxhash64("anchor", integer_divide(col("part") - 1, _FAN_OUT))
    tree_edges = (
        hot_members.filter("part > 0")
        .select("group", parent_group)
        .distinct()
        .toDF("left_group", "right_group")
    )
    tree_links = _compare_groups(texts, hot_members, tree_edges, similarity)
    return tree_links.union(
        _find_links_by_comparison(
            texts,
            _regroup_by_family(
                linkable, _find_oversized_components(linkable, tree_links)
            ),
            similarity,
        )
    )


def _find_oversized_components(
    linkable: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    """Return the key and ``family`` of each set whose current component is too large for one group."""
    nodes = (
        _find_component_roots(linked_sets)
        .select(inline(array("node", "root")), xxhash64("root").alias("family"))
        .distinct()
    )
    nodes_with_size = nodes.join(linkable, ["doc_id", "text_hash"])
    return staged(
        nodes.join(_find_hot_keys(nodes_with_size, "family"), "family", "left_semi"),
        "families",
    )


def _find_hot_keys(sets: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values whose sets exceed one group's capacity, with the number of ``parts`` they need."""
    load = F.sum(greatest(col("size") / GROUP_TOKENS, lit(1 / GROUP_MEMBERS)))
    return broadcast_if_small(
        staged(
            sets.groupBy(key).agg(ceil(load).alias("parts")).filter("parts > 1"),
            "crowded",
        )
    )


def _assign_groups(linkable: DataFrame) -> DataFrame:
    """Assign each set a ``group`` by anchor, salting hot anchors with a ``part`` number."""
    with_part_counts = linkable.join(
        _find_hot_keys(linkable, "anchor"), "anchor", "left"
    )
    salted = with_part_counts.withColumn(
        "part", pmod(xxhash64("doc_id", "text_hash"), "parts")
    )
    return salted.withColumn("group", xxhash64("anchor", "part"))


def _filter_hot_anchor_members(members: DataFrame) -> DataFrame:
    return members.filter(col("part").isNotNull())


def _regroup_by_family(linkable: DataFrame, families: DataFrame) -> DataFrame:
    """Assign each set its ``family``, if any, and a ``group``. Each family gets dedicated groups."""
    with_family = linkable.join(
        broadcast_if_small(families), ["doc_id", "text_hash"], "left"
    )
    return _assign_groups(
        with_family.withColumn("anchor", coalesce("family", "anchor"))
    )


def _find_links_by_comparison(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find every link once, excluding links between two groups of the same family."""
    return _compare_groups(
        texts, members, _find_candidate_group_pairs(members, similarity), similarity
    )


def _compare_groups(
    texts: DataFrame, members: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the sets within each group and across each of the ``pairs`` of groups."""
    comparisons = _comparisons(_materialize_groups(texts, members, similarity), pairs)
    return staged(
        comparisons.mapInArrow(
            partial(compare_groups, percent=similarity.percent), LINKED_SETS_SCHEMA
        ),
        "links",
    )


def _materialize_groups(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each group with its full shingle sets and their union, recomputed from its members' texts."""

    def serialize_shingle_sets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                tokens.tobytes()
                for tokens in build_shingle_sets(batch, similarity.shingle_words).each()
            ]
        )

    join_keys = ["doc_id", "text_hash"]
    member_texts = texts.join(
        broadcast_if_small(members.select(*join_keys, "copies", "group")), join_keys
    )
    member = struct(
        *join_keys,
        "copies",
        map_texts("text", serialize_shingle_sets, pa.binary()).alias("tokens"),
    )
    sets_per_group = (
        member_texts.select("group", member.alias("set"))
        .groupBy("group")
        .agg(collect_set("set").alias("sets"))
    )
    packed = arrow_udf(pack_groups, PACKED_GROUP_TYPE)("sets")
    return staged(
        sets_per_group.select(
            "group", F.size("sets").alias("n_sets"), packed.alias("packed")
        ),
        "groups",
    )


def _find_candidate_group_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the group pairs that pass the prefix and set size filters.

    The left group is shuffled to the right one, so the group with fewer members on the shared tokens goes on the left.
    """
    left, right = col("one"), col("other")
    larger_min_size = greatest(left["least"], right["least"])
    passes_size_filter = (
        100 * least(left["most"], right["most"]) >= similarity.percent * larger_min_size
    )
    by_pair = (
        _join_cells_on_token(members)
        .filter(passes_size_filter)
        .groupBy(left["group"], right["group"])
    )
    group_loads = (
        struct(F.sum(side["holders"]).alias("load"), side["group"].alias("group"))
        for side in (left, right)
    )
    passes_prefix_filter = count("*") >= similarity.rare_overlap(F.min(larger_min_size))
    pairs = by_pair.agg(
        sort_array(array(*group_loads))["group"].alias("ends"),
        passes_prefix_filter.alias("qualifies"),
    )
    return pairs.filter("qualifies").selectExpr(
        "ends[0] AS left_group", "ends[1] AS right_group"
    )


def _join_cells_on_token(members: DataFrame) -> DataFrame:
    """Self-join the matrix cells on token, excluding same-family pairs. Each pair is ordered as ``one`` < ``other``.

    The cells of a token's largest family appear on only one side of the join, so their pairs are never generated.
    """

    def equal_and_not_null(first: Column, second: Column) -> Column:
        return coalesce(first == second, lit(False))

    cells = members.select(explode("tokens").alias("token"), "group", "family", "size")
    cell_stats = (
        count("*").alias("holders"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    by_cell = cells.groupBy("token", "group", "family")
    matrix = by_cell.agg(struct("group", "family", *cell_stats)).drop("group", "family")
    by_token = cells.filter(col("family").isNotNull()).groupBy("token")
    largest_families = by_token.agg(mode("family", deterministic=True).alias("largest"))
    left = col("one")
    right = col("other")
    largest_family = col("largest")
    left_cells = (
        matrix.toDF("token", "one")
        .join(largest_families, "token", "left")
        .filter(~equal_and_not_null(left["family"], largest_family))
    )
    is_cross_family_pair = (left["group"] < right["group"]) & ~equal_and_not_null(
        left["family"], right["family"]
    )
    cell_pairs = left_cells.join(matrix.toDF("token", "other"), "token").filter(
        is_cross_family_pair | equal_and_not_null(right["family"], largest_family)
    )
    return cell_pairs.select(
        least(left, right).alias("one"), greatest(left, right).alias("other")
    )


def _comparisons(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one comparison row per group pair, plus one with a null ``right`` for each group with multiple sets."""
    # Repartition explicitly: pairs are tiny but expensive to process, and Spark sizes tasks by bytes alone.
    pairs = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism)
    for side in ("left", "right"):
        pairs = pairs.join(
            groups.select("group", "packed").toDF(f"{side}_group", side),
            f"{side}_group",
        )
    self_comparisons = groups.filter("n_sets > 1").select(col("packed").alias("left"))
    return pairs.select("left", "right").unionByName(
        self_comparisons, allowMissingColumns=True
    )


def _find_component_roots(linked_sets: DataFrame) -> DataFrame:
    return connected_components(
        linked_sets.select(
            _node_key().alias("node"), _node_key("root_id", "root_hash").alias("root")
        )
    )


def _summarize_duplicate_sets(sets: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Return the ``digest``, component ``root`` and per-row ``n_links`` of each set that has duplicates or links."""
    links_and_roots = linked_sets.select(
        _node_key().alias("node"), "links"
    ).unionByName(_find_component_roots(linked_sets), allowMissingColumns=True)
    set_stats = links_and_roots.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    joined = sets.select("digest", "node", "copies").join(set_stats, "node", "left")
    summary = joined.select(
        "digest", coalesce("root", "node").alias("root"), n_links.alias("n_links")
    )
    return summary.filter("n_links > 0")
