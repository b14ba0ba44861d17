"""Exact Jaccard similarity self-join of texts on word n-grams, using partition-based filtering (see `segments`).

1. Texts with identical shingle sets are deduplicated into one *node*.
2. The segment subsets of all sets go into an inverted index. A set that can allocate all its probes to unique subsets
   has no match and is pruned. This resolves most of a corpus without shuffling any text or set.
3. The remaining sets are clustered by similarity and packed into *blocks* of bounded size. In dense clusters, their
   one-deletion neighbourhoods are indexed too. Every set allocates its probes by posting list length.
4. Probes are joined to posting lists per block, and the candidates of a block pair are verified in one matrix *tile*.

Pairs are never materialized. The members of a dense cluster that match its *hub*, the most representative set, form one
*family* that needs no internal comparisons, so even a third of the corpus may be near-duplicates of one text. In a
large cluster, the other members are only compared with those that share a shingle outside the cluster's *core*, or are
small enough to match without one. The same applies to *external nodes* (``is_guest``), the sets outside the cluster
that the index pairs with any member.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import map_blocks, pack_columns, text_of, with_arrow_columns
from closebell.llm.similarity import jaccard_tasks as tasks
from closebell.llm.similarity.segments import PartitionScheme
from closebell.operators.components import connected_components
from closebell.operators.joins import (
    join_group_aggregates,
    salt_bitmask,
    with_group_aggregates,
)
from closebell.workspace import (
    get_broadcast_threshold,
    materialize_and_count,
    materialize_as_table,
)

_SIGNATURES_PER_SHARD = 1 << 20
_LARGE_CLUSTER_SIZE = 8
_POSTING_LIST_SCHEMA = "signature long, kind int, block long, family long, is_main boolean, probes array<long>, members array<long>"
_CLUSTER_POSTING_LIST_SCHEMA = (
    "signature long, block long, largest long, probes array<long>, members array<long>"
)
_ROLES = "probes", "members"

# The `kind` of posting lists within a large cluster, which are not keyed by segment subset.
_KIND_INTRA_CLUSTER = 3

# Approximate number of segments per shingle by which a match may differ, summed over a set's one or two bands.
_SEGMENTS_PER_DIFFERENCE = 2.2

# Number of a set's smallest shingle hashes that vote for its hub.
_N_VOTES = 16

# Target number of shingles per block. Each set counts as at least _MIN_SET_WEIGHT shingles.
_BLOCK_SHINGLES = 1 << 17
_MIN_SET_WEIGHT = 256

# Broadcast up to this many row keys (32 MB) to avoid shuffling the texts.
_MAX_BROADCAST_KEYS = 4_000_000


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
    crowd_size: int = _LARGE_CLUSTER_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    A document's shingle set holds the 64-bit hashes of its distinct ``width``-word n-grams, after ASCII lowercasing. A
    shorter text has a single shingle of all its words. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. A text that is null or has no words has an empty set and no links. Rows with the same id are still
    separate documents, and a null id is linked like any other but is never chosen as a component id.

    Args:
        count_links: Also return ``n_links``, the number of other rows that each row links to. This requires comparing
            the members of a family with each other, at a cost quadratic in the family size.
        crowd_size: Minimum cluster size for using deletion neighbourhoods and families. Only affects performance.
    """
    grouped = _assign_components(
        docs, width, PartitionScheme(threshold), key, text, count_links, crowd_size
    )
    columns = ["doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")]
    return grouped.select(*columns, *(["n_links"] if count_links else []))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each `jaccard_groups` component. Rows without words are always kept."""
    grouped = _assign_components(
        docs,
        width,
        PartitionScheme(threshold),
        key,
        text,
        count_links=False,
        crowd_size=_LARGE_CLUSTER_SIZE,
    )
    is_first = F.col("row_key") == F.col("first.row_key")
    duplicate_keys = materialize_as_table(
        grouped.filter(
            (F.col("n_shingles") > 0) & (~is_first | (F.col("n_copies") > 1))
        )
        .groupBy("row_key")
        .agg(F.bool_or(is_first).alias("stays"), F.count("*").alias("n_rows"))
        .filter(~F.col("stays") | (F.col("n_rows") > 1))
    )
    n_duplicate_keys, n_repeated_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    keyed_rows = pack_columns(docs, row_key=_row_key(key, text))
    deduplicated = _join_on_row_key(
        keyed_rows, duplicate_keys, n_duplicate_keys, "left_anti"
    )
    if n_repeated_keys:
        repeated_rows = _join_on_row_key(
            keyed_rows, duplicate_keys.filter("stays"), n_repeated_keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame,
    width: int,
    scheme: PartitionScheme,
    key: str,
    text: str,
    count_links: bool,
    crowd_size: int,
) -> DataFrame:
    """Return each row's ``row_key`` and set size, with its component's representative row in ``first``."""
    texts = docs.select(
        text_of(text).alias("text"),
        F.col(key).alias("doc_id"),
        _row_key(key, text).alias("row_key"),
    )
    placement_type = "struct<placement: long, n_segments: long, n_probes: long>"
    schema = f"fingerprint binary, n_shingles long, placements array<{placement_type}>"
    fingerprinted = with_arrow_columns(
        texts,
        partial(tasks.describe_sets, scheme=scheme, width=width),
        schema,
        F.col("text"),
    )
    doc_metadata = materialize_as_table(fingerprinted.drop("text"))

    row_identity = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = materialize_as_table(
        doc_metadata.groupBy("fingerprint", "n_shingles", "placements")
        .agg(
            F.min(row_identity).alias("first"),
            F.count("*").alias("n_copies"),
            salt_bitmask("row_key"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    sets = _unresolved_sets(texts, nodes, scheme, width)
    blocks = _pack_blocks(sets, scheme, crowd_size, form_families=not count_links)
    posting_lists = _refine_cluster_lists(
        _build_posting_lists(blocks, scheme), blocks, sets, scheme
    )
    links = materialize_as_table(
        _verify(_candidates_by_tile(posting_lists), sets, scheme)
    )
    hub_links = blocks.filter("is_tied").select(
        F.explode("nodes").alias("node"), F.col("family").alias("root")
    )
    components = connected_components(
        links.select("node", "root").unionByName(hub_links)
    )

    representatives = components.join(nodes.select("node", "first"), "node")
    representatives = with_group_aggregates(
        representatives, ["component"], "node", leader=F.min("first")
    ).select("node", "leader")
    nodes = nodes.join(representatives, "node", "left").withColumn(
        "first", F.nvl("leader", "first")
    )
    if count_links:
        nodes = nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_others")),
            "node",
            "left",
        )
    else:
        nodes = nodes.withColumn("n_others", F.lit(0))

    has_words = F.col("n_shingles") > 0
    groups = nodes.select("fingerprint", "first", "n_copies", "n_others", "salts")
    return join_group_aggregates(
        doc_metadata.drop("placements"), groups, ["fingerprint"], "row_key"
    ).withColumns(
        {
            "first": F.when(has_words, F.col("first")).otherwise(row_identity),
            "n_links": F.when(
                has_words, F.col("n_copies") - 1 + F.nvl("n_others", F.lit(0))
            ).otherwise(0),
        }
    )


def _unresolved_sets(
    texts: DataFrame, nodes: DataFrame, scheme: PartitionScheme, width: int
) -> DataFrame:
    """Return the shingles of the nodes that cannot be pruned because they have fewer unique subsets than probes.

    ``typicality`` is the fraction of a node's subsets that it shares with other nodes.
    """
    segments_per_shingle = _SEGMENTS_PER_DIFFERENCE * float(1 / scheme.threshold - 1)
    n_signatures = (
        nodes.agg(
            F.sum(F.col("n_shingles") * segments_per_shingle + 2 * F.size("placements"))
        ).first()[0]
        or 0
    )
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_signatures / _SIGNATURES_PER_SHARD),
    )
    shared_counts = (
        map_blocks(
            texts.select("text"),
            partial(tasks.post_segments, scheme=scheme, width=width, n_shards=n_shards),
            "shard long, signatures array<int>, holders array<long>, known_shared array<boolean>",
        )
        .groupBy("shard")
        .applyInArrow(tasks.count_shared, "placement long, n_shared long")
        .groupBy("placement")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    unresolved, n_unresolved = materialize_and_count(
        nodes.select("node", "first.row_key", "n_copies", F.inline("placements"))
        .join(shared_counts, "placement")
        .filter(F.col("n_segments") - F.col("n_shared") < F.col("n_probes"))
        .groupBy("node", "row_key", "n_copies")
        .agg(F.min(F.col("n_shared") / F.col("n_segments")).alias("typicality"))
    )
    unresolved_texts = _join_on_row_key(texts, unresolved, n_unresolved, "left_semi")
    unresolved_texts = unresolved_texts.dropDuplicates(["row_key"]).join(
        unresolved, "row_key"
    )
    sets = with_arrow_columns(
        unresolved_texts,
        partial(tasks.list_shingles, width=width),
        "shingles array<long>",
        F.col("text"),
    )
    return materialize_as_table(
        sets.drop("text", "doc_id", "row_key").withColumn("size", F.size("shingles"))
    )


def _pack_blocks(
    sets: DataFrame, scheme: PartitionScheme, crowd_size: int, form_families: bool
) -> DataFrame:
    """Pack sets with the same hub into blocks and return one row per block.

    In a dense cluster, sets that match the hub go into separate blocks, flagged ``is_tied``, whose ``family`` is the
    hub. Every block of a dense cluster with several partitions also uses the hub as its family, and carries the
    cluster's ``core`` for `_refine_cluster_lists`. Any other block is its own family, with a negative id.
    """
    initial_hubs = _partition_hub_nodes(_hubs(sets), crowd_size)
    centres = _cluster_centres(
        initial_hubs.filter(
            F.col("crowded") & F.col("is_large") & F.lit(form_families)
        ),
        sets,
    )
    reassigned = initial_hubs.join(centres.drop("core"), "hub", "left").withColumn(
        "hub", F.nvl("centre", "hub")
    )
    hubs = _partition_hub_nodes(reassigned, crowd_size).drop("size")
    partitions = _collect_sets(
        sets.join(hubs.drop("is_large"), "node"), ["hub", "part", "crowded"]
    )
    hub_sets = (
        hubs.filter(F.col("crowded") & F.lit(form_families))
        .select("hub", "part", "crowded", "is_large")
        .distinct()
        .join(
            sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_set")),
            "hub",
        )
        .join(centres.select(F.col("centre").alias("hub"), "core"), "hub", "left")
    )

    def matches_hub(member: Column) -> Column:
        intersection_size = F.size(F.array_intersect(member.shingles, "hub_set")).cast(
            "long"
        )
        return F.isnotnull("hub_set") & scheme.links(
            intersection_size, member["size"] + F.size("hub_set") - intersection_size
        )

    def select_sets(is_hub_match: bool) -> Column:
        selected = F.filter(
            "sets", lambda _, position: F.col("ties")[position] == is_hub_match
        )
        return F.struct(F.lit(is_hub_match).alias("is_tied"), selected.alias("sets"))

    block_id = F.array_min("sets.node")
    return materialize_as_table(
        partitions.join(hub_sets, ["hub", "part", "crowded"], "left")
        .withColumn("ties", F.transform("sets", matches_hub))
        .select(
            "hub",
            "crowded",
            "is_large",
            "hub_set",
            "core",
            F.inline(F.array(select_sets(True), select_sets(False))),
        )
        .filter(F.size("sets") > 0)
        .select(
            F.flatten("sets.shingles").alias("shingles"),
            F.col("sets.size").alias("sizes"),
            "crowded",
            block_id.alias("block"),
            F.when(F.col("is_tied") | F.col("is_large"), F.col("hub"))
            .otherwise(-1 - block_id)
            .alias("family"),
            F.col("sets.node").alias("nodes"),
            "is_tied",
            F.when(F.col("is_large"), F.nvl("core", "hub_set")).alias("core"),
        )
    )


def _hubs(sets: DataFrame) -> DataFrame:
    """Assign each node a hub by voting: each of its smallest shingles votes for the top-ranked set containing it.

    Sets are ranked by the frequency of their rarest voting shingle. Shingles unique to one set get no vote, as
    otherwise the outliers of a cluster would each become their own hub. A poor choice only affects performance.
    """
    votes = sets.select(
        "node",
        "size",
        "typicality",
        F.explode(F.slice("shingles", 1, _N_VOTES)).alias("shingle"),
    )
    votes = with_group_aggregates(votes, ["shingle"], "node", n_holders=F.count("*"))
    support = F.min("n_holders").over(Window.partitionBy("node")).alias("support")
    votes = materialize_as_table(
        votes.withColumn("rank", F.struct(support, "typicality", "node"))
    )
    votes = with_group_aggregates(votes, ["shingle"], "node", best=F.max("rank"))
    hub = F.mode(F.when(F.col("n_holders") > 1, F.col("best.node")), deterministic=True)
    return materialize_as_table(
        votes.groupBy("node", "size").agg(F.coalesce(hub, "node").alias("hub"))
    )


def _partition_hub_nodes(
    hubs: DataFrame, crowd_size: int = _LARGE_CLUSTER_SIZE
) -> DataFrame:
    """Hash the nodes of each hub into block-sized partitions."""
    hubs = with_group_aggregates(
        hubs, ["hub"], "node", n_alike=F.count("*"), weight=F.sum(_set_weight("size"))
    )
    return materialize_as_table(
        hubs.select(
            "node",
            "size",
            "hub",
            (F.col("n_alike") >= crowd_size).alias("crowded"),
            _part("weight").alias("part"),
            (F.col("weight") > _BLOCK_SHINGLES).alias("is_large"),
        )
    )


def _cluster_centres(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute each cluster's ``core`` and its ``centre``, the member most similar to the core.

    The core holds the shingles found in a majority of the sets in the cluster's first partition. The initial hub is
    only representative in its smallest shingles. The choice of core and centre does not affect the components.
    """
    members = clusters.join(sets.select("node", "shingles"), "node")
    first_partition = with_group_aggregates(
        clusters.filter("part = 0"), ["hub"], "node", n_sets=F.count("*")
    )
    cores = materialize_as_table(
        first_partition.join(sets.select("node", "shingles"), "node")
        .select("hub", "n_sets", F.explode("shingles").alias("shingle"))
        .groupBy("hub", "n_sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("n_sets"))
        .groupBy("hub")
        .agg(F.collect_list("shingle").alias("core"))
    )
    salted_cores = cores.join(clusters.groupBy("hub").agg(salt_bitmask("node")), "hub")
    similarity = F.size(F.array_intersect("shingles", "core")) / (
        F.col("size") + F.size("core")
    )
    centre = F.max_by("node", F.struct(similarity, "node")).alias("centre")
    centres = (
        join_group_aggregates(members, salted_cores, ["hub"], "node")
        .groupBy("hub")
        .agg(centre)
    )
    return materialize_as_table(centres.join(cores, "hub"))


def _build_posting_lists(blocks: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return the probing nodes and the member nodes of each posting list, per block."""
    index_columns = ["shingles", "sizes", "crowded", "block", "family"]
    entries = map_blocks(
        blocks.select(*index_columns),
        partial(tasks.list_lengths, scheme=scheme),
        "signature long, block long, family long, n_whole int, n_deleted int",
        _BLOCK_SHINGLES,
    )
    family = F.col("family")
    n_whole = F.col("n_whole")
    lengths = (
        entries.groupBy("signature")
        .agg(
            F.sum(n_whole).alias("n_whole"),
            F.sum("n_deleted").alias("n_deleted"),
            F.max_by(
                family, F.when(family >= 0, n_whole + F.col("n_deleted")).otherwise(0)
            ).alias("main_family"),
            (F.min(family) < F.max(family)).alias("is_shared"),
            salt_bitmask("block"),
        )
        .filter(F.col("is_shared") & (n_whole > 0))
    )
    shared_lengths = (
        join_group_aggregates(
            entries.select("signature", "block"),
            materialize_as_table(lengths),
            ["signature"],
            "block",
        )
        .groupBy("block")
        .agg(
            F.collect_list(
                F.struct("signature", "n_whole", "n_deleted", "main_family")
            ).alias("shared")
        )
    )
    return materialize_as_table(
        map_blocks(
            blocks.join(shared_lengths, "block", "left").select(
                *index_columns, "nodes", "shared"
            ),
            partial(tasks.choose_probes, scheme=scheme),
            _POSTING_LIST_SCHEMA,
            _BLOCK_SHINGLES,
        )
    )


def _refine_cluster_lists(
    posting_lists: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    scheme: PartitionScheme,
) -> DataFrame:
    """Replace each large cluster's posting lists with more selective ones.

    The new lists are probed by external nodes and by members that do not match the hub. Members share most segments
    with the core, and therefore with each other, so segment-based lists would pair all of the cluster's blocks with
    each other and with any other block containing such a segment. Shingles outside the core are much rarer.
    """
    cluster_blocks = blocks.filter(F.isnotnull("core"))
    clusters = materialize_as_table(
        cluster_blocks.select("family", "core").dropDuplicates(["family"])
    )
    external_nodes = _partition_hub_nodes(
        materialize_as_table(
            _find_external_nodes(posting_lists, clusters).join(
                sets.select("node", "size"), "node"
            )
        )
    )
    partitions = _collect_sets(
        external_nodes.select("node", "hub", "part").join(sets, "node"), ["hub", "part"]
    )
    external_blocks = partitions.join(clusters, F.col("hub") == F.col("family")).select(
        F.flatten("sets.shingles").alias("shingles"),
        F.col("sets.size").alias("sizes"),
        F.col("sets.node").alias("nodes"),
        "core",
        F.lit(False).alias("is_tied"),
        F.lit(True).alias("is_guest"),
        _synthetic_block_id("hub", "part").alias("block"),
        "family",
    )
    combined_blocks = (
        cluster_blocks.withColumn("is_guest", F.lit(False))
        .select(*external_blocks.columns)
        .unionByName(external_blocks)
    )
    cluster_lists = map_blocks(
        combined_blocks,
        partial(tasks.probe_crowds, scheme=scheme),
        _CLUSTER_POSTING_LIST_SCHEMA,
        _BLOCK_SHINGLES,
    )
    return posting_lists.join(clusters, "family", "left_anti").unionByName(
        _repack_cluster_lists(materialize_as_table(cluster_lists), scheme)
    )


def _find_external_nodes(posting_lists: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each cluster's ``hub``, find the nodes outside the cluster that probe a member or are probed by one."""
    cluster_signatures = (
        posting_lists.join(clusters, "family", "left_semi")
        .groupBy("signature", "kind", F.col("family").alias("hub"))
        .agg(*(F.bool_or(F.size(role) > 0).alias(f"has_{role}") for role in _ROLES))
    )
    candidate_nodes = F.array(
        F.when(F.col("has_members"), F.col("probes")),
        F.when(F.col("has_probes"), F.col("members")),
    )
    return (
        posting_lists.join(cluster_signatures, ["signature", "kind"])
        .filter("family <> hub")
        .select(
            "hub", F.explode(F.flatten(F.array_compact(candidate_nodes))).alias("node")
        )
        .distinct()
    )


def _repack_cluster_lists(
    posting_lists: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Repack the sets of each intra-cluster posting list into new blocks, in the schema of `_build_posting_lists`.

    The few sets that share a non-core shingle tend to be in different blocks and would need one tile per pair. After
    repacking they need a single tile. Short lists with the same first node share a block where they fit, since the
    shingles from one edit occur in mostly the same sets. A list that covers much of its original blocks keeps them,
    because one tile there serves all lists.
    """
    nodes = F.array_sort(F.array_union(*_ROLES))
    list_stats = (
        posting_lists.groupBy("signature")
        .agg(
            *(
                F.sum(F.size(role) * _set_weight("largest")).alias(f"weight_of_{role}")
                for role in _ROLES
            ),
            F.sum(F.size(nodes)).alias("n_nodes"),
            F.min(F.array_min(nodes)).alias("first"),
            F.bit_xor(F.xxhash64(nodes)).alias("company"),
            F.count("*").alias("n_blocks"),
            (F.max("largest") * float(1 - scheme.threshold) + 1).alias("lists_per_set"),
            salt_bitmask("block"),
        )
        .filter("weight_of_probes > 0 AND weight_of_members > 0 AND n_nodes > 1")
    )
    role_structs = (
        F.struct(
            F.lit(role).alias("role"),
            F.col(role).alias("nodes"),
            F.col(f"weight_of_{role}").alias("weight"),
        )
        for role in _ROLES
    )
    min_weight, max_weight = (
        func("weight_of_probes", "weight_of_members") for func in (F.least, F.greatest)
    )
    keep_original_blocks = (F.ceil(min_weight / _BLOCK_SHINGLES) - 1) * F.col(
        "lists_per_set"
    ) >= F.col("n_blocks") - 1
    fits_one_block = max_weight <= _BLOCK_SHINGLES
    n_buckets = F.ceil(
        F.sum(F.when(fits_one_block, max_weight)).over(Window.partitionBy("first"))
        / _BLOCK_SHINGLES
    )
    list_stats = materialize_as_table(
        list_stats.withColumn("pack", F.pmod("company", n_buckets))
    )
    block_id = (
        F.when(keep_original_blocks, F.col("block"))
        .when(fits_one_block, _synthetic_block_id("first", "pack"))
        .otherwise(_synthetic_block_id("signature", "role", _part("weight")))
    )
    return materialize_as_table(
        join_group_aggregates(posting_lists, list_stats, ["signature"], "block")
        .select("*", F.inline(F.array(*role_structs)))
        .withColumn("node", F.explode("nodes"))
        .groupBy("signature", block_id.alias("block"))
        .agg(
            *(
                F.collect_list(F.when(F.col("role") == role, F.col("node"))).alias(role)
                for role in _ROLES
            )
        )
        .withColumns(
            {
                "kind": F.lit(_KIND_INTRA_CLUSTER),
                "family": -1 - F.col("block"),
                "is_main": F.lit(False),
            }
        )
    )


def _candidates_by_tile(posting_lists: DataFrame) -> DataFrame:
    """Return the candidate nodes on each side of each tile. A tile is keyed by its ``low`` and ``high`` block ids."""
    family = F.col("family")
    # Probes from a list's main family only join to other families, so that family's blocks are never paired up.
    is_main_join_keys = F.when(F.col("is_main"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    members = posting_lists.filter(F.size("members") > 0).select(
        "signature",
        "kind",
        F.explode(is_main_join_keys).alias("is_main"),
        F.col("block").alias("other"),
        family.alias("other_family"),
        "members",
    )
    probes = posting_lists.filter(F.size("probes") > 0)
    cross_family = (
        probes.drop("members")
        .join(members, ["signature", "kind", "is_main"])
        .filter("family <> other_family")
    )
    has_intra_block_pairs = (
        (family < 0)
        & (F.size("members") > 0)
        & (F.size(F.array_union("probes", "members")) > 1)
    )
    intra_block = probes.filter(has_intra_block_pairs).withColumn(
        "other", F.col("block")
    )

    low = F.least("block", "other")
    high = F.greatest("block", "other")
    sides = F.array(
        *(
            F.struct(
                (F.col(block_col) != low).cast("int").alias("side"),
                F.col(nodes_col).alias("nodes"),
            )
            for block_col, nodes_col in (("block", "probes"), ("other", "members"))
        )
    )
    return (
        cross_family.unionByName(intra_block, allowMissingColumns=True)
        .select(low.alias("low"), high.alias("high"), F.inline(sides))
        .groupBy("low", "high", "side")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("low", "high", "side", F.explode("nodes").alias("node"))
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    tiles = _collect_sets(candidates.join(sets, "node"), ["low", "high"])
    shingles = F.flatten("sets.shingles").alias("shingles")
    return map_blocks(
        tiles.select(shingles, "sets.size", "sets.node", "sets.n_copies", "sets.side"),
        partial(tasks.verify_tiles, scheme=scheme),
        "node long, root long, n_links long",
        _BLOCK_SHINGLES,
    )


def _collect_sets(sets: DataFrame, group_keys: list[str]) -> DataFrame:
    """Collect the sets of each group into one array, sorted by node. Groups must be of bounded size."""
    fields = [
        "node",
        *(name for name in sets.columns if name not in ("node", *group_keys)),
    ]
    grouped = sets.repartition(*group_keys).groupBy(*group_keys)
    return grouped.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("sets"))


def _set_weight(size: str) -> Column:
    return F.greatest(size, F.lit(_MIN_SET_WEIGHT))


def _part(weight: str) -> Column:
    """Return a node's hash partition within its group, given the column holding the group's total weight."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(weight) / _BLOCK_SHINGLES))


def _synthetic_block_id(*columns: Column | str) -> Column:
    """Hash the columns into a non-negative id, for a block whose nodes are also in others and so can't identify it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), text_of(text))


def _join_on_row_key(
    df: DataFrame, keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    keys = keys.select("row_key")
    can_broadcast = (
        n_keys <= _MAX_BROADCAST_KEYS and get_broadcast_threshold(df.sparkSession) >= 0
    )
    return df.join(F.broadcast(keys) if can_broadcast else keys, "row_key", how)
