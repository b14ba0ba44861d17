"""Executor-side functions of the Jaccard join. Each processes a bounded block of texts, signatures or sets."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebell.llm import ragged
from closebell.llm.similarity.segments import PartitionScheme, Segments, shingle_sets

# Match kinds: the subsets are equal, or become equal after deleting one shingle from the member's or the probe's.
_EQUAL, _MEMBER_LARGER, _PROBE_LARGER = range(3)

# Cost of a candidate that is local or already linked, relative to one whose set must be fetched.
_INTRA_FAMILY_COST = 1e-4

_MAX_MATRIX_CELLS = 1 << 21


def describe_sets(texts: pa.Array, scheme: PartitionScheme, width: int) -> list:
    """Return each text's set fingerprint and size, plus a placement key, segment count and probe count per band."""
    shingles, offsets = shingle_sets(texts, width)
    fingerprints = [
        blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets.tolist())
    ]
    assignments = scheme.place(np.diff(offsets))
    placement_keys = ragged.hash64(
        ragged.sums(shingles, offsets)[assignments.sets], assignments.bands
    ).view(np.int64)
    placements = pa.StructArray.from_arrays(
        [placement_keys, assignments.n_segments, assignments.n_probes],
        ["placement", "n_segments", "n_probes"],
    )
    text_offsets = np.searchsorted(assignments.sets, np.arange(len(offsets)))
    return [fingerprints, np.diff(offsets), ragged.to_lists(placements, text_offsets)]


def list_shingles(texts: pa.Array, width: int) -> list:
    """Return each text's shingle set as an Arrow list."""
    shingles, offsets = shingle_sets(texts, width)
    return [ragged.to_lists(shingles.view(np.int64), offsets)]


def post_segments(
    texts: pa.Array, scheme: PartitionScheme, width: int, n_shards: int
) -> list:
    """Emit the subsets of a block's distinct sets as one row of 32-bit signatures and placement keys per index shard.

    A signature that repeats within the block is already known to be shared. To avoid skew from boilerplate text, only
    its first occurrence in the block is sharded by signature, and the rest are sharded by placement key.
    """
    shingles, offsets = shingle_sets(texts, width)
    set_keys = ragged.sums(shingles, offsets)
    segments = Segments(scheme, shingles, offsets)
    is_distinct = ragged.first_occurrences(set_keys)[segments.set_of]
    signatures = ragged.hash64(segments.signatures[is_distinct])
    assignments = segments.placements
    placement_keys = ragged.hash64(set_keys[assignments.sets], assignments.bands)[
        segments.placement_of[is_distinct]
    ]

    codes = ragged.factorize(signatures)
    is_first = ragged.run_starts(np.maximum.accumulate(codes))
    shards = ragged.hash_to_bucket(
        np.where(is_first, signatures, placement_keys), n_shards
    )
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    shard_starts = np.flatnonzero(ragged.run_starts(shards[order]))
    columns = (
        signatures.astype(np.int32),
        placement_keys.view(np.int64),
        np.bincount(codes)[codes] > 1,
    )
    return [
        shards[order[shard_starts]],
        *(
            ragged.to_lists(column[order], np.append(shard_starts, len(order)))
            for column in columns
        ),
    ]


def count_shared(shard: pa.Table) -> pa.Table:
    """Count each placement's shared signatures within a shard. Hash collisions can only increase a count."""
    signatures, placement_keys, known_shared = (
        shard[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("signatures", "holders", "known_shared")
    )
    codes = ragged.factorize(signatures)
    maybe_shared = known_shared | (np.bincount(codes)[codes] > 1)
    codes = codes[maybe_shared]
    placement_keys = placement_keys[maybe_shared]
    known_shared = known_shared[maybe_shared]
    is_distinct = ragged.first_occurrences(ragged.hash64(placement_keys, codes))
    is_shared = np.bincount(codes, is_distinct) + np.bincount(codes, known_shared) > 1
    placements, n_shared = np.unique(
        placement_keys[is_distinct & is_shared[codes]], return_counts=True
    )
    return pa.table({"placement": placements, "n_shared": n_shared})


class _BlockIndex:
    """Inverted index over a batch of blocks, covering all subsets and, in dense clusters, their deletion neighbours.

    A *posting list* holds the entries of one block for one signature.

    Attributes:
        signatures, block_of, n_whole, n_deleted: Each posting list's signature, block, and subset and neighbour counts.
        whole_lists: The posting list index of each subset.
        deleted_lists, deleted_from: The posting list index and source subset of each one-deletion neighbour.
    """

    def __init__(
        self,
        shingles: pa.Array,
        sizes: pa.Array,
        crowded: pa.Array,
        scheme: PartitionScheme,
    ):
        set_sizes, block_offsets = ragged.from_lists(sizes)
        self.segments = Segments(
            scheme,
            ragged.from_lists(shingles)[0].view(np.uint64),
            ragged.lengths_to_offsets(set_sizes),
        )
        blocks = ragged.parent_indices(np.diff(block_offsets))[self.segments.set_of]
        self.has_neighbours = crowded.to_numpy(zero_copy_only=False)[blocks]
        neighbours, subsets = self.segments.deletions()
        should_index = self.has_neighbours[subsets]
        self.deleted_from = subsets[should_index]

        signatures = np.concatenate(
            [self.segments.signatures, neighbours[should_index]]
        )
        blocks = np.concatenate([blocks, blocks[self.deleted_from]])
        self._keys, first_indices, list_indices = np.unique(
            ragged.hash64(signatures, blocks), return_index=True, return_inverse=True
        )
        self.signatures = signatures[first_indices].view(np.int64)
        self.block_of = blocks[first_indices]
        self.whole_lists, self.deleted_lists = np.split(
            list_indices, [len(self.segments.signatures)]
        )
        self.n_whole = np.bincount(self.whole_lists, minlength=len(first_indices))
        self.n_deleted = np.bincount(self.deleted_lists, minlength=len(first_indices))

    def find(self, signatures: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Look up the posting list index of each (signature, block) pair. Every pair must be in the index."""
        return np.searchsorted(self._keys, ragged.hash64(signatures, blocks))


def list_lengths(
    shingles: pa.Array,
    sizes: pa.Array,
    crowded: pa.Array,
    blocks: pa.Array,
    families: pa.Array,
    scheme: PartitionScheme,
) -> list:
    """Count the whole subsets and the one-deletion neighbours for each block and signature."""
    index = _BlockIndex(shingles, sizes, crowded, scheme)
    id_columns = blocks.take(index.block_of), families.take(index.block_of)
    return [index.signatures, *id_columns, index.n_whole, index.n_deleted]


def choose_probes(
    shingles: pa.Array,
    sizes: pa.Array,
    crowded: pa.Array,
    blocks: pa.Array,
    families: pa.Array,
    nodes: pa.Array,
    shared: pa.Array,
    scheme: PartitionScheme,
) -> list:
    """Allocate each set's probes by posting list length, and return each shared list's probing and member nodes.

    ``shared`` holds, for each block, the global lengths of its posting lists that span multiple families. Lists
    confined to one family are merged into a single row per block, with a null signature.
    """
    index = _BlockIndex(shingles, sizes, crowded, scheme)
    signatures, n_whole, n_deleted, main_families = (
        field.to_numpy() for field in shared.flatten().flatten()
    )
    list_indices = index.find(
        signatures,
        ragged.parent_indices(shared.value_lengths().fill_null(0).to_numpy()),
    )
    index.n_whole[list_indices], index.n_deleted[list_indices] = n_whole, n_deleted
    is_shared, is_main = np.zeros((2, len(index.signatures)), bool)
    is_shared[list_indices] = True
    is_main[list_indices] = (
        main_families == families.to_numpy()[index.block_of[list_indices]]
    )

    whole_lists = index.whole_lists
    deleted_lists = index.deleted_lists
    deleted_from = index.deleted_from
    candidate_cost = np.where(is_shared, 1.0, _INTRA_FAMILY_COST)
    exact_costs = ((index.n_whole - 1) * candidate_cost)[whole_lists]
    near_costs = (index.n_deleted * candidate_cost)[whole_lists]
    near_costs += np.bincount(
        deleted_from, (index.n_whole * candidate_cost)[deleted_lists], len(whole_lists)
    )
    is_exact_probe, is_near_probe = index.segments.allocate(
        exact_costs, np.where(index.has_neighbours, near_costs, np.inf)
    )

    subset_nodes = ragged.from_lists(nodes)[0][index.segments.set_of]
    has_near = index.has_neighbours & (index.n_deleted[whole_lists] > 0)
    has_whole = index.n_whole[deleted_lists] > 0

    def build_entries(
        *specs: tuple[int, np.ndarray, np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(
            [3 * entry_lists[mask] + kind for kind, entry_lists, _, mask in specs]
        )
        node_ids = np.concatenate(
            [entry_nodes[mask] for _, _, entry_nodes, mask in specs]
        )
        order = np.argsort(keys, kind="stable")
        return keys[order], node_ids[order]

    probes = build_entries(
        (_EQUAL, whole_lists, subset_nodes, is_exact_probe & (exact_costs > 0)),
        (_MEMBER_LARGER, whole_lists, subset_nodes, is_near_probe & has_near),
        (
            _PROBE_LARGER,
            deleted_lists,
            subset_nodes[deleted_from],
            is_near_probe[deleted_from] & has_whole,
        ),
    )
    members = build_entries(
        (_EQUAL, whole_lists, subset_nodes, exact_costs > 0),
        (_MEMBER_LARGER, deleted_lists, subset_nodes[deleted_from], has_whole),
        (_PROBE_LARGER, whole_lists, subset_nodes, has_near),
    )

    # A block's unshared posting lists are merged under one negative row key. Only the probed ones are needed.
    keep_member = is_shared[members[0] // 3] | np.isin(members[0], probes[0])
    role_tables = [
        pa.table(
            {
                "row": np.where(
                    is_shared[keys // 3], keys, -1 - index.block_of[keys // 3]
                ),
                "node": node_ids,
            }
        )
        for keys, node_ids in (
            probes,
            (members[0][keep_member], members[1][keep_member]),
        )
    ]
    row_keys = np.union1d(*(table["row"] for table in role_tables))
    is_local = row_keys < 0
    list_indices, kinds = np.divmod(np.maximum(row_keys, 0), 3)
    block_indices = np.where(is_local, -1 - row_keys, index.block_of[list_indices])
    return [
        pa.array(index.signatures[list_indices], mask=is_local),
        kinds,
        blocks.take(block_indices),
        families.take(block_indices),
        is_main[list_indices],
        *(_nodes_by_row(table, row_keys) for table in role_tables),
    ]


def probe_crowds(
    shingles: pa.Array,
    sizes: pa.Array,
    nodes: pa.Array,
    cores: pa.Array,
    tied: pa.Array,
    guests: pa.Array,
    blocks: pa.Array,
    hubs: pa.Array,
    scheme: PartitionScheme,
) -> list:
    """Build the posting lists that let a set not linked to the hub find all its matches in a cluster.

    Each list includes the size of its block's largest set. External nodes (``guests``) only probe and are not indexed,
    since they are compared with each other elsewhere.
    """
    columns = shingles, sizes, nodes, cores
    tokens, probes, members = zip(
        *(
            _cluster_posting_lists(
                *(column[row].values.to_numpy().astype(np.int64) for column in columns),
                is_hub_match,
                scheme
            )
            for row, is_hub_match in enumerate(tied.to_pylist())
        )
    )
    block_indices = ragged.parent_indices(
        np.array([len(block_tokens) for block_tokens in tokens])
    )
    signatures = ragged.hash64(
        np.concatenate(tokens), hubs.to_numpy()[block_indices]
    ).view(np.int64)
    set_sizes, block_offsets = ragged.from_lists(sizes)
    max_set_sizes = np.maximum.reduceat(set_sizes, block_offsets[:-1])[block_indices]
    is_external = guests.to_numpy(zero_copy_only=False)[block_indices]
    probes = pa.concat_arrays(probes)
    members = pc.if_else(
        is_external, pa.scalar([], probes.type), pa.concat_arrays(members)
    )
    keep_list = ~is_external | (probes.value_lengths().to_numpy() > 0)
    output_columns = (
        pa.array(signatures),
        blocks.take(block_indices),
        pa.array(max_set_sizes),
        probes,
        members,
    )
    return [column.filter(keep_list) for column in output_columns]


def _cluster_posting_lists(
    shingles: np.ndarray,
    sizes: np.ndarray,
    nodes: np.ndarray,
    core: np.ndarray,
    is_hub_match: bool,
    scheme: PartitionScheme,
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return the index tokens of one block, with the probing nodes and the member nodes of each token.

    A set is indexed by its size and by its non-core shingles. It probes its non-core shingles, rarest first, up to one
    more than a matching set can lack (prefix filtering). A match with none of them can only overlap on core shingles,
    which bounds its size, so those sizes are probed too.
    """
    is_non_core = ~np.isin(shingles, core)
    non_core = shingles[is_non_core]
    set_indices = ragged.parent_indices(sizes)[is_non_core]
    members = pa.table(
        {
            "row": np.append(non_core, sizes),
            "node": np.append(nodes[set_indices], nodes),
        }
    )

    n_non_core = np.bincount(set_indices, minlength=len(sizes))
    numerator, denominator = scheme.threshold.as_integer_ratio()
    min_match_sizes = -(-sizes * numerator // denominator)
    max_match_sizes = (sizes - n_non_core) * (
        numerator + denominator
    ) // numerator - sizes
    n_sizes = np.maximum(max_match_sizes - min_match_sizes + 1, 0)
    _, codes, counts = np.unique(non_core, return_inverse=True, return_counts=True)
    frequency_order = np.lexsort((counts[codes], set_indices))
    prefix_indices = frequency_order[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(n_non_core)[:-1],
            np.minimum(n_non_core, sizes - min_match_sizes + 1),
        )
    ]
    probes = pa.table(
        {
            "row": np.append(
                non_core[prefix_indices], ragged.concat_ranges(min_match_sizes, n_sizes)
            ),
            "node": np.append(
                nodes[set_indices[prefix_indices]], np.repeat(nodes, n_sizes)
            ),
        }
    )
    if is_hub_match:
        probes = probes.slice(0, 0)
    tokens = np.union1d(probes["row"], members["row"])
    return tokens, _nodes_by_row(probes, tokens), _nodes_by_row(members, tokens)


def _nodes_by_row(entries: pa.Table, row_keys: np.ndarray) -> pa.ListArray:
    entries = (
        entries.group_by(["row", "node"], use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    offsets = np.append(
        np.searchsorted(entries["row"].to_numpy(), row_keys), len(entries)
    )
    return ragged.to_lists(entries["node"].to_numpy(), offsets)


def verify_tiles(
    shingles: pa.Array,
    sizes: pa.Array,
    nodes: pa.Array,
    copies: pa.Array,
    sides: pa.Array,
    scheme: PartitionScheme,
) -> list:
    """Verify the candidates of each tile by exact Jaccard similarity.

    A tile holds sets from two blocks, one per side, or from a single block. Instead of pairs, the output has one row
    per linked set: its node, the first node of its connected component within the tile, and the number of documents
    that it links to in the tile.
    """
    shingles, (sizes, tile_offsets) = ragged.from_lists(shingles)[0], ragged.from_lists(
        sizes
    )
    nodes, copies, sides = (
        ragged.from_lists(column)[0] for column in (nodes, copies, sides)
    )
    set_offsets = ragged.lengths_to_offsets(sizes)
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for start, end in pairwise(tile_offsets.tolist()):
        tile = slice(start, end)
        intersection_sizes = sum(
            chunk @ chunk.T
            for chunk in _incidence_matrix_chunks(
                shingles[set_offsets[start] : set_offsets[end]], sizes[tile]
            )
        )
        intersection_sizes = np.rint(intersection_sizes).astype(np.int64)
        adjacency = scheme.links(
            intersection_sizes, sizes[tile, None] - intersection_sizes + sizes[tile]
        )
        adjacency &= (
            sides[tile, None] != sides[tile]
            if sides[tile].any()
            else ~np.eye(end - start, dtype=bool)
        )
        roots[tile], n_links[tile] = (
            nodes[tile][_connected_components(adjacency)],
            adjacency @ copies[tile],
        )
    return [column[n_links > 0] for column in (nodes, roots, n_links)]


def _incidence_matrix_chunks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in bounded column chunks, omitting shingles unique to one set."""
    codes = ragged.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    keep_entry = is_shared[codes]
    rows = ragged.parent_indices(sizes)[keep_entry]
    columns = (np.cumsum(is_shared) - 1)[codes[keep_entry]]
    n_columns = max(int(is_shared.sum()), 1)
    chunk_width = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros((len(sizes), min(chunk_width, n_columns - start)))
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        np.minimum.at(new_labels, labels, new_labels)
        labels = new_labels[new_labels]
