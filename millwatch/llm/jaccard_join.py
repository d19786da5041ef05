"""Cluster near duplicates with an exact Jaccard similarity join on word shingles.

See `segments` for the signature scheme. The join has four steps, none of which drops a true match:

1. Filter. A set with enough unique segments has a zero-cost allocation and so cannot match. Only
   the remaining sets are candidates, and identical sets are deduplicated.
2. Index. Subsets and their one-deletion neighbours are counted, and each set probes the posting
   lists selected by its cheapest allocation.
3. Star clustering. Each set is verified against the most central set in its posting lists. This
   resolves a cluster of nearly identical sets, however large, with one comparison per member.
4. Block verification. Posting lists that still span several stars are verified one block pair
   (tile) at a time, skipping sets that are already known to be connected.

Aggregates are materialized before being joined back, since only then can Spark split a skewed key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.arrays import Ragged, find, lookup_sorted, mix64, run_offsets
from millwatch.llm.corpus import prepare_for_udf, deduplicate_by_id, count_text_bytes
from millwatch.llm.exchange import Repeats, make_entry_dtype, per_group, records
from millwatch.llm.segments import BandAssignments, shingle_sets
from millwatch.llm.words import chunk_bounds, rechunk_batches
from millwatch.operators.components import find_connected_components
from millwatch.operators.frames import aggregate, broadcast_if_small, derive
from millwatch.operators.ordering import add_global_row_number
from millwatch.storage.scratch import Stage, materialize, staging_area

_TEXT_BYTES_PER_SUBSET = 10
_CHUNK_SHINGLES = 250_000

# Shorter posting lists all get the same cost, which avoids shuffling their lengths back.
_LONG_LIST_THRESHOLD = 4

_FILTER_ENTRY_DTYPE = make_entry_dtype(doc_id="i8", depth="i1", size="i8", spare="i8")
_COUNT_ENTRY_DTYPE = make_entry_dtype(doc_id="i8")
_POSTING_DTYPE = make_entry_dtype(doc_id="i8", probes="?", centrality="f4")


def _iter_set_chunks(batches):
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for start, stop in chunk_bounds(sizes, _CHUNK_SHINGLES):
            values, offsets = Ragged.from_arrow(batch["shingles"][start:stop])
            yield batch[start:stop], Ragged(values.view(np.uint64), offsets)


def _compute_signatures(
    bands: BandAssignments, repeats: Repeats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, band assignment index and shingle count of all subsets, then deletions."""
    segment_idx = bands.segments.owners
    segment_sizes = bands.segments.lengths
    return (
        repeats.short_keys(np.concatenate([bands.subsets(), bands.deletions()])),
        np.concatenate([bands.visit_of_segment, bands.visit_of_segment[segment_idx]]),
        np.concatenate([segment_sizes, segment_sizes[segment_idx] - 1]),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingle sets reach `percent` Jaccard similarity.

    A task verifies two blocks at a time, each with at most `block_sets` sets and about
    `block_shingles` shingles. Shingles are compared by 64-bit hashes. The result is exact at any
    threshold, but at 50 percent or less the signatures are not selective enough for large tables.
    """

    width: int = 5
    percent: int = 75
    block_sets: int = 512
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

        `component_id` is the smallest id in the connected component, and `class_id` is the smallest
        id with an identical shingle set. A text shorter than `width` words yields one shingle. A
        text that is null or has no words yields none and matches nothing. Ids are made unique by
        `deduplicate_by_id`. Other columns are ignored.
        """
        texts = prepare_for_udf(
            deduplicate_by_id(documents.selectExpr("bigint(doc_id) doc_id", "text"))
        )
        with staging_area(documents.sparkSession) as stage:
            screened = stage(self._screen(texts))
            candidate_ids = broadcast_if_small(
                screened.where("suspect").select("doc_id")
            )
            sets = stage(self._sets(texts.join(candidate_ids, "doc_id")))
            class_ids = stage(
                aggregate(sets, ["digest", "check"], class_id="min(doc_id)")
            )
            classes = stage(
                sets.join(class_ids, ["digest", "check"]).select("doc_id", "class_id")
            )
            canonical_ids = broadcast_if_small(
                classes.where("doc_id = class_id").select("doc_id")
            )
            roots = find_connected_components(
                self._links(sets.join(canonical_ids, "doc_id"), stage)
            )

            components = classes.join(
                roots.toDF("class_id", "root"), "class_id", "left"
            )
            return materialize(
                screened.join(components, "doc_id", "left").selectExpr(
                    "doc_id",
                    "size AS n_shingles",
                    "coalesce(root, class_id, doc_id) AS component_id",
                    "coalesce(class_id, doc_id) AS class_id",
                )
            )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each near-duplicate cluster, unchanged."""
        duplicate_ids = (
            self.groups(documents).where("component_id < doc_id").select("doc_id")
        )
        docs = deduplicate_by_id(documents)
        duplicate_ids = broadcast_if_small(duplicate_ids)
        return docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )

    def _screen(self, texts: DataFrame) -> DataFrame:
        """Return each document's shingle set `size` and whether it is a candidate (`suspect`)."""
        estimated_entries = count_text_bytes(texts) // _TEXT_BYTES_PER_SUBSET
        repeats = Repeats.sized_for(texts.sparkSession, estimated_entries)
        shared = repeats.find(
            texts, partial(self._emit_subsets, repeats), _FILTER_ENTRY_DTYPE
        )
        per_band = aggregate(
            shared,
            ["doc_id", "depth"],
            size="max(size)",
            suspect="count(*) - 1 > sum(spare)",
        )
        return aggregate(
            per_band, ["doc_id"], size="max(size)", suspect="any(suspect AND size > 0)"
        )

    def _emit_subsets(self, repeats: Repeats, batches):
        """Yield an entry per non-empty subset, plus a sentinel entry per band assignment.

        Sentinels always pass the duplicate filter and carry the number of surplus segments.
        """
        for chunk in rechunk_batches(batches):
            sets = shingle_sets(chunk["text"], self.width)
            bands = BandAssignments(sets, self.percent)
            ids = chunk["doc_id"].to_numpy()[bands.owner]
            non_empty = bands.segments.lengths > 0
            assignment_idx = np.concatenate(
                [np.arange(len(ids)), bands.visit_of_segment[non_empty]]
            )
            keys = repeats.short_keys(
                np.concatenate([mix64(ids), bands.subsets()[non_empty]])
            )
            payload = {
                "doc_id": ids[assignment_idx],
                "depth": bands.depth[assignment_idx],
            }
            entries = records(
                _FILTER_ENTRY_DTYPE, len(keys), key=keys, count=1, **payload
            )
            sentinels = entries[: len(ids)]
            sentinels["count"], sentinels["size"] = 2, sets.lengths[bands.owner]
            sentinels["spare"] = bands.per_visit(non_empty) - bands.units
            yield entries

    def _sets(self, texts: DataFrame) -> DataFrame:
        def shingle_batches(batches):
            for chunk in rechunk_batches(batches):
                sets = shingle_sets(chunk["text"], self.width)
                bands = BandAssignments(sets, self.percent)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shingles": Ragged(
                            sets.values.view(np.int64), sets.offsets
                        ).to_arrow(),
                        "size": sets.lengths,
                        "digest": sets.sums().view(np.int64),
                        "check": Ragged(mix64(sets.values), sets.offsets)
                        .sums()
                        .view(np.int64),
                        "band": bands.band[bands.depth == 0],
                        "needs_empty": bands.needs_empty_subsets(),
                    }
                )

        return texts.mapInArrow(
            shingle_batches,
            "doc_id bigint, shingles array<bigint>, size bigint, digest bigint, check bigint, "
            "band bigint, needs_empty boolean",
        )

    def _links(self, sets: DataFrame, stage: Stage) -> DataFrame:
        """Return enough edges between distinct sets to connect every component."""
        postings = stage(self._postings(sets))
        stars = stage(self._stars(postings, sets, stage))
        labelled = postings.drop("centrality").join(stars, "doc_id")
        key_status = aggregate(
            labelled, ["key"], is_open="any(probes) AND min(star) < max(star)"
        )
        unresolved = stage(
            labelled.join(stage(key_status.where("is_open").select("key")), "key")
        )
        tiles = self._tiles(unresolved, stage).join(
            sets.select("doc_id", "shingles"), "doc_id"
        )
        edges = per_group(
            ["one", "other"], self._link_tile, "doc_id bigint, star bigint", tiles
        )
        return stars.select("doc_id", "star").union(edges)

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return the entries of the posting lists that at least one set `probes`."""
        total_shingles, bands_with_empty = sets.selectExpr(
            "coalesce(sum(size), 0)", "collect_set(if(needs_empty, band, NULL))"
        ).first()
        repeats = Repeats.sized_for(sets.sparkSession, 2 * total_shingles)
        sets = sets.select("doc_id", "shingles")

        def emit_counts(batches):
            for chunk, shingles in _iter_set_chunks(batches):
                bands = BandAssignments(shingles, self.percent)
                keys, assignment_idx, sizes = _compute_signatures(bands, repeats)
                ids = chunk["doc_id"].to_numpy()[bands.owner[assignment_idx]]
                yield records(
                    _COUNT_ENTRY_DTYPE, len(keys), key=keys, count=1, doc_id=ids
                )[sizes > 0]

        long_lists = repeats.find(
            sets, emit_counts, _COUNT_ENTRY_DTYPE, least=_LONG_LIST_THRESHOLD
        )
        costs = aggregate(
            long_lists, ["doc_id"], lists="collect_list(struct(key, count))"
        )
        with_costs = sets.join(
            costs.select("doc_id", "lists.key", "lists.count"), "doc_id", "left"
        )
        emit_postings = partial(self._emit_postings, repeats, bands_with_empty)
        return repeats.find(with_costs, emit_postings, _POSTING_DTYPE).drop("count")

    def _emit_postings(self, repeats: Repeats, bands_with_empty: list[int], batches):
        for chunk, sets in _iter_set_chunks(batches):
            bands = BandAssignments(sets, self.percent)
            keys, assignment_idx, sizes = _compute_signatures(bands, repeats)
            long_keys, lengths = (
                Ragged.from_arrow(chunk[name])[0] for name in ("key", "count")
            )
            order = np.lexsort((-lengths, long_keys))
            costs = np.maximum(lookup_sorted(long_keys[order], lengths[order], keys), 1)
            units = bands.allocate(*np.split(costs, [len(bands.visit_of_segment)]))
            set_idx = bands.owner[assignment_idx]
            entries = records(
                _POSTING_DTYPE,
                len(keys),
                key=keys,
                count=1,
                doc_id=chunk["doc_id"].to_numpy()[set_idx],
                probes=np.concatenate(
                    [units > 0, np.repeat(units > 1, bands.segments.lengths)]
                ),
                centrality=(
                    np.bincount(set_idx, costs) / np.bincount(set_idx, sizes > 0)
                )[set_idx],
            )
            yield entries[
                (sizes > 0) | np.isin(bands.band, bands_with_empty)[assignment_idx]
            ]

    def _stars(self, postings: DataFrame, sets: DataFrame, stage: Stage) -> DataFrame:
        """Assign each indexed set a `hub` and a `star`: the hub if they match, else its own id."""
        ranked = derive(postings, rank="centrality + hash(doc_id) * 1e-14")
        hub_aggs = {
            "hub": "max_by(doc_id, rank)",
            "rank": "max(rank)",
            "probed": "any(probes)",
        }
        hubs_by_key = stage(aggregate(ranked, ["key"], **hub_aggs).where("probed"))
        candidate_hubs = postings.select("key", "doc_id").join(hubs_by_key, "key")
        pairs = (
            aggregate(candidate_hubs, ["doc_id"], hub="max_by(hub, rank)")
            .join(sets.select("doc_id", "band", "shingles"), "doc_id")
            .join(sets.selectExpr("doc_id AS hub", "shingles AS others"), "hub")
        )
        overlap = "size(array_intersect(shingles, others))"
        total = "size(shingles) + size(others)"
        is_similar = f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({total})"
        return pairs.selectExpr(
            "doc_id", "band", "hub", f"if({is_similar}, hub, doc_id) AS star"
        )

    def _tiles(self, unresolved: DataFrame, stage: Stage) -> DataFrame:
        """Return the sets and posting list keys to verify for each block pair that may add an edge.

        Within a posting list, blocks containing only the same star share a `party` label, so they
        are never paired with each other.
        """
        sort_cols = ["band", "hub", "star", "doc_id"]
        capacity = f"greatest(1, least({self.block_sets}, {self.block_shingles} >> int(band + 1)))"
        blocks = add_global_row_number(
            unresolved.select(*sort_cols).distinct(), sort_cols
        ).selectExpr("doc_id", f"(position div {capacity}) * 64 + band AS block")
        members = stage(unresolved.join(blocks, "doc_id").drop("band", "hub"))
        block_stats = aggregate(
            members,
            ["key", "block"],
            mixed="min(star) < max(star)",
            party="if(min(star) < max(star), concat('b', block), string(min(star)))",
            probes="any(probes)",
        )
        block_groups = aggregate(
            block_stats, ["key", "party AS rival"], rival_probes="any(probes)"
        )
        cross_pairs = (
            block_stats.join(block_groups, "key")
            .where("party < rival AND (probes OR rival_probes)")
            .join(
                block_stats.selectExpr("key", "party AS rival", "block AS met"),
                ["key", "rival"],
            )
            .selectExpr(
                "key", "least(block, met) AS one", "greatest(block, met) AS other"
            )
        )
        self_pairs = block_stats.where("mixed AND probes").select(
            "key", "block", "block"
        )
        tile_blocks = cross_pairs.union(self_pairs).selectExpr(
            "*", "explode(array_distinct(array(one, other))) AS block"
        )
        return aggregate(
            tile_blocks.join(members, ["key", "block"]),
            ["one", "other", "block", "doc_id", "star"],
            listed="collect_list(key)",
            probed="collect_list(if(probes, key, NULL))",
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        ids, blocks, labels = (
            tile[name].to_numpy().copy() for name in ("doc_id", "block", "star")
        )
        shingles, index_keys, probe_keys = (
            Ragged.from_arrow(tile[name]) for name in ("shingles", "listed", "probed")
        )
        vocab, codes = np.unique(shingles.values, return_inverse=True)
        sets = Ragged(codes, shingles.offsets)
        in_probe_set = np.zeros(len(vocab), bool)
        order = np.argsort(index_keys.values)
        inverted_index = Ragged(
            index_keys.owners[order], run_offsets(index_keys.values[order])
        )
        keys = np.unique(index_keys.values)
        is_single_block = blocks.min() == blocks.max()

        edges = []
        for row in np.flatnonzero(probe_keys.lengths):
            match_mask = np.zeros(len(ids), bool)
            match_mask[inverted_index.take(find(keys, probe_keys.row(row))).values] = (
                True
            )
            match_mask &= (labels != labels[row]) & (
                is_single_block | (blocks != blocks[row])
            )
            candidates = sets.take(np.flatnonzero(match_mask))
            in_probe_set[sets.row(row)] = True
            overlap = Ragged(in_probe_set[candidates.values], candidates.offsets).sums()
            in_probe_set[sets.row(row)] = False
            union_size = len(sets.row(row)) + candidates.lengths - overlap
            match_mask[match_mask] = 100 * overlap >= self.percent * union_size
            matched_labels, first_idx = np.unique(labels[match_mask], return_index=True)
            edges += [(ids[row], match_id) for match_id in ids[match_mask][first_idx]]
            labels[np.isin(labels, matched_labels)] = labels[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "star"]
        )
