"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Identical sets are deduplicated before the join and represented by their smallest ``doc_id``. ``jaccard_index``
groups candidates into families, and each candidate pair is verified on the full sets in tiles of bounded size.
A family too large for one tile is split across a grid of tiles. When computing connected components, such a
family is first hashed into overlapping random tiles, which connects most of a large near-duplicate cluster in
linear time. The grid then skips pairs within the family's largest component, as they are already connected.
"""

from collections import defaultdict
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import (
    Columns,
    annotate,
    join_annotations,
    map_groups,
    checkpoint_step,
    checkpoint_with_cleanup,
)
from martwright.llm.jaccard_index import candidate_families, build_candidate_sets
from martwright.llm.shingle_sets import Similarity
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join, shuffle_lookup_join

BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 2_500


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each document's connected component of similar texts.

    Rows that share a ``doc_id`` count as one document, linked through any of its texts. A row with a null ID
    is never linked and gets a null component. A document whose text is null or has no words is its own component.
    Texts are compared in full and the threshold is inclusive. Duplicate rows are preserved, an existing
    ``component_id`` column is overwritten, and empty input produces empty output.
    """
    return with_components(docs, component_labels(docs, similarity, block_shingles))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest ID in each group, plus all rows with a null ID. The schema is unchanged."""
    labels = component_labels(docs, similarity)
    duplicates = labels.filter(F.col("doc_id") != F.col("component_id"))
    return docs.join(
        duplicates.hint("merge"), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


def component_labels(
    docs: DataFrame, similarity: Similarity, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return a checkpointed DataFrame of ``doc_id`` and ``component_id`` for linked documents only."""

    def build_labels() -> DataFrame:
        join = JaccardJoin(docs, similarity, block_shingles)
        nodes = connected_components(
            join.membership().toDF("a", "b").unionByName(join.spanning_links())
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        return lookup_join(nodes, component_ids, "component", "inner").select(
            F.col("node").alias("doc_id"), "component_id"
        )

    return checkpoint_with_cleanup(docs.sparkSession, build_labels, "components")


def with_components(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``component_id`` from :func:`component_labels` onto ``docs``, defaulting to the row's own ``doc_id``."""
    labelled = join_annotations(docs, labels, {"doc_id": F.col("doc_id")})
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def with_shingle_counts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``n_shingles``, the number of distinct shingles in each text."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        return {"n_shingles": pc.list_value_length(similarity.shingles(batch["text"]))}

    return annotate(docs, count_shingles, "n_shingles bigint")


class JaccardJoin:
    """Jaccard self-join over checkpointed candidates. A tile holds up to two blocks of about ``block_shingles``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._copies = build_candidate_sets(docs, similarity)
        distinct_sets = self._copies.groupBy("digest", "size").agg(
            F.min("doc_id").alias("representative"),
            F.any_value("shingles").alias("shingles"),
        )
        self._sets = checkpoint_step(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id()),
            "distinct-sets",
        )
        self._roles = candidate_families(self._sets, similarity.percent)

    def membership(self) -> DataFrame:
        """Map each candidate ``doc_id`` to its ``representative``, the smallest ID with the same shingle set."""
        representatives = self._sets.select("digest", "representative")
        return lookup_join(
            self._copies.select("doc_id", "digest"), representatives, "digest", "inner"
        ).drop("digest")

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as representatives ``a`` and ``b`` with their ``jaccard``."""
        return self._verified(
            self._grid(self._roles.withColumn("settled", F.lit(False))),
            self._roles,
            every_link=True,
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of :meth:`links` that produces the same connected components."""
        candidates = self._roles
        block_counts = checkpoint_step(
            candidates.groupBy("family").agg(self._blocks(F.lit(True)).alias("blocks")),
            "blocks",
        )
        rounds = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
        replicated = lookup_join(
            candidates, block_counts, "family", "inner"
        ).withColumn("round", rounds)
        tile = F.struct(
            "family", "round", F.pmod(F.xxhash64("set_id", "round"), "blocks")
        )
        links = checkpoint_step(
            self._verified(replicated.withColumn("tile", tile), candidates).drop(
                "jaccard"
            ),
            "links",
        )

        large_families = block_counts.filter(F.col("blocks") > 1)
        if large_families.isEmpty():
            return links
        components = connected_components(links).toDF("representative", "component")
        components = self._sets.select("set_id", "representative").join(
            components, "representative"
        )
        candidates = lookup_join(candidates, large_families, "family", "semi")
        candidates = checkpoint_step(
            lookup_join(
                candidates,
                components.drop("representative"),
                "set_id",
                like=self._roles,
            ),
            "large-families",
        )
        component_sizes = candidates.groupBy("family", "component").agg(
            F.count("component").alias("sets")
        )
        largest_components = checkpoint_step(
            component_sizes.groupBy("family").agg(
                F.max_by("component", "sets").alias("largest")
            ),
            "largest",
        )
        in_largest = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        remaining_tiles = self._grid(
            lookup_join(candidates, largest_components, "family", "inner").withColumn(
                "settled", in_largest
            )
        )
        return links.unionByName(
            self._verified(remaining_tiles, candidates).drop("jaccard")
        )

    def _blocks(self, condition: Column) -> Column:
        """Count the blocks needed for sets matching ``condition``, by shingle count or, for small sets, set count."""
        block_fraction = F.greatest(
            F.col("size") / self._block_shingles, F.lit(1 / BLOCK_SETS)
        )
        return F.ceil(F.sum(F.when(condition, block_fraction)))

    def _grid(self, candidates: DataFrame) -> DataFrame:
        """Assign a ``tile`` to each pair of probe and index blocks, skipping pairs where both sides are ``settled``."""
        is_settled = F.col("settled")
        is_probe = F.size("probes") > 0
        empty_array = F.array().cast("array<bigint>")
        probe_side = candidates.filter(is_probe).withColumns(
            {"listed": empty_array, "part": is_settled}
        )
        parts = F.explode(F.array_distinct(F.array(F.lit(False), ~is_settled)))
        index_side = (
            candidates.filter(F.size("listed") > 0)
            .withColumn("probes", empty_array)
            .withColumn("part", parts)
        )
        both_sides = probe_side.unionByName(index_side)
        grid_shapes = both_sides.groupBy("family", "part").agg(
            self._blocks(is_probe).alias("rows"),
            self._blocks(~is_probe).alias("columns"),
        )
        block_id = F.pmod(
            F.xxhash64("set_id"),
            F.when(is_probe, F.col("rows")).otherwise(F.col("columns")),
        )
        other_block_ids = F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_probe, F.col("columns")).otherwise(F.col("rows")) - 1,
            )
        )
        cell = F.when(is_probe, F.array(block_id, "other")).otherwise(
            F.array("other", block_id)
        )
        with_shapes = lookup_join(
            both_sides,
            checkpoint_step(grid_shapes.dropna(), "grids"),
            ["family", "part"],
            "inner",
        )
        return with_shapes.withColumn("other", other_block_ids).withColumn(
            "tile", F.struct("family", "part", cell)
        )

    def _verified(
        self, tiled: DataFrame, candidates: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Return the verified links in each tile.

        ``tiled`` must be derived from the checkpointed ``candidates``, as only their sets are shuffled.
        """
        tile_rows = tiled.select(
            F.xxhash64("tile").alias("tile"), "set_id", "probes", "listed"
        )
        required_ids = checkpoint_step(candidates.select("set_id").distinct(), "needed")
        sets = lookup_join(
            self._sets.select("set_id", "size", "representative", "shingles"),
            required_ids,
            "set_id",
            "semi",
        )
        tiles = shuffle_lookup_join(tile_rows, sets, "set_id", "inner", like=candidates)
        verify = partial(_verify_candidates, self._similarity, every_link)
        return map_groups(tiles, "tile", verify, "a bigint, b bigint, jaccard double")


def _verify_candidates(
    similarity: Similarity, every_link: bool, tile: pa.Table
) -> Columns:
    """Compare each set with the smaller sets in the posting lists it probes. Sets of rows are stored as bitmasks."""
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    sizes, set_ids, doc_ids = (
        tile[name].to_pylist() for name in ("size", "set_id", "representative")
    )
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    sets = np.split(encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes))
    in_probe_set = np.zeros(len(encoded.dictionary), bool)
    postings = defaultdict(int)
    components = _TileComponents(len(sizes))
    links = []

    for row, (probe_keys, index_keys) in enumerate(
        zip(tile["probes"].to_numpy(), tile["listed"].to_numpy(), strict=True)
    ):
        candidates = reduce(
            or_, (postings.get(key, 0) for key in probe_keys.tolist()), 0
        )
        in_probe_set[sets[row]] = True
        while candidates:
            other = candidates.bit_length() - 1
            candidates ^= 1 << other
            if not similarity.holds(sizes[other], sizes[row], sizes[other]):
                break
            overlap = int(np.count_nonzero(in_probe_set[sets[other]]))
            if (
                similarity.holds(overlap, sizes[row], sizes[other])
                and set_ids[row] != set_ids[other]
            ):
                jaccard = overlap / (sizes[row] + sizes[other] - overlap)
                links.append((*sorted((doc_ids[row], doc_ids[other])), jaccard))
                if not every_link:
                    candidates &= ~components.join(row, other)
        in_probe_set[sets[row]] = False
        for key in index_keys.tolist():
            postings[key] |= 1 << row
    return {
        name: [link[i] for link in links]
        for i, name in enumerate(("a", "b", "jaccard"))
    }


class _TileComponents:
    """Union-find structure that tracks the connected rows of a tile."""

    def __init__(self, num_rows: int):
        self._leader = list(range(num_rows))
        self._masks = {}

    def join(self, current: int, other: int) -> int:
        """Union the current row with an earlier row and return the bitmask of the merged component."""
        while (parent := self._leader[other]) != other:
            self._leader[other], other = current, parent
        self._leader[other] = current
        self._masks[current] = self._masks.get(current, 1 << current) | self._masks.pop(
            other, 1 << other
        )
        return self._masks[current]
