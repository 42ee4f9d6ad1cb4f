"""Cluster exact and near-duplicate documents with MinHash LSH, without materializing all pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a signature band share a bucket. A bucket's most central member is
   its pivot, and all buckets with the same pivot form a star. A duplicate cluster therefore
   produces one star rather than one bucket per band.
3. Each pivot is compared with the members of its star. This connects a cluster of any size with
   one comparison per member.
4. Star members that are still in different components are also compared, so no edge is missed.
   Stars that are oversized because of shared boilerplate first drop members with too much unique
   text to match. The rest are partitioned into tiles (pairs of blocks), and candidate pairs exist
   only within a tile's task.

Candidate pairs are first pruned with the Bayesian test on signatures. Only the remaining candidates
are joined to their texts and verified on their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    max_by,
    struct,
    xxhash64,
)

from hearthlog.llm.batches import map_groups, text_or_empty, apply_in_slices
from hearthlog.llm.minhash import (
    SKETCH_SCHEMA,
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    prune_candidate_pairs,
)
from hearthlog.llm.tables import materialize_ids, with_struct_fields, exclude_doc_ids
from hearthlog.operators.graphs import connected_components
from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize

# Target size of each block in a tile: this many documents, or fewer if they reach the shingle limit.
TILE_DOCUMENTS = 250
_TILE_SHINGLES = 1_000_000
_TILE_KEYS = ["pivot", "low_block", "high_block"]


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or contain no words have no shingles and never match another document.

    The ``n_rows`` rows that share an id count as one document; if their texts differ, the one with
    the highest hash is used. Rows with a null id are excluded, and other columns are ignored.
    ``tile_documents`` controls the work per task and does not affect the result.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        _text_hash().alias("version"),
        text_or_empty("text").alias("text"),
    )
    row_sketches = with_struct_fields(
        texts, apply_in_slices(similarity.sketch, SKETCH_SCHEMA, col("text"))
    )
    doc_sketches = materialize(
        row_sketches.groupBy("doc_id")
        .agg(
            expr("max(struct(version, n_shingles, digest, signature)) AS own"),
            count("*"),
        )
        .toDF("doc_id", "own", "n_rows")
        .select("doc_id", "own.*", "n_rows")
    )
    representatives = materialize(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(expr("min(struct(doc_id, version, n_shingles, signature)) AS first"))
        .select("digest", "first.*")
    )
    components = _find_components(representatives, texts, similarity, tile_documents)
    components_by_digest = representatives.join(
        components, "doc_id", "left"
    ).selectExpr("digest", "coalesce(component_id, doc_id) AS component_id")
    return (
        skew_join(doc_sketches, components_by_digest, ["digest"], "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", expr("doc_id = component_id"))
        .select("doc_id", "n_shingles", "component_id", "kept", "n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate cluster, plus all rows with a null id."""
    duplicates = materialize(
        group_near_duplicates(docs, similarity).filter("NOT kept OR n_rows > 1")
    )
    repeated_ids = materialize_ids(duplicates.filter("kept").select("doc_id"))
    deduplicated_rows = (
        docs.join(repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct("*"), _text_hash()).alias("chosen"))
        .select("chosen.*")
    )
    return exclude_doc_ids(docs, duplicates).union(deduplicated_rows)


@dataclass(frozen=True)
class _CandidateMatcher:
    """Finds near-duplicate edges within stars.

    Attributes:
        candidates: ``doc_id``, ``signature`` and ``text`` of representatives that share a bucket.
    """

    candidates: DataFrame
    similarity: SimilarityConfig
    tile_documents: int

    def links(self, members: DataFrame) -> DataFrame:
        """Compare each star's probes with all of its members in other components.

        ``members`` holds rows from ``_build_stars`` plus ``component`` and ``is_probe``. Returns
        edges between components ``a`` and ``b``, with no redundant edges within a tile.
        """
        similarity = self.similarity
        schedule = self.similarity.pruning_schedule()
        remaining_candidates = map_groups(
            self._tiles(members),
            _TILE_KEYS,
            [],
            lambda tile_key, rows: _prune_tile(
                tile_key, list(rows), similarity, schedule
            ),
            "pivot BIGINT, low_block INT, high_block INT, doc_id BIGINT, component BIGINT, "
            "partners ARRAY<BIGINT>",
        )
        return map_groups(
            remaining_candidates.join(
                self.candidates.select("doc_id", "text"), "doc_id"
            ),
            _TILE_KEYS,
            ["doc_id"],
            lambda _, rows: _verify_tile(list(rows), similarity),
            "a BIGINT, b BIGINT",
        )

    def without_loners(self, members: DataFrame) -> DataFrame:
        """Drop members of multi-tile stars that have too many unique shingles to match.

        A shingle that occurs in only one member of these stars cannot be in any intersection. This
        filter is linear in star size, whereas pairwise comparison is quadratic.
        """
        is_oversized = col("star_size") > self.tile_documents
        oversized_star_docs = materialize_ids(
            members.filter(is_oversized).select("doc_id", "n_shingles").distinct()
        )
        shingles = apply_in_slices(
            self.similarity.shingle_lists, "ARRAY<BIGINT>", col("text")
        )
        unmatchable_ids = materialize_ids(
            self.candidates.join(oversized_star_docs, "doc_id", "left_semi")
            .select("doc_id", explode_outer(shingles).alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("n_own"))
            .join(oversized_star_docs, "doc_id")
            .filter(
                f"100 * (n_shingles - n_own) < {self.similarity.min_percent} * n_shingles"
            )
            .selectExpr("doc_id AS loner_id")
        )
        return members.join(
            unmatchable_ids, is_oversized & expr("doc_id = loner_id"), "left_anti"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash each star into blocks, probes first, and pair each probe block with every block."""
        block_fraction = (
            f"greatest(1 / {self.tile_documents}, n_shingles / {_TILE_SHINGLES})"
        )
        # Integer sums are order-independent, so a retried task produces the same blocks.
        weight = f"bigint(1e6 * {block_fraction}) + 1"
        block_counts = members.groupBy("pivot").agg(
            expr(f"int(ceil(sum(if(is_probe, {weight}, 0)) / 1e6)) AS probe_blocks"),
            expr(f"int(ceil(sum(if(is_probe, 0, {weight})) / 1e6)) AS other_blocks"),
        )
        block = """if(is_probe, pmod(hash(doc_id), probe_blocks),
            probe_blocks + pmod(hash(doc_id), other_blocks))"""
        paired_blocks = "sequence(0, probe_blocks + if(is_probe, other_blocks, 0) - 1)"
        return (
            skew_join(
                members,
                materialize(block_counts.filter("probe_blocks > 0")),
                ["pivot"],
                "doc_id",
            )
            .join(self.candidates.select("doc_id", "signature"), "doc_id")
            .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS met")
            .selectExpr(
                "pivot",
                "least(block, met) AS low_block",
                "greatest(block, met) AS high_block",
                "block",
                "bands",
                "doc_id",
                "component",
                "signature",
            )
        )


def _text_hash() -> Column:
    return xxhash64(text_or_empty("text"))


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for representatives that have a near duplicate."""
    stars = _build_stars(representatives, similarity)
    candidate_ids = materialize_ids(
        representatives.join(stars, "doc_id", "left_semi").select("doc_id", "version")
    )
    candidate_texts = texts.join(
        candidate_ids, ["doc_id", "version"], "left_semi"
    ).dropDuplicates(["doc_id"])
    candidates = materialize(
        candidate_texts.join(representatives.select("doc_id", "signature"), "doc_id")
    )
    matcher = _CandidateMatcher(candidates, similarity, tile_documents)

    initial_members = stars.selectExpr(
        "*", "doc_id AS component", "doc_id = pivot AS is_probe"
    )
    pivot_components = connected_components(matcher.links(initial_members))
    unresolved = _find_unresolved_stars(
        stars, pivot_components.toDF("doc_id", "component")
    )
    extra_edges = matcher.links(matcher.without_loners(unresolved))
    labels = connected_components(pivot_components.toDF("a", "b").union(extra_edges))

    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    relabelled = skew_join(labels, min_ids, ["component"], "node")
    return relabelled.selectExpr("node AS doc_id", "component_id")


def _build_stars(representatives: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``pivot`` and ``doc_id`` in its buckets, with those buckets' ``bands``."""
    band_size = similarity.band_size
    banded = representatives.selectExpr(
        "*", f"explode(sequence(0, {similarity.n_bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
        "band",
        "doc_id",
        "n_shingles",
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    # Centrality counts bucket collisions, since a source document has more of them than its copies.
    members = materialize(
        skew_join(banded, shared_buckets, ["bucket"], "doc_id")
        .withColumn("centrality", F.sum("others").over(Window.partitionBy("doc_id")))
        .drop("others")
    )
    pivots = members.groupBy("bucket").agg(
        expr("min_by(doc_id, (-centrality, doc_id)) AS pivot")
    )
    return materialize(
        skew_join(members, pivots, ["bucket"], "doc_id")
        .groupBy("pivot", "doc_id", "n_shingles")
        .agg(collect_list("band").alias("bands"))
    )


def _find_unresolved_stars(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return each star's non-pivot members, with ``star_size``, if they span multiple components.

    Members outside a star's largest component are marked as probes.
    """
    non_pivots = materialize(
        stars.filter("doc_id != pivot")
        .join(components, "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    multi_component_stars = (
        non_pivots.groupBy("pivot", "component")
        .agg(count("*").alias("n"))
        .groupBy("pivot")
        .agg(
            expr("max_by(component, (n, component)) AS largest"),
            F.sum("n").alias("star_size"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    unresolved = skew_join(non_pivots, multi_component_stars, ["pivot"], "doc_id")
    is_probe = "component != largest AS is_probe"
    return materialize(
        unresolved.selectExpr(*non_pivots.columns, "star_size", is_probe)
    )


def _prune_tile(
    tile_key: tuple,
    rows: list[tuple],
    similarity: SimilarityConfig,
    schedule: list[tuple[slice, int]],
) -> Iterator[tuple]:
    """Prune a tile's candidate pairs and yield each remaining document with its partner ids.

    Each pair is listed once, under the document that sorts first.
    """
    if len(rows) < 2:
        return
    _, low_block, high_block = tile_key
    ids, components, blocks = np.array(
        [(r.doc_id, r.component, r.block) for r in rows]
    ).T
    signatures = np.frombuffer(b"".join(r.signature for r in rows), np.uint8).reshape(
        len(rows), -1
    )
    sort_key = ids if low_block == high_block else blocks
    pairs = np.argwhere(
        (sort_key[:, None] < sort_key) & (components[:, None] != components)
    )
    pairs = _filter_owned_pairs(
        prune_candidate_pairs(signatures, pairs, schedule), signatures, rows, similarity
    )
    offsets = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
    for i in np.unique(pairs):
        partner_ids = np.sort(ids[pairs[offsets[i] : offsets[i + 1], 1]])
        yield *tile_key, rows[i].doc_id, rows[i].component, partner_ids


def _filter_owned_pairs(
    pairs: np.ndarray,
    signatures: np.ndarray,
    rows: list[tuple],
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Keep pairs whose first shared bucket belongs to this star, so none is verified twice."""
    band_in_star = np.zeros((len(rows), similarity.n_bands), bool)
    for row_mask, row in zip(band_in_star, rows):
        row_mask[row.bands] = True
    bands = signatures.view(f"S{similarity.band_size}")
    is_shared = bands[pairs[:, 0]] == bands[pairs[:, 1]]
    return pairs[
        is_shared.any(axis=1) & band_in_star[pairs[:, 0], is_shared.argmax(axis=1)]
    ]


def _verify_tile(
    rows: list[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges verified by exact Jaccard, using union-find to skip already connected pairs."""
    shingle_sets = similarity.shingle_sets(pa.array([row.text for row in rows]))
    docs_by_id = {
        row.doc_id: (row.component, shingles)
        for row, shingles in zip(rows, shingle_sets)
    }
    parent = {row.component: row.component for row in rows}

    def find_root(component: int) -> int:
        while parent[component] != component:
            parent[component] = component = parent[parent[component]]
        return component

    for row, shingles in zip(rows, shingle_sets):
        for component, partner_shingles in map(docs_by_id.get, row.partners.tolist()):
            if find_root(component) != find_root(row.component) and similarity.are_near(
                shingles, partner_shingles
            ):
                parent[find_root(component)] = find_root(row.component)
                yield row.component, component
