"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, exact verification.

Only the connected components of the similarity graph are needed, not every edge, which keeps large
duplicate groups cheap to process:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Every member of an LSH bucket is compared with the bucket's first member, the pivot. This
   connects most groups in time linear in their size.
3. Buckets that still contain several groups have their cross-group pairs compared, so no edge is
   lost. Pairs are prefiltered by signature, and text is fetched only for the surviving documents.
4. A bucket with many such documents is a *hot bucket*, typically caused by templated pages. Exact
   shingle counts prune the documents that share only boilerplate. Overlapping hot buckets are
   merged, so a pair is compared once rather than in every band. The remaining documents get longer
   signatures and are banded again, with wider bands for larger buckets.

Comparisons run in *tiles* of bounded size, so a bucket may hold any fraction of the corpus. A tile
emits only the edges that connect two of its groups.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.corpus import (
    build_id_filter,
    select_texts,
    exclude_doc_ids,
    workspace,
)
from casework.llm.kernels.arrays import run_bounds
from casework.llm.kernels.minhash import ROWS_PER_BAND, SIGNATURE_DTYPE, MinHasher
from casework.llm.kernels.texts import binary_column, iter_chunks
from casework.llm.kernels.tiles import Tile
from casework.llm.shuffles import Batches, map_groups
from casework.operators.graphs import connected_components
from casework.operators.joins import join_aggregate, semi_join
from casework.sources.scratch import ScratchSpace, materialize

# Version 0 is a document's current text; version 1 is its earlier text, if any.
_TEXT_KEY = ["doc_id", "version"]
_BUCKET_KEY = ("band", "bucket")
_SIGNATURE_SCHEMA = """doc_id long, version int, n_bytes long, n_shingles long, shingles binary,
    signature binary"""

# A bucket is hot if more than this many documents are outside its largest group.
_FEW_PROBES_THRESHOLD = 16
_HOT_BUCKET_SIGNATURE_SIZE = 1000


class _TileLimits(NamedTuple):
    """Approximate limits on the text size and document count of each side of a tile."""

    n_bytes: int
    documents: int


_BUCKET_SIDE = _TileLimits(1 << 20, 256)
_CROWD_SIDE = _TileLimits(8 << 20, 2048)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group documents that are transitively connected by Jaccard similarity >= ``threshold``.

    Documents are compared on their distinct shingles, with A-Z lowercased. A text shorter than one
    shingle uses its whole word sequence as its only shingle; a null or wordless text has an empty
    set and matches nothing. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (true for that document). See ``casework.llm.corpus`` for how
    malformed rows are handled.

    ``earlier(doc_id, text)`` supplies a second version of some documents, such as their text
    before cleaning. Two documents then match if any of their versions do.

    Every edge is verified on the full shingle sets. The false negative rate is about
    ``miss_probability`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """
    hasher = MinHasher(shingle_words, threshold, miss_probability)
    texts = select_texts(docs).withColumn("version", F.lit(0))
    if earlier is not None:
        texts = texts.union(select_texts(earlier).withColumn("version", F.lit(1)))
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.table(
            texts.mapInArrow(partial(_compute_signatures, hasher), _SIGNATURE_SCHEMA)
        )
        first_record = F.min(
            F.struct(*_TEXT_KEY, "n_bytes", "n_shingles", "signature")
        ).alias("first")
        deduped = (
            signatures.filter("n_shingles > 0").groupBy("shingles").agg(first_record)
        )
        deduped = scratch.table(deduped.select("shingles", "first.*"))
        members = scratch.table(_get_bucket_members(deduped, hasher.bands))
        pivot_candidates = scratch.table(_build_pivot_candidates(members))
        # Filter the corpus once, down to the documents that appear in any bucket.
        candidate_ids = build_id_filter(pivot_candidates)
        candidate_docs = texts.join(candidate_ids, "doc_id").join(
            deduped.join(candidate_ids, "doc_id"), _TEXT_KEY
        )
        candidate_docs = scratch.table(
            candidate_docs.select(*_TEXT_KEY, "text", "n_shingles", "signature")
        )

        representatives = deduped.select("shingles", F.col("doc_id").alias("original"))
        exact_edges = signatures.join(representatives, "shingles").select(
            "doc_id", "original"
        )
        edges = _find_candidate_edges(pivot_candidates, candidate_docs, hasher).union(
            exact_edges
        )
        groups = scratch.table(connected_components(edges))
        cross_group_candidates = scratch.table(
            _build_cross_group_candidates(members, groups, scratch)
        )
        missed_edges = _find_candidate_edges(
            cross_group_candidates.filter(~F.col("crowded")), candidate_docs, hasher
        )
        if not (hot_buckets := cross_group_candidates.filter("crowded")).isEmpty():
            fine_hasher = MinHasher(
                shingle_words, threshold, miss_probability, _HOT_BUCKET_SIGNATURE_SIZE
            )
            missed_edges = missed_edges.union(
                _find_hot_bucket_edges(
                    hot_buckets, candidate_docs, fine_hasher, scratch
                )
            )
        if not (missed_edges := scratch.table(missed_edges)).isEmpty():
            groups = scratch.table(connected_components(missed_edges.union(groups)))
        return materialize(_assign_components(signatures.filter("version = 0"), groups))


def drop_near_duplicates(docs: DataFrame, **options: float | DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    return exclude_doc_ids(
        docs, find_near_duplicate_groups(docs, **options).filter(~F.col("kept"))
    )


def _assign_components(signatures: DataFrame, groups: DataFrame) -> DataFrame:
    groups = groups.toDF("doc_id", "group").join(signatures, "doc_id", "left_semi")
    min_ids = groups.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component_id = F.coalesce("smallest", "doc_id")
    is_kept = (component_id == F.col("doc_id")).alias("kept")
    labeled = signatures.join(
        join_aggregate(groups, min_ids, "group"), "doc_id", "left"
    )
    return labeled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def _get_bucket_members(signatures: DataFrame, num_bands: int) -> DataFrame:
    """Return the members of LSH buckets with several documents; ``pivot`` is the smallest id."""
    band_bytes = ROWS_PER_BAND * SIGNATURE_DTYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = signatures.withColumn("band", F.explode(F.lit(list(range(num_bands)))))
    banded = banded.select(*_TEXT_KEY, "n_bytes", "band", bucket.alias("bucket"))
    id_bounds = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    shared_buckets = (
        banded.groupBy(*_BUCKET_KEY).agg(*id_bounds).filter("pivot < last").drop("last")
    )
    return join_aggregate(banded, shared_buckets, _BUCKET_KEY)


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Build candidates that compare each pivot with every member of the buckets it is pivot of."""
    return members.select(
        F.lit(0).alias("band"),
        F.col("pivot").alias("bucket"),
        *_TEXT_KEY,
        "n_bytes",
        F.col("doc_id").alias("group"),
        (F.col("doc_id") == F.col("pivot")).alias("challenger"),
    ).distinct()


def _build_cross_group_candidates(
    members: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build candidates from the buckets that contain several groups, excluding the pivot."""
    non_pivots = members.filter("doc_id > pivot").drop("pivot")
    grouped = non_pivots.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    return _select_multi_group_buckets(
        scratch.table(grouped.withColumn("group", F.coalesce("group", "doc_id")))
    )


def _select_multi_group_buckets(grouped: DataFrame) -> DataFrame:
    """Keep multi-group buckets, flagging rows outside the largest group as probes (``challenger``)."""
    bucket_stats = (
        grouped.groupBy(*_BUCKET_KEY, "group")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("size > largest.count")
    )
    is_probe = (F.col("group") != F.col("largest.group")).alias("challenger")
    is_hot = (F.col("size") - F.col("largest.count") > _FEW_PROBES_THRESHOLD).alias(
        "crowded"
    )
    return join_aggregate(grouped, bucket_stats, _BUCKET_KEY).select(
        *grouped.columns, is_probe, is_hot
    )


def _find_candidate_edges(
    contenders: DataFrame, candidate_docs: DataFrame, hasher: MinHasher
) -> DataFrame:
    tiles = _tiled(contenders, _BUCKET_SIDE).join(
        candidate_docs.drop("text"), _TEXT_KEY
    )
    prefiltered = map_groups(
        tiles, "tile", partial(_prefilter_tiles, hasher), tiles.schema
    )
    return _compute_verified_edges(
        prefiltered.join(candidate_docs.select(*_TEXT_KEY, "text"), _TEXT_KEY), hasher
    )


def _find_hot_bucket_edges(
    hot_buckets: DataFrame,
    candidate_docs: DataFrame,
    fine_hasher: MinHasher,
    scratch: ScratchSpace,
) -> DataFrame:
    hot_buckets = _prune_hot_buckets(
        _merged(hot_buckets, scratch),
        candidate_docs.drop("signature"),
        fine_hasher,
        scratch,
    )
    tiles = scratch.table(_tiled(hot_buckets, _CROWD_SIDE))
    hot_docs = semi_join(candidate_docs, tiles, *_TEXT_KEY)
    signatures = scratch.table(
        hot_docs.mapInArrow(
            partial(_recompute_signatures, fine_hasher), hot_docs.schema
        )
    )
    return _compute_verified_edges(tiles.join(signatures, _TEXT_KEY), fine_hasher)


def _compute_verified_edges(tiles: DataFrame, hasher: MinHasher) -> DataFrame:
    # Sort for determinism: the edges a tile emits depend on the order of its documents.
    return map_groups(
        tiles, "tile", partial(_verify_tiles, hasher), "a long, b long", order=_TEXT_KEY
    )


def _merged(hot_buckets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge hot buckets connected by shared documents, where that reduces the number of pairs."""
    bucket_doc_edges = hot_buckets.select(
        F.col("bucket").alias("a"), F.xxhash64("doc_id").alias("b")
    )
    unmerged = hot_buckets.join(
        connected_components(bucket_doc_edges).toDF("bucket", "region"), "bucket"
    )
    unmerged = scratch.table(unmerged.withColumn("merged", F.lit(False)))
    # Use band 0 so that none of a merged bucket's pairs is skipped as covered by an earlier band.
    merged_cols = {"band": F.lit(0), "bucket": F.col("region"), "merged": F.lit(True)}
    merged = _select_multi_group_buckets(
        unmerged.drop("challenger", "crowded").withColumns(merged_cols).distinct()
    )
    plans = unmerged.unionByName(scratch.table(merged))
    pair_count = (F.count_if("challenger").cast("double") * F.count("*")).alias("pairs")
    costs = plans.groupBy("region", "merged", *_BUCKET_KEY).agg(pair_count)
    costs = costs.groupBy("region", "merged").agg(F.sum("pairs").alias("pairs"))
    best_plans = costs.groupBy("region").agg(
        F.min(F.struct("pairs", "merged")).merged.alias("merged")
    )
    return scratch.table(
        join_aggregate(plans, best_plans, ["region", "merged"]).select(
            *hot_buckets.columns
        )
    )


def _prune_hot_buckets(
    hot_buckets: DataFrame, texts: DataFrame, hasher: MinHasher, scratch: ScratchSpace
) -> DataFrame:
    """Use exact shingle counts to prune hot-bucket comparisons that cannot reach the threshold.

    Two sets with ``u`` and ``v`` exclusive shingles reach similarity ``t`` only if they share at
    least ``(u + v) t / (1 - t)`` others. A document with too many exclusive shingles therefore
    matches nothing, and two ``distinctive`` documents, which each use more than half that budget,
    cannot match each other. Where these outnumber the largest group, the other documents become
    the probes.
    """
    shingles = semi_join(texts, hot_buckets, *_TEXT_KEY).mapInArrow(
        partial(_list_shingles, hasher), "doc_id long, version int, shingle long"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last"),
        F.sequence(F.min("version"), F.max("version")).alias("versions"),
    )
    exclusive = shingle_stats.filter("doc_id = last").select(
        "doc_id", F.explode("versions").alias("version")
    )
    numerator, denominator = hasher.threshold.as_integer_ratio()
    cost = F.col("count") * numerator
    budget = (F.col("n_shingles") - F.col("count")) * (denominator - numerator)
    flag_cols = (cost > budget).alias("hopeless"), (2 * cost > budget).alias(
        "distinctive"
    )
    doc_flags = (
        exclusive.groupBy(*_TEXT_KEY)
        .count()
        .join(texts, _TEXT_KEY)
        .select(*_TEXT_KEY, *flag_cols)
    )
    flagged = hot_buckets.join(scratch.table(doc_flags), _TEXT_KEY, "left").fillna(
        False
    )
    pruned = flagged.filter(~F.col("hopeless"))

    not_distinctive = ~F.col("distinctive")
    has_fewer_probes = (F.count_if(not_distinctive) < F.count_if("challenger")).alias(
        "fewer"
    )
    is_probe = F.when(F.col("fewer"), not_distinctive).otherwise(F.col("challenger"))
    pruned = join_aggregate(
        pruned, pruned.groupBy(*_BUCKET_KEY).agg(has_fewer_probes), _BUCKET_KEY
    )
    return scratch.table(
        pruned.withColumn("challenger", is_probe).select(*hot_buckets.columns)
    )


def _tiled(contenders: DataFrame, side: _TileLimits) -> DataFrame:
    """Partition each bucket into tiles so that each probe shares a tile with every other candidate.

    Probes are hashed into row blocks and all candidates into column blocks. A tile pairs one row
    block with one column block; a document that is in both appears only once.
    """
    load = F.greatest(F.col("n_bytes") / side.n_bytes, F.lit(1 / side.documents))
    load = F.least(load, F.lit(1.0))
    grid_shapes = contenders.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.sum(F.when(F.col("challenger"), load))).alias("rows"),
        F.ceil(F.sum(load)).alias("columns"),
    )
    row_block = F.when(F.col("challenger"), F.pmod(F.xxhash64("doc_id"), "rows"))
    column_block = F.pmod(F.xxhash64("doc_id"), "columns")

    def make_cell(row_idx: Column, col_idx: Column) -> Column:
        return F.struct(row_idx.alias("row"), col_idx.alias("column"))

    def block_indices(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    cells = F.transform(
        block_indices("rows"), lambda row_idx: make_cell(row_idx, column_block)
    )
    row_cells = F.transform(
        block_indices("columns"), lambda col_idx: make_cell(row_block, col_idx)
    )
    cells = F.when(F.col("challenger"), F.array_union(cells, row_cells)).otherwise(
        cells
    )
    exploded = join_aggregate(contenders, grid_shapes, _BUCKET_KEY).select(
        "*", F.inline(cells)
    )
    return exploded.select(
        F.xxhash64(*_BUCKET_KEY, "row", "column").alias("tile"),
        "band",
        *_TEXT_KEY,
        "group",
        "challenger",
        row_block.eqNullSafe(F.col("row")).alias("in_row"),
        (column_block == F.col("column")).alias("in_column"),
    )


def _build_signature_column(
    hasher: MinHasher, shingle_sets: list[np.ndarray]
) -> pa.Array:
    signatures = hasher.signatures(shingle_sets)
    return binary_column(signatures, np.full(*signatures.shape))


def _compute_signatures(hasher: MinHasher, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        shingle_sets = hasher.shingle_sets(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                "shingles": [
                    blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ],
                "signature": _build_signature_column(hasher, shingle_sets),
            }
        )


def _recompute_signatures(hasher: MinHasher, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        signatures = _build_signature_column(hasher, hasher.shingle_sets(chunk["text"]))
        yield chunk.drop_columns("signature").append_column("signature", signatures)


def _list_shingles(hasher: MinHasher, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        shingle_sets = hasher.shingle_sets(chunk["text"])
        row_indices = np.repeat(
            np.arange(len(shingle_sets)),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
        yield chunk.select(_TEXT_KEY).take(row_indices).append_column(
            "shingle", shingles
        )


def _iter_tiles(
    hasher: MinHasher, tiles: pa.RecordBatch
) -> Iterator[tuple[slice, Tile]]:
    column_names = "band", "group", "challenger", "in_row", "in_column", "n_shingles"
    columns = {
        name: tiles[name].to_numpy(zero_copy_only=False) for name in column_names
    }
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), SIGNATURE_DTYPE
    )
    columns["signature"] = signatures.reshape(len(tiles), -1)
    for start, end in pairwise(run_bounds(tiles["tile"].to_numpy())):
        rows = slice(start, end)
        yield rows, Tile(
            hasher, {name: column[rows] for name, column in columns.items()}
        )


def _prefilter_tiles(hasher: MinHasher, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the rows that belong to at least one pair passing the signature prefilter."""
    keep_mask = np.zeros(len(tiles), bool)
    for rows, tile in _iter_tiles(hasher, tiles):
        for left, right in tile.plausible_pairs():
            keep_mask[rows][left] = keep_mask[rows][right] = True
    return tiles.filter(keep_mask)


def _verify_tiles(hasher: MinHasher, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs exactly, skipping those already connected within their tile."""
    doc_ids, edges = tiles["doc_id"].to_numpy(), []
    for rows, tile in _iter_tiles(hasher, tiles):
        text_chunks = (chunk["text"] for chunk in iter_chunks([tiles[rows]]))
        shingle_sets = [
            shingle_set
            for texts in text_chunks
            for shingle_set in hasher.shingle_sets(texts)
        ]
        edges += (doc_ids[rows][list(pair)] for pair in tile.links(shingle_sets))
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )
