"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are first deduplicated to one representative. The representatives
are assigned to cells, which are sets of documents small enough for one task. Within a cell, candidate
pairs are pruned using their sketches, and text is joined in for exact verification only for documents in
a remaining pair. Pairs are never shuffled; each task emits only the edges needed to connect its components.

An LSH bucket that fits in a cell is resolved in one pass. A larger bucket is first split into slices that
each include its lowest-id document, which connects a large cluster of duplicates in linear time. The
remaining components are compared in tiles (pairs of slices), so no bucket is truncated. The tile count is
quadratic, so when it would be large, an exact bound first prunes documents that only share a common passage.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.llm.batches import (
    Columns,
    rows_to_columns,
    split_by_bytes,
    map_groups,
    map_text_batches,
)
from meteoseries.llm.components import connected_components, merge_components
from meteoseries.llm.documents import id_column, text_hash, text_column
from meteoseries.llm.minhash import MinHash
from meteoseries.llm.scratch import ScratchDirectory, get_shuffle_partitions
from meteoseries.llm.words import is_run_start
from meteoseries.session import materialize

# A document's weight is 1 + n_shingles // _SHINGLES_PER_WEIGHT.
_SHINGLES_PER_WEIGHT = 1024

# Up to this many slices, replicating a signature to each is cheaper than shuffling the document's shingles.
_SLICES_WORTH_TILING = 16

_SIGNATURE = ("n_shingles", "bands", "sketch")


def find_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), cell_weight: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` per document.

    ASCII letters are lowercased. A text with fewer words than a shingle counts as one shingle, and
    a text with no words never matches. Every match is verified against the full sets of 64-bit
    shingle hashes; `method` determines the false negative probability. `cell_weight` only limits
    memory per task, to about twice that many short documents.

    Rows with the same id form a single node with the edges of all their texts. Rows with a null id
    never match, have no component and are kept.
    """
    docs = docs.select(id_column(), text_column())
    with ScratchDirectory(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
        signatures = scratch.save(
            map_text_batches(docs, partial(_compute_signatures, method), schema)
        )
        components = _ComponentBuilder(method, cell_weight, scratch).components(
            docs, signatures
        )
        labelled = _with_component(
            signatures.select("doc_id", "n_shingles"), components
        )
        return materialize(
            labelled.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each near-duplicate cluster.

    Ties between rows with that id are broken by a hash of their values. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, method).filter("NOT kept").select("doc_id")
    )
    df = docs.select(id_column(), F.struct("*").alias("document"))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
    )
    deduped = (
        df.filter("doc_id IS NOT NULL")
        .withColumn("pick", row_num)
        .filter("pick = 1")
        .drop("pick")
    )
    return (
        deduped.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(df.filter("doc_id IS NULL"))
        .select("document.*")
    )


class _ComponentBuilder:
    """Build connected components from MinHash signatures in Spark.

    Aggregates are saved before being joined back, because Spark cannot otherwise split a skewed join key.
    """

    def __init__(self, method: MinHash, cell_weight: int, scratch: ScratchDirectory):
        self.method = method
        self.cell_weight = cell_weight
        self.scratch = scratch

    def components(self, docs: DataFrame, signed: DataFrame) -> DataFrame:
        save = self.scratch.save
        signed = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
        signature_aggs = (F.first(name).alias(name) for name in _SIGNATURE)
        by_digest = save(
            signed.groupBy("digest").agg(
                F.min("doc_id").alias("first"), F.count("*").alias("n"), *signature_aggs
            )
        )
        exact_matches = signed.join(
            by_digest.filter("n > 1").select("digest", "first"), "digest"
        ).select("doc_id", "first")
        unique_signatures = by_digest.select(
            F.col("first").alias("doc_id"), *_SIGNATURE
        )

        members = save(self._bucket_members(unique_signatures))
        sizes = save(self._group_sizes(members))
        large_groups = sizes.filter("slices > 1").select("leader")
        large_group_members = members.join(large_groups, "leader").filter(
            "doc_id != leader"
        )
        candidates = self._screen(self._first_cells(members, sizes), unique_signatures)
        required_ids = candidates.select("doc_id").union(
            large_group_members.select("doc_id")
        )
        texts = save(docs.join(required_ids, "doc_id", "left_semi").distinct())
        components = connected_components(
            self._verify(candidates, texts).union(exact_matches), self.scratch
        )
        if large_groups.isEmpty():
            return components

        groups = self._around_cores(
            save(_with_component(large_group_members, components))
        )
        slice_counts = self._core_slices(groups)
        skewed_cores = slice_counts.filter(F.col("rim") > _SLICES_WORTH_TILING).select(
            "core"
        )
        if not skewed_cores.isEmpty():
            groups = self._without_loners(groups, skewed_cores, texts)
            slice_counts = self._core_slices(groups)
        candidates = self._screen(self._tiles(groups, slice_counts), unique_signatures)
        if candidates.isEmpty():
            return components
        return merge_components(
            components, self._verify(candidates, texts), self.scratch
        )

    def _bucket_members(self, unique_signatures: DataFrame) -> DataFrame:
        """Return the members of buckets with multiple documents, with each bucket's lowest id as `leader`."""
        weight = (
            (1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
            .cast("long")
            .alias("weight")
        )
        entries = unique_signatures.select(
            F.explode("bands").alias("bucket"), "doc_id", weight
        )
        leaders = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
        )
        return entries.join(
            self.scratch.save(leaders.filter("leader != last").drop("last")), "bucket"
        )

    def _slices(self, weight: Column) -> Column:
        return F.ceil(F.zeroifnull(F.sum(weight)) / self.cell_weight)

    def _group_sizes(self, members: DataFrame) -> DataFrame:
        """Group documents by bucket leader and compute each group's total weight (`load`) and number of `slices`."""
        groups = (
            members.select("leader", "doc_id", "weight").distinct().groupBy("leader")
        )
        return groups.agg(
            F.sum("weight").alias("load"), self._slices(F.col("weight")).alias("slices")
        )

    def _first_cells(self, members: DataFrame, sizes: DataFrame) -> DataFrame:
        """Pack small groups into shared cells. Give large groups one cell per slice, replicating the leader to each."""
        total_weight = sizes.filter("slices = 1").agg(F.sum("load")).first()[0] or 0
        n_shared_cells = max(
            ceil(2 * total_weight / self.cell_weight),
            get_shuffle_partitions(members.sparkSession),
        )
        n_slices = F.col("slices")
        is_leader = F.col("doc_id") == F.col("leader")
        slice_ids = F.when(is_leader, F.sequence(F.lit(0), n_slices - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("doc_id"), n_slices))
        )
        cell = F.when(
            n_slices == 1, F.pmod(F.xxhash64("leader"), n_shared_cells)
        ).otherwise(F.xxhash64("leader", "slice"))
        assignments = members.join(sizes, "leader").withColumn(
            "slice", F.explode(slice_ids)
        )
        return assignments.select(
            cell.alias("cell"), "doc_id", F.col("doc_id").alias("component_id")
        )

    def _around_cores(self, members: DataFrame) -> DataFrame:
        """Return members of buckets that still span multiple components, keyed by the largest component (`core`)."""
        save = self.scratch.save
        sizes = members.groupBy("bucket", "component_id").count()
        largest_component = F.max(F.struct("count", "component_id"))[
            "component_id"
        ].alias("core")
        cores = save(
            sizes.groupBy("bucket")
            .agg(largest_component, F.count("*").alias("parts"))
            .filter("parts > 1")
        )
        return save(
            members.join(cores, "bucket")
            .select("core", "doc_id", "component_id", "weight")
            .distinct()
        )

    def _core_slices(self, groups: DataFrame) -> DataFrame:
        """Count the slices each group needs for documents inside (`hub`) and outside (`rim`) its core component."""
        core_slices, non_core_slices = (
            self._slices(F.when(condition, F.col("weight")))
            for condition in (_is_in_core_component(), ~_is_in_core_component())
        )
        return self.scratch.save(
            groups.groupBy("core")
            .agg(core_slices.alias("hub"), non_core_slices.alias("rim"))
            .filter("rim > 0")
        )

    def _without_loners(
        self, groups: DataFrame, skewed_cores: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Prune documents in the groups of `skewed_cores` that cannot reach the threshold with another component.

        A shingle unique to one component counts toward the union of a cross-component pair but not its intersection.
        """
        save = self.scratch.save
        df = (
            groups.join(skewed_cores, "core")
            .join(texts, "doc_id")
            .select("*", text_hash())
        )
        schema = f"{df.drop('text').schema.toDDL()}, shingles array<long>"
        shingle_sets = map_text_batches(
            df, partial(_compute_shingles, self.method), schema
        )
        shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        is_exclusive = (F.min("component_id") == F.max("component_id")).alias("private")
        exclusive_shingles = save(
            shingles.groupBy("core", "shingle").agg(is_exclusive).filter("private")
        )
        by_text = shingles.join(
            exclusive_shingles, ["core", "shingle"], "left"
        ).groupBy(*groups.columns, "text_hash")
        shingle_counts = save(
            by_text.agg(F.count("*").alias("size"), F.count("private").alias("own"))
        )

        min_exclusive_counts = save(
            shingle_counts.groupBy("core").agg(F.min("own").alias("fewest"))
        )
        can_match = self.method.reaches_threshold(
            F.expr("size - own"), F.expr("size + fewest")
        )
        candidates = (
            shingle_counts.join(min_exclusive_counts, "core")
            .filter(can_match)
            .select(*groups.columns)
        )
        return save(
            groups.join(skewed_cores, "core", "left_anti").unionByName(candidates)
        )

    def _tiles(self, groups: DataFrame, slice_counts: DataFrame) -> DataFrame:
        """Assign cells so that every document pair in a group is co-located, unless both are in the core component."""
        non_core_slices = F.col("rim")
        core_slices = F.col("hub")
        doc_hash = F.xxhash64("doc_id")
        slice_id = F.when(
            _is_in_core_component(), non_core_slices + F.pmod(doc_hash, core_slices)
        ).otherwise(F.pmod(doc_hash, non_core_slices))
        paired_slice_ids = F.sequence(
            F.lit(0),
            F.when(_is_in_core_component(), non_core_slices).otherwise(
                non_core_slices + core_slices
            )
            - 1,
        )
        assignments = groups.join(slice_counts, "core").withColumn(
            "other", F.explode(paired_slice_ids)
        )
        cell = F.xxhash64(
            "core", F.least(slice_id, "other"), F.greatest(slice_id, "other")
        )
        return assignments.select(cell.alias("cell"), "doc_id", "component_id")

    def _screen(self, cells: DataFrame, unique_signatures: DataFrame) -> DataFrame:
        """Return the documents that have a candidate match in their cell, along with their signatures."""
        df = cells.distinct().join(unique_signatures, "doc_id")
        return self.scratch.save(
            map_groups(
                df,
                "cell",
                partial(_filter_cell_candidates, self.method),
                df.schema.toDDL(),
            )
        )

    def _verify(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        df = candidates.join(texts, "doc_id")
        return map_groups(
            df,
            "cell",
            partial(_verify_cell_candidates, self.method),
            "one long, other long",
        )


def _is_in_core_component() -> Column:
    return F.col("component_id") == F.col("core")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _compute_signatures(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        shingle_sets = method.shingle_sets(batch["text"])
        bands, sketches = method.sign(shingle_sets)
        digests = [
            blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in shingle_sets
        ]
        yield batch["doc_id"], list(map(len, shingle_sets)), digests, list(bands), list(
            map(bytes, sketches)
        )


def _compute_shingles(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield *batch.drop_columns("text").columns, [
            shingles.view(np.int64) for shingles in method.shingle_sets(batch["text"])
        ]


def _find_candidate_pairs(
    method: MinHash, cell: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bands = pc.list_flatten(cell["bands"]).to_numpy().reshape(len(cell), -1)
    sketches = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint8).reshape(
        len(cell), -1
    )
    return method.likely_pairs(
        bands, sketches, cell["n_shingles"].to_numpy(), cell["component_id"].to_numpy()
    )


def _filter_cell_candidates(method: MinHash, cell: pa.Table) -> Columns:
    is_candidate = np.zeros(len(cell), bool)
    for left, right in _find_candidate_pairs(method, cell):
        is_candidate[left] = is_candidate[right] = True
    return [column.combine_chunks() for column in cell.filter(is_candidate).columns]


def _verify_cell_candidates(method: MinHash, cell: pa.Table) -> Columns:
    """Verify a cell's candidate pairs and return an edge from each merged component to its lowest connected id."""
    shingle_sets = [
        shingles
        for texts in split_by_bytes(cell["text"].combine_chunks())
        for shingles in method.shingle_sets(texts)
    ]
    old_labels = cell["component_id"].to_numpy()
    labels = old_labels.copy()
    for left, right in _find_candidate_pairs(method, cell):
        run_starts = np.flatnonzero(is_run_start(left))
        for left_idx, candidates in zip(
            left[run_starts], np.split(right, run_starts[1:])
        ):
            for right_idx in candidates[labels[candidates] != labels[left_idx]]:
                min_label, max_label = sorted((labels[left_idx], labels[right_idx]))
                if min_label != max_label and method.are_similar(
                    shingle_sets[left_idx], shingle_sets[right_idx]
                ):
                    labels[labels == max_label] = min_label
    return rows_to_columns(
        set(
            zip(
                old_labels[old_labels != labels].tolist(),
                labels[old_labels != labels].tolist(),
            )
        ),
        2,
    )
