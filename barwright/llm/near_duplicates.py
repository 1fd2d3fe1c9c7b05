"""Near-duplicate detection: a Jaccard similarity self-join on word n-grams, using MinHash LSH.

1. Texts with the same words are deduplicated into one *node*, keyed by their minimum ``doc_id``.
2. Nodes are shuffled on their band hashes. A bucket's id is its minimum node, its *anchor*.
3. Similar texts share many buckets. To avoid shuffling a text to each one, buckets are grouped into
   *neighbourhoods*: a bucket is assigned to the minimum anchor of its own anchor node.
4. In a large neighbourhood, all members are compared with the most representative one, the
   *leader*. Those close to it form a *core*, whose members are known to share a cluster and are not
   compared with each other.
5. A neighbourhood is split into blocks of bounded size, and each remaining pair of blocks, a
   *tile*, is verified on full n-gram sets. A tile returns one row per node, never one per pair.
6. The cores and the tiles' local clusters are merged using connected components.

Neither bucket sizes nor matches per text are capped. A huge group of close variants of one text
takes linear work. Only the members outside its core are compared with all the others, in tiles
distributed evenly across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barwright.llm.batches import RaggedArray, iter_slices, limit_arrow_batch_size
from barwright.llm.bloom import bloom_anti_join, bloom_semi_join
from barwright.llm.columns import bind, unique_column_name
from barwright.llm.minhash import (
    Banding,
    band_hashes,
    choose_banding,
    is_first_shared_bucket,
    jaccard,
    shingle_hashes,
)
from barwright.llm.skew import join_groups
from barwright.operators.graphs import connected_components, local_spanning_forest
from barwright.operators.joins import salted_join
from barwright.operators.partitioning import get_shuffle_partitions
from barwright.sources.scratch import materialise

# Below this many texts per block, the replication overhead outweighs the extra parallelism.
MIN_BLOCK_TEXTS = 128

_LINKS_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity self-join.

    Texts are linked if their sets of ``width``-word shingles have a similarity of at least
    ``threshold``. Words are split on ASCII whitespace and lowercased. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    There are no false positives. The block sizes bound task memory and do not affect recall.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_texts: int = 1024
    block_shingles: int = 500_000

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall)


# Takes a block of members and a mask selecting its leader; returns a mask of the core members.
CorePredicate = Callable[[pa.Table, np.ndarray, JaccardJoin], np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` per document; other columns are ignored.

    A cluster is a connected component of linked documents, and its ``class_id`` is its minimum
    ``doc_id``. ``n_links`` counts the other directly similar documents, including exact duplicates.

    A text shorter than a shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Rows that share an id count as one document, represented by one of their
    texts, chosen deterministically. Rows with a null id are dropped.
    """
    return _cluster_documents(docs, join, _clique_mask).drop("rows")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    At most one row is kept per id. All rows with a null id are kept.
    """
    clustered = _cluster_documents(docs, join, _connected_mask)
    is_duplicate = F.col("class_id") != F.col("doc_id")
    duplicate_ids = clustered.filter(is_duplicate | (F.col("rows") > 1)).select(
        "doc_id", is_duplicate.alias("loses")
    )
    duplicate_ids = materialise(duplicate_ids, "duplicate-ids")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    rank_col = unique_column_name(docs, "place")
    id_window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    deduplicated = (
        bloom_semi_join(docs_with_id, duplicate_ids, "doc_id")
        .join(duplicate_ids.filter("loses").select("doc_id"), "doc_id", "left_anti")
        .withColumn(rank_col, F.row_number().over(id_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    unaffected = bloom_anti_join(docs_with_id, duplicate_ids, "doc_id")
    return unaffected.unionByName(deduplicated).unionByName(
        docs.filter(F.col("doc_id").isNull())
    )


def _cluster_documents(
    docs: DataFrame, join: JaccardJoin, core_predicate: CorePredicate
) -> DataFrame:
    """Assign every document to a cluster; ``n_links`` treats each core as a clique."""
    signatures, nodes = _compute_signatures(docs, join)
    members = _build_neighbourhoods(nodes, join)
    join = _limit_block_size(join, members)
    cores = _find_cores(docs, members, join, core_predicate)
    return _assign_cluster_ids(
        signatures,
        nodes,
        _verify_candidates(docs, members, cores, join).unionByName(cores),
    )


def _with_text_version(docs: DataFrame) -> DataFrame:
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")
    )


def _compute_signatures(
    docs: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Compute each document's ``fingerprint``, and the node and band hashes per fingerprint."""
    banding = join.banding

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                shingle_sets = shingle_hashes(batch["text"][rows], join.width)
                bands = band_hashes(shingle_sets, banding)
                fingerprints = map(
                    xxhash.xxh3_128_digest,
                    np.split(shingle_sets.values, shingle_sets.bounds[1:-1]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "version": batch["version"][rows],
                        "fingerprint": pa.array(fingerprints, pa.binary()),
                        "shingles": shingle_sets.lengths,
                        "bands": RaggedArray(
                            bands.ravel(), banding.bands * np.arange(len(bands) + 1)
                        ).to_lists(),
                    }
                )

    schema = "doc_id long, version long, fingerprint binary, shingles long, bands array<long>"
    canonical_signature = F.min_by(
        F.struct("fingerprint", "shingles", "bands"), "version"
    ).alias("chosen")
    per_id = _with_text_version(docs).mapInArrow(hash_batches, schema).groupBy("doc_id")
    signatures = per_id.agg(F.count("*").alias("rows"), canonical_signature).select(
        "doc_id", "rows", "chosen.*"
    )
    with limit_arrow_batch_size(docs):
        signatures = materialise(signatures, "sketches")
    nodes = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
        F.first("bands").alias("bands"),
    )
    return signatures, materialise(nodes, "distinct-texts")


def _build_neighbourhoods(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return one row per node and neighbourhood (``home``) in which it has candidate matches.

    ``anchors`` lists the node's bucket in every band, and ``here`` those in this neighbourhood.
    ``company`` is the sum of its bucket sizes, highest for a group's most representative text.
    """
    entries = nodes.select(
        "node", "copies", "shingles", F.posexplode("bands").alias("band", "key")
    )
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    buckets = materialise(buckets.filter(F.col("size") > 1), "buckets")
    colliding_entries = bloom_semi_join(entries, buckets, "key")
    bucket_entries = join_groups(
        colliding_entries, buckets, "key", "size", F.col("node")
    )

    def build_anchor_array(anchor_by_band: Column) -> Column:
        bands = F.sequence(F.lit(0), F.lit(join.banding.bands - 1))
        return F.transform(
            bands, lambda band: F.coalesce(anchor_by_band[band], F.col("node"))
        )

    per_node = bucket_entries.groupBy("node", "copies", "shingles").agg(
        F.collect_list(F.struct("band", "anchor")).alias("anchors"),
        F.sum("size").alias("company"),
    )
    candidates = per_node.withColumn(
        "anchors", bind(F.map_from_entries("anchors"), build_anchor_array)
    )
    candidates = materialise(candidates, "candidates")

    neighbourhoods = candidates.select(
        F.col("node").alias("anchor"), F.array_min("anchors").alias("home")
    )
    node_anchors = candidates.withColumn(
        "anchor", F.explode(F.array_distinct("anchors"))
    )
    members = (
        salted_join(node_anchors, neighbourhoods, ["anchor"], "node")
        .groupBy("home", *candidates.columns)
        .agg(F.collect_list("anchor").alias("here"))
    )
    return materialise(members, "neighbourhoods")


def _limit_block_size(join: JaccardJoin, members: DataFrame) -> JaccardJoin:
    """Return ``join`` with its block size capped based on the ``members`` per shuffle partition."""
    max_block_texts = max(
        members.count() // get_shuffle_partitions(members), MIN_BLOCK_TEXTS
    )
    return replace(join, block_texts=min(join.block_texts, max_block_texts))


def _clique_mask(block: pa.Table, leads: np.ndarray, join: JaccardJoin) -> np.ndarray:
    """Return a mask of the members within half the maximum Jaccard distance of the leader.

    The Jaccard distance obeys the triangle inequality, so any two of them are linked.
    """
    shingle_sets = shingle_hashes(block["text"].combine_chunks(), join.width)
    return leads | (
        jaccard(shingle_sets, leads, np.ones_like(leads))[0] > (1 + join.threshold) / 2
    )


def _connected_mask(
    block: pa.Table, leads: np.ndarray, join: JaccardJoin
) -> np.ndarray:
    """Return a mask of the members in the leader's connected component within the block."""
    shingle_sets = shingle_hashes(block["text"].combine_chunks(), join.width)
    all_rows = np.ones_like(leads)
    anchors = _anchor_matrix(block)
    adjacency = jaccard(shingle_sets, all_rows, all_rows) >= join.threshold
    adjacency &= is_first_shared_bucket(
        anchors, np.ones(anchors.shape, bool), all_rows, all_rows
    )
    roots = local_spanning_forest(*np.nonzero(np.triu(adjacency, 1)), len(leads))[1]
    return roots == roots[leads]


def _anchor_matrix(members: pa.Table) -> np.ndarray:
    return pc.list_flatten(members["anchors"]).to_numpy().reshape(len(members), -1)


def _find_cores(
    docs: DataFrame,
    members: DataFrame,
    join: JaccardJoin,
    core_predicate: CorePredicate,
) -> DataFrame:
    """Return ``links`` and ``root`` for each ``node`` in a core.

    ``links`` counts the documents in the core's other nodes, and ``root`` is its minimum node.
    Only neighbourhoods with multiple blocks get a core. Their leader is replicated to every block,
    and a node that qualifies in several neighbourhoods is assigned to the one with the lowest id.
    """

    def select_core_members(block: pa.Table) -> pa.Table:
        is_leader = block["node"].to_numpy() == block["leader"].to_numpy()
        return block.select(["home", "node", "copies"]).filter(
            core_predicate(block, is_leader, join)
        )

    large_neighbourhoods = members.groupBy("home").agg(
        F.count("*").alias("size"),
        F.max(F.struct("company", "node"))["node"].alias("leader"),
        _block_count(F.count("*"), F.sum("shingles"), join).alias("blocks"),
    )
    large_neighbourhoods = materialise(
        large_neighbourhoods.filter(F.col("blocks") > 1), "crowded"
    )
    if large_neighbourhoods.isEmpty():
        return docs.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    block = F.explode(
        F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(hashed_block)
    )
    assignments = join_groups(
        members, large_neighbourhoods, "home", "size", F.col("node")
    ).withColumn("block", block)
    blocks = _tiles(
        docs, members, assignments.withColumn("partners", F.array("block")), "leader"
    )

    selected = blocks.applyInArrow(
        select_core_members, "home long, node long, copies long"
    )
    core_members = materialise(
        selected.groupBy("node", "copies").agg(F.min("home").alias("home")), "in-cores"
    )
    core_stats = core_members.groupBy("home").agg(
        F.count("*").alias("size"),
        F.sum("copies").alias("documents"),
        F.min("node").alias("root"),
    )
    cores = join_groups(
        core_members, materialise(core_stats, "cores"), "home", "size", F.col("node")
    )
    return cores.select(
        "node", (F.col("documents") - F.col("copies")).alias("links"), "root"
    )


def _verify_candidates(
    docs: DataFrame, members: DataFrame, cores: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, giving one row per tile and linked node.

    ``links`` counts the node's matches outside its core, and ``root`` is its tile-local cluster id.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node, copies, block, core = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "core")
        )
        left = block == tile["low"][0].as_py()
        right = block == tile["high"][0].as_py()
        anchors = _anchor_matrix(tile)
        is_local_bucket = np.isin(
            anchors, pc.list_flatten(tile["here"]).unique().to_numpy()
        )

        shingle_sets = shingle_hashes(tile["text"].combine_chunks(), join.width)
        adjacency = jaccard(shingle_sets, left, right) >= join.threshold
        adjacency &= is_first_shared_bucket(anchors, is_local_bucket, left, right) & (
            core[left, None] != core[right]
        )
        src, dst = np.nonzero(
            np.triu(adjacency, 1) if (left & right).any() else adjacency
        )
        src = np.flatnonzero(left)[src]
        dst = np.flatnonzero(right)[dst]

        links = np.bincount(src, copies[dst], len(node))
        links = (links + np.bincount(dst, copies[src], len(node))).astype(np.int64)
        root = node[local_spanning_forest(src, dst, len(node))[1]]
        return pa.table({"node": node, "links": links, "root": root}).filter(links > 0)

    # Treat a node outside all cores as a singleton core.
    with_cores = members.join(
        cores.select("node", F.col("root").alias("core")), "node", "left"
    )
    assignments = _assign_blocks(
        with_cores.withColumn("core", F.coalesce("core", "node")), join
    )
    return _tiles(docs, members, assignments, "here", "core").applyInArrow(
        verify_tile, _LINKS_SCHEMA
    )


def _assign_blocks(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each member a ``block`` in its neighbourhood and blocks to compare with, ``partners``.

    The largest multi-member ``core`` gets dedicated blocks (``settled_blocks``), which are compared
    only with the blocks of the remaining members (``open_blocks``).
    """
    core_sizes = members.groupBy("home", "core").agg(
        F.count("*").alias("texts"), F.sum("shingles").alias("shingles")
    )
    neighbourhoods = core_sizes.groupBy("home").agg(
        F.sum("texts").alias("size"),
        F.sum("shingles").alias("shingles"),
        F.max(F.when(F.col("texts") > 1, F.struct("texts", "shingles", "core"))).alias(
            "largest"
        ),
    )
    core_texts = F.zeroifnull("largest.texts")
    core_shingles = F.zeroifnull("largest.shingles")
    layouts = neighbourhoods.filter(F.col("size") > core_texts).select(
        "home",
        "size",
        F.col("largest.core").alias("settled_core"),
        _block_count(
            F.col("size") - core_texts, F.col("shingles") - core_shingles, join
        ).alias("open_blocks"),
        _block_count(core_texts, core_shingles, join).alias("settled_blocks"),
    )
    with_layouts = join_groups(
        members, materialise(layouts, "layouts"), "home", "size", F.col("node")
    )
    in_core = F.col("core") == F.col("settled_core")
    node_hash = F.xxhash64("node")
    other_blocks = F.col("open_blocks")
    core_blocks = F.col("settled_blocks")
    block = F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), other_blocks + F.when(in_core, 0).otherwise(core_blocks) - 1
    )
    return with_layouts.withColumns({"block": block, "partners": paired_blocks})


def _block_count(texts: Column, shingles: Column, join: JaccardJoin) -> Column:
    """Return the number of blocks needed for the given totals of ``texts`` and ``shingles``."""
    num_blocks = F.ceil(
        F.greatest(texts / join.block_texts, shingles / join.block_shingles)
    )
    return F.least(num_blocks, texts)


def _tiles(
    docs: DataFrame, members: DataFrame, placed: DataFrame, *carried: str
) -> GroupedData:
    """Replicate each ``placed`` member's text to the tiles pairing its ``block`` with ``partners``."""
    versions = _with_text_version(docs).withColumnRenamed("doc_id", "node")
    member_versions = bloom_semi_join(versions, members, "node")
    texts = member_versions.groupBy("node").agg(
        F.min_by("text", "version").alias("text")
    )
    replicated = placed.join(texts, "node").withColumn("partner", F.explode("partners"))
    # Assign a neighbourhood's tiles round-robin; hash partitioning would give some tasks several.
    num_partitions = get_shuffle_partitions(docs)
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tile_index = F.hash("home") + F.floor(high / 2 * (high + 1)) + low
    tiles = replicated.select(
        F.pmod(tile_index, F.lit(num_partitions)).cast("int").alias("task"),
        low.alias("low"),
        high.alias("high"),
        *("home", "block", "node", "copies", "anchors", "text", *carried),
    )
    return tiles.repartitionById(num_partitions, "task").groupBy(
        "task", "home", "low", "high"
    )


def _assign_cluster_ids(
    signatures: DataFrame, nodes: DataFrame, local_clusters: DataFrame
) -> DataFrame:
    """Merge local clusters that share a node, and assign every document its cluster id."""
    linked = local_clusters.groupBy("node").agg(
        F.sum("links").alias("links"), F.collect_set("root").alias("roots")
    )
    linked = materialise(linked.withColumn("root", F.array_min("roots")), "linked")
    root_edges = linked.select("root", F.explode("roots").alias("other")).distinct()
    components = connected_components(root_edges, "root", "other").select(
        "node", "component"
    )
    clusters = salted_join(
        linked, components.toDF("root", "component"), ["root"], "node", "left"
    )

    assignments = nodes.join(clusters, "node", "left").select(
        "fingerprint",
        "copies",
        F.coalesce("component", "root", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    assignments = materialise(assignments.filter(F.col("n_links") > 0), "classes")
    return join_groups(
        signatures, assignments, "fingerprint", "copies", F.col("doc_id"), "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "rows",
    )
