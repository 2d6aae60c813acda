"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A have a row per document and a column per shingle. Then A times its transpose holds the overlap
of every document pair. Only the tiles of that product that can contain a link (a pair that meets
the similarity threshold) are computed:

1. Rows that share too few of their columns with any other row are pruned, and identical rows are
   deduplicated into one row with a copy count.
2. Two linked rows share a column among their rarest ones, their *prefix*, whose length depends on
   the row's size (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
3. A row's *home* cluster is that of the first row, in hash order, that has one of its prefix
   columns. This co-locates near-duplicates: the more rows share a column, the fewer home clusters
   they span. A row is also replicated, as a *guest*, to each earlier cluster with which it shares
   a prefix column.
4. A cluster's home and guest rows are split into *blocks* of bounded size, and a pair of blocks
   forms a *tile*. The tile's task accumulates the overlaps and discards pairs below the minimum
   overlap for their set sizes.
5. In a multi-block cluster, rows already proven to be connected to each other are marked *settled*.
   Every other candidate pair is compared in exactly one tile.

A tile never emits pairs. It emits one row per document, with a link count and a representative of
the document's connected component within the tile.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from fieldmart.functions.exact import coalesce_zero
from fieldmart.llm.arrays import list_sizes, list_parent_indices, find_runs
from fieldmart.llm.batches import Batches, BatchResults, map_groups, numbers
from fieldmart.llm.components import connected_components
from fieldmart.llm.corpus import KeyedDocuments, staging
from fieldmart.llm.shingles import build_shingle_sets, find_unlinkable_sets
from fieldmart.llm.sparse_product import (
    SparseBlock,
    overlap_counts,
    find_component_roots,
)
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table, ensure_parallelism

# When sizing blocks, a set counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 512

# A row's role in a cluster, in block order. Settled rows are already known to be connected, so
# they are not compared with each other. Guest-guest pairs are skipped too.
_SETTLED, _OPEN, _GUEST = range(3)


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    block_rows: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``shingle_size`` words, ASCII-lowercased and identified by a 64-bit
    hash. A shorter text is a single shingle. A text that is null or has no words has no shingles
    and no links. The threshold is inclusive, and duplicate rows link to each other. Adds:

    - ``n_shingles``, the size of the document's shingle set;
    - ``component_id``, the smallest ``doc_id`` in the document's connected component, including its
      own (null only if all those ids are null);
    - ``is_first``, true for exactly one row of each component, which has that id;
    - ``n_links``, the number of other documents it links to, if ``count_links`` is true.

    In a large group of near-duplicates, links among those close to the group's common text are
    counted in linear time, while each of the others is compared with the whole group. If
    ``count_links`` is false, all tiles within a known component are skipped. ``block_rows`` limits
    the tile size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(1_000_000)
    keyed = KeyedDocuments(docs)
    with staging(docs.sparkSession) as persist:
        unlinkable = materialize_table(
            find_unlinkable_sets(ensure_parallelism(keyed.texts()), shingle_size, bound)
        )
        candidates = keyed.texts().join(
            unlinkable.hint("shuffle_hash"), "key", "left_anti"
        )
        doc_sets = materialize_table(build_shingle_sets(candidates, shingle_size))
        sets = materialize_table(_deduplicate_sets(doc_sets))
        prefixes = materialize_table(_build_prefixes(sets, bound))
        assignments = materialize_table(_assign_clusters(prefixes))
        oversized = materialize_table(
            _filter_oversized_clusters(assignments, block_rows)
        )
        if not oversized.isEmpty():
            resolve = _resolve_cliques if count_links else _resolve_main_components
            assignments = materialize_table(
                resolve(assignments, oversized, sets, bound).select(assignments.columns)
            )
        tile_links = _multiply_blocks(
            _assign_blocks(assignments, block_rows), _all_partner_blocks(), sets, bound
        )

        links = tile_links.union(
            assignments.filter(col("role") == _SETTLED).select(tile_links.columns)
        )
        roots = connected_components(links.select("key", "root"))
        doc_links = _expand_to_documents(doc_sets, sets, links, roots)
        results = persist(doc_links.unionByName(unlinkable, allowMissingColumns=True))

    with_roots = results.withColumn("root", coalesce("root", "key"))
    output = keyed.with_id(with_roots, "root", "component_id").select(
        "key",
        col("size").alias("n_shingles"),
        "component_id",
        (col("root") == col("key")).alias("is_first"),
        coalesce_zero("links").alias("n_links"),
    )
    return keyed.with_results(output if count_links else output.drop("n_links"))


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest key and its copy count."""
    set_columns = [first(name).alias(name) for name in ("size", "shingles")]
    grouped = doc_sets.filter(col("size") > 0).groupBy("digest")
    return grouped.agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *set_columns
    )


def _build_prefixes(sets: DataFrame, bound: Fraction) -> DataFrame:
    """Return each set's home cluster and those of its prefix shingles that occur in another set.

    A link requires ``bound * size`` shared shingles, so with shingles ranked by descending
    frequency, at least one shared shingle must be at that rank or later.
    """
    exploded = sets.select("key", "size", explode("shingles").alias("shingle"))
    min_key_hash = F.min(xxhash64("key")).alias("first")
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("rows"), min_key_hash
    )
    shared_shingles = materialize_table(shingle_stats.filter(col("rows") > 1))
    set_window = Window.partitionBy("key")
    rank = row_number().over(set_window.orderBy(desc("rows"), "shingle"))
    min_overlap = expr(
        f"(size * {bound.numerator} + {bound.denominator - 1}) div {bound.denominator}"
    )
    return (
        lookup_join(exploded, shared_shingles, "shingle", "inner", deal_by="key")
        .withColumn("place", rank)
        .filter(col("place") >= min_overlap)
        .select("key", "size", "shingle", F.min("first").over(set_window).alias("home"))
    )


def _assign_clusters(prefixes: DataFrame) -> DataFrame:
    """Assign each set to its home cluster and to every earlier cluster sharing a prefix shingle."""
    shingle_clusters = prefixes.select(
        "shingle", col("home").alias("cluster")
    ).distinct()
    role = when(col("cluster") == col("home"), _OPEN).otherwise(_GUEST)
    return (
        lookup_join(prefixes, shingle_clusters, "shingle", "inner", deal_by="key")
        .filter(col("cluster") <= col("home"))
        .select("key", "size", "cluster", role.alias("role"), col("key").alias("root"))
        .distinct()
        .withColumn("links", lit(0).cast("long"))
    )


def _assign_blocks(places: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition rows into numbered blocks. ``firsts`` holds the block offsets of the roles."""
    role = col("role")
    weight = 1 + floor(col("size") / _SHINGLES_PER_ROW)
    block_counts = [
        ceil(F.sum(when(role == role_id, weight).otherwise(0)) / block_rows)
        for role_id in (_SETTLED, _OPEN, _GUEST)
    ]
    offsets = array(*accumulate(block_counts, initial=lit(0))).alias("firsts")
    start = col("firsts")[role]
    stop = col("firsts")[role + 1]
    cluster_stats = places.groupBy("cluster").agg(offsets, F.count("*").alias("height"))
    with_stats = lookup_join(places, cluster_stats, "cluster", deal_by="key")
    return with_stats.withColumn("block", start + pmod(xxhash64("key"), stop - start))


def _all_partner_blocks() -> Column:
    """Return the blocks a row must be compared with to find all of its links."""
    role, offsets = col("role"), col("firsts")
    start = when(role == _SETTLED, offsets[_OPEN]).otherwise(0)
    stop = when(role == _GUEST, offsets[_GUEST]).otherwise(offsets[_GUEST + 1])
    return when(start < stop, sequence(start, stop - 1))


def _tree_partner_blocks() -> Column:
    """Return a block's binary-tree parent and children, enough to connect most near-duplicates."""
    block = col("block")
    neighbours = array_distinct(array(shiftright(block, 1), 2 * block, 2 * block + 1))
    return F.filter(neighbours, lambda neighbour: neighbour < col("firsts")[_GUEST])


def _filter_oversized_clusters(places: DataFrame, block_rows: int) -> DataFrame:
    """Return the home rows of clusters whose home rows span more than one block."""
    home_rows = _assign_blocks(places.filter(col("role") == _OPEN), block_rows)
    return home_rows.filter(col("firsts")[_GUEST] > 1)


def _resolve_cliques(
    places: DataFrame, crowds: DataFrame, sets: DataFrame, bound: Fraction
) -> DataFrame:
    """Mark each oversized cluster's central clique as settled and count the links within it."""
    cluster_sets = materialize_table(
        sets.join(crowds.select("key", "cluster", "height"), "key")
    )
    near_centre = materialize_table(
        _filter_near_centre(cluster_sets, bound).select("key", "cluster", "copies")
    )
    cliques = near_centre.groupBy("cluster").agg(
        F.min("key").alias("main"), F.sum("copies").alias("all")
    )
    clique_members = lookup_join(near_centre, cliques, "cluster", deal_by="key")
    return places.join(clique_members, ["key", "cluster"], "left").withColumns(
        {
            "role": when(col("main").isNotNull(), _SETTLED).otherwise(col("role")),
            "root": coalesce("main", "root"),
            "links": coalesce(col("all") - col("copies"), "links"),
        }
    )


def _filter_near_centre(cluster_sets: DataFrame, bound: Fraction) -> DataFrame:
    """Return the rows that overlap their cluster's *centre* enough that any two of them must link.

    The centre is the set of shingles found in more than half the rows, so its size is less than
    twice the mean set size. Two rows that contain a and b of its c shingles overlap by at least
    (a - c/2) + (b - c/2). A row is kept if its term covers the share of the minimum overlap that
    comes from its own size.
    """
    exploded = cluster_sets.select(
        "cluster", "height", explode("shingles").alias("shingle")
    )
    common = (
        exploded.groupBy(exploded.columns)
        .count()
        .filter(2 * col("count") > col("height"))
    )
    centres = common.groupBy("cluster").agg(collect_list("shingle").alias("centre"))
    centre_overlap = size(array_intersect("shingles", "centre")).cast("long")
    margin = 2 * centre_overlap - size("centre")
    return lookup_join(
        cluster_sets, materialize_table(centres), "cluster", "inner", deal_by="key"
    ).filter(
        margin * (bound.numerator + bound.denominator)
        >= 2 * col("size") * bound.numerator
    )


def _resolve_main_components(
    places: DataFrame, crowds: DataFrame, sets: DataFrame, bound: Fraction
) -> DataFrame:
    """Mark each oversized cluster's largest component as settled, without counting its links."""
    links = _multiply_blocks(crowds, _tree_partner_blocks(), sets, bound)
    roots = connected_components(links.select("key", "root")).toDF("key", "reached")

    component_sizes = crowds.join(roots, "key").groupBy("cluster", "reached").count()
    largest = max_by("reached", struct("count", "reached"))
    main_roots = component_sizes.groupBy("cluster").agg(largest.alias("main"))
    is_settled = (col("role") == _OPEN) & (col("reached") == col("main"))
    return lookup_join(
        places.join(roots, "key", "left"), main_roots, "cluster", deal_by="key"
    ).withColumns(
        {
            "role": when(is_settled, _SETTLED).otherwise(col("role")),
            "root": coalesce("reached", "root"),
        }
    )


def _multiply_blocks(
    blocks: DataFrame, partners: Column, sets: DataFrame, bound: Fraction
) -> DataFrame:
    """Return each linked set's document link count and local component root, per tile."""

    def multiply_tiles(batches: Batches) -> BatchResults:
        for batch in batches:
            ordered = batch.sort_by([("tile", "ascending"), ("key", "ascending")])
            spans = zip(*find_runs(ordered["tile"].to_numpy()))
            tile_links = [
                _compute_tile_links(ordered.slice(start, count), bound)
                for start, count in spans
            ]
            yield dict(
                zip(("key", "links", "root"), map(np.concatenate, zip(*tile_links)))
            )

    block_pair = array_sort(array("block", "partner"))
    tile_assignments = blocks.withColumn("partner", explode(partners)).select(
        "key",
        xxhash64("cluster", block_pair).alias("tile"),
        (col("block") - col("partner")).alias("side"),
    )
    tile_sets = sets.select("key", "copies", "shingles").join(tile_assignments, "key")
    schema = "key long, links long, root long"
    return materialize_table(map_groups(tile_sets, "tile", multiply_tiles, schema))


def _compute_tile_links(
    tile: pa.RecordBatch, bound: Fraction
) -> tuple[np.ndarray, ...]:
    keys, copies, sides = numbers(tile, "key", "copies", "side")
    sizes = list_sizes(tile["shingles"])
    encoded_shingles = tile["shingles"].flatten().dictionary_encode()

    def build_block(row_mask: np.ndarray) -> SparseBlock:
        column_indices = encoded_shingles.indices.to_numpy()[np.repeat(row_mask, sizes)]
        return SparseBlock(
            list_parent_indices(sizes[row_mask]), column_indices, int(row_mask.sum())
        )

    # A block paired with itself appears on both sides.
    is_left, is_right = sides <= 0, sides >= 0
    overlaps = overlap_counts(
        build_block(is_left), build_block(is_right), len(encoded_shingles.dictionary)
    )
    size_sums = sizes[is_left, None] + sizes[is_right]
    left_indices, right_indices = np.nonzero(
        overlaps * (bound.numerator + bound.denominator) >= size_sums * bound.numerator
    )
    src = np.flatnonzero(is_left)[left_indices]
    dst = np.flatnonzero(is_right)[right_indices]
    if not sides.any():
        src, dst = src[src < dst], dst[src < dst]

    link_counts = np.zeros(len(keys), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = keys[find_component_roots(len(keys), src, dst)]
    return keys[link_counts > 0], link_counts[link_counts > 0], roots[link_counts > 0]


def _expand_to_documents(
    doc_sets: DataFrame, sets: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Join each distinct set's link count and root back to all documents with that set."""
    link_totals = (
        links.select("key", "links")
        .unionByName(roots.toDF("key", "root"), allowMissingColumns=True)
        .groupBy("key")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    set_results = sets.join(link_totals, "key", "left").select(
        "digest",
        coalesce("root", "key").alias("root"),
        (coalesce_zero("links") + col("copies") - 1).alias("links"),
    )
    return lookup_join(
        doc_sets.drop("shingles"), set_results, "digest", deal_by="key"
    ).drop("digest")
