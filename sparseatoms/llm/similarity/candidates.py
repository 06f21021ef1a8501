"""Candidate pair generation from subset keys.

Candidates have `doc_id`, `other_id` and the `distance` between their sketches. Texts already known
to be connected form a cluster and share a rank (`standing`), which is higher for larger clusters.
Texts only probe for higher-ranked texts, which avoids self-joining a large cluster of duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    expr,
    inline,
    log2,
    min_by,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from sparseatoms.llm.similarity import segments
from sparseatoms.llm.similarity.shingles import Similarity
from sparseatoms.plans.joins import unskewed_lookup_join, lookup_join, many_to_many_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import SizedFrame, checkpoint_with_size

# Number of low bits of `standing` for the hashed cluster id. The high bits hold log2(cluster size).
CLASS_BITS = 56

# Clusters of fewer than 16 texts share one pool and its posting lists. Others get a pool each.
POOL = f"if(standing < {4 << CLASS_BITS}, 0, standing)"

# Posting lists are further bucketed by set size, in steps of about 4% for the shared pool.
SIZE_CLASS = "if(pool = 0, floor(16 * log2(size)), size)"

# Maximum number of hubs that each text is compared with before the exact search.
HUBS_PER_TEXT = 2


def find_hub_candidates(
    texts: DataFrame, sketches: SizedFrame, similarity: Similarity
) -> DataFrame:
    """Find a few likely matches for each text. This only reduces work for the exact search.

    Each anchor key selects two hubs: its text with the lowest `novelty`, and a random one in case
    the first is an outlier. Lower `novelty` means a text is closer to the centre of its cluster.
    """
    anchors = checkpoint_with_size(
        segments.compute_anchor_keys(texts, similarity)
    ).frame
    hub = struct(col("novelty").alias("other_novelty"), col("doc_id").alias("other_id"))
    hubs = anchors.groupBy("key").agg(
        array(F.min(hub), min_by(hub, xxhash64("key", "doc_id"))).alias("hubs"),
        count("*").alias("n"),
    )
    pairs = lookup_join(
        anchors, hubs.where("n > 1").select("key", inline("hubs")), ["key"]
    )
    pairs = pairs.where("doc_id != other_id").select(
        "doc_id", "other_id", "other_novelty"
    )
    with_sketches = unskewed_lookup_join(pairs.distinct(), sketches, ["doc_id"])
    with_sketches = lookup_join(with_sketches, alias_as_other(sketches), ["other_id"])
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy("other_novelty", "other_id")
    )
    ranked = _within_reach(with_sketches, similarity).withColumn("place", rank)
    return ranked.where(col("place") <= HUBS_PER_TEXT).select(
        "doc_id", "other_id", "distance"
    )


def standing(cluster_id: Column, cluster_size: Column) -> Column:
    size_bits = shiftleft(log2(cluster_size).cast("bigint"), CLASS_BITS)
    return size_bits + shiftrightunsigned(xxhash64(cluster_id), 64 - CLASS_BITS)


def rank_by_component(clusters: DataFrame) -> DataFrame:
    """Compute the rank (`standing`) of each `doc_id` from its `component`."""
    with_sizes = lookup_join(
        clusters, clusters.groupBy("component").count(), ["component"]
    )
    return with_sizes.select(
        "doc_id", standing(col("component"), col("count")).alias("standing")
    )


def find_ambiguous_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `doc_id` with fewer than `need` subsets exclusive to its cluster in some band.

    `probes` is true unless every band has `need` subsets that appear in no higher-ranked cluster.
    """
    subsets = segments.compute_subset_keys(texts, similarity)
    rank_bounds = F.min("standing").alias("low"), F.max("standing").alias("top")
    key_stats = subsets.groupBy("key").agg(*rank_bounds)
    joined = lookup_join(
        subsets, key_stats.where("low < top").drop("low"), ["key"], "left"
    )
    band_counts = joined.groupBy("doc_id", "band", "need").agg(
        expr("count_if(top IS NULL) AS n_own"),
        expr("count_if(top = standing) AS n_led"),
    )
    ambiguous_bands = band_counts.where("n_own < need")
    return ambiguous_bands.groupBy("doc_id").agg(
        expr("any(n_own + n_led < need) AS probes")
    )


def find_exact_candidates(
    texts: DataFrame, sketches: SizedFrame, similarity: Similarity
) -> DataFrame:
    """Return candidates covering every match from a text with `probes` set to a higher-ranked one.

    A text's overlap with the union of a pool is an upper bound on its overlap with any text in that
    pool. Probes skip posting lists whose smallest set is too large to match under that bound. This
    avoids comparing large clusters that fall just below the similarity threshold, and texts that
    share a template but have too much unique content.
    """
    postings = segments.compute_deletion_neighbourhoods(texts, similarity)
    probe_postings = segments.compute_deletion_neighbourhoods(
        texts.where("probes"), similarity
    )
    join_keys = ["key", "is_deletion"]
    probes = checkpoint_with_size(
        _allocate_lookups(probe_postings, _posting_list_stats(postings))
    ).frame
    index = lookup_join(
        postings, probes.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    index = unskewed_lookup_join(
        index.withColumn("pool", expr(POOL)), sketches, ["doc_id"]
    ).selectExpr(
        *join_keys,
        "pool",
        f"{SIZE_CLASS} AS size_class",
        "doc_id AS other_id",
        *(f"{name} AS other_{name}" for name in ("standing", "size", "sketch")),
    )
    index = checkpoint_with_size(index)
    list_keys = [*join_keys, "pool", "size_class"]

    bounds = F.max("other_standing").alias("top"), F.min("other_size").alias("least")
    list_stats = index.frame.groupBy(list_keys).agg(*bounds)
    lookups = many_to_many_join(probes, list_stats, join_keys).where("standing < top")
    overlaps = _compute_pool_overlaps(
        texts, lookups.select("doc_id", "pool").distinct(), similarity
    )
    lookups = unskewed_lookup_join(
        unskewed_lookup_join(lookups, overlaps, ["doc_id", "pool"]),
        sketches,
        ["doc_id"],
    )
    percent = similarity.percent
    lookups = lookups.where(f"{100 + percent} * overlap >= {percent} * (size + least)")
    pairs = many_to_many_join(lookups, index, list_keys)
    candidates = _within_reach(pairs.where("standing < other_standing"), similarity)
    return candidates.select("doc_id", "other_id", "distance").distinct()


def alias_as_other(table: SizedFrame) -> SizedFrame:
    """Prefix columns with `other_` for the right side of a pair. `doc_id` becomes `other_id`."""
    names = (f"other_{name.removeprefix('doc_')}" for name in table.frame.columns)
    return table._replace(frame=table.frame.toDF(*names))


def _compute_pool_overlaps(
    texts: DataFrame, doc_pools: DataFrame, similarity: Similarity
) -> DataFrame:
    """For each (`doc_id`, `pool`), compute the `overlap` with the pool's higher-ranked texts."""
    doc_pools = checkpoint_with_size(doc_pools)
    pooled = texts.select("text", "standing", expr(POOL).alias("pool"))
    pool_texts = lookup_join(
        pooled, doc_pools.frame.select("pool").distinct(), ["pool"], "left_semi"
    )
    pool_shingles = segments.shingles(pool_texts, similarity)
    pool_unions = pool_shingles.groupBy("key", "pool").agg(
        F.max("standing").alias("top")
    )
    probe_texts = unskewed_lookup_join(
        texts.select("doc_id", "text", "standing"), doc_pools, ["doc_id"]
    )
    shared = lookup_join(
        segments.shingles(probe_texts, similarity), pool_unions, ["key", "pool"]
    )
    by_doc_pool = shared.where("standing < top").groupBy("doc_id", "pool")
    return by_doc_pool.agg(count("*").alias("overlap"))


def _posting_list_stats(postings: DataFrame) -> DataFrame:
    """Return the length and maximum rank of both posting lists for each key a probe could match."""
    stats = postings.groupBy("key").agg(
        expr("count_if(NOT is_deletion) AS n_subsets"),
        expr("count_if(is_deletion) AS n_deletions"),
        expr("max(if(is_deletion, -1, standing)) AS top_subset"),
        expr("max(if(is_deletion, standing, -1)) AS top_deletion"),
        expr("min(if(probes, standing, NULL)) AS low"),
    )
    return stats.where(
        "n_subsets > 0 AND low < greatest(top_subset, top_deletion)"
    ).drop("low")


def _allocate_lookups(postings: DataFrame, lists: DataFrame) -> DataFrame:
    """Select the lookups for each text's `need` cheapest units, skipping those that cannot match.

    A segment's first unit looks up its subset key in the subset index. The second also looks up
    that key in the deletion index, and its deletion keys in the subset index. A lookup costs the
    length of its posting list, or zero if the list contains no higher-ranked cluster.
    """
    lookups = (
        lookup_join(postings, lists, ["key"], "left")
        .where("NOT is_deletion OR standing < top_subset")
        .selectExpr(
            *("doc_id", "standing", "band", "need", "segment", "key"),
            "stack(2, false, if(is_deletion, 2, 1), if(standing < top_subset, n_subsets, 0),"
            " true, 2, if(standing < top_deletion AND NOT is_deletion, n_deletions, 0))"
            " AS (among_deletions, unit, cost)",
        )
        .repartition(shuffle_partitions(postings.sparkSession), "doc_id", "band")
    )
    # Costs are cumulative, so a segment's second unit is never selected without its first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc_id", "band", "segment").orderBy("unit")
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        "price", "unit", "segment"
    )
    return (
        lookups.withColumn("price", cumulative_cost)
        .withColumn("place", dense_rank().over(cost_window))
        .where("place <= need AND cost > 0")
        .selectExpr("doc_id", "standing", "key", "among_deletions AS is_deletion")
    )


def _within_reach(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep pairs whose sizes and sketches allow a match. Spark pushes this filter into the join."""
    word_indices = range(segments.SKETCH_WORDS)
    hamming_terms = (
        f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in word_indices
    )
    distance = expr(f"greatest(abs(size - other_size), {' + '.join(hamming_terms)})")
    percent = similarity.percent
    return pairs.withColumn("distance", distance).where(
        f"{100 + percent} * distance <= {100 - percent} * (size + other_size)"
    )
