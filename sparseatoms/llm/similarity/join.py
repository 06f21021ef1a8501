"""Exact Jaccard similarity self-join, returning connected components or matching pairs.

1. Deduplicate identical texts, keeping one representative per group.
2. Count all segment subsets. Most texts have enough unique subsets to rule out any match.
3. Compare the remaining texts with a few hubs, which clusters near-duplicates in linear time.
4. Index texts that may still match across components by their one-deletion neighbourhoods,
   and probe that index with the cheapest segments.

Every match is verified on the words rather than their hashes. A pair is skipped only if it provably
cannot match or is already connected, so the components are exact. `jaccard_links` omits step 3 and
treats each text as a singleton component, so it skips only pairs that cannot match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from sparseatoms.llm.batches import map_texts
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.llm.similarity import candidates, segments
from sparseatoms.llm.similarity.components import connected_components
from sparseatoms.llm.similarity.screening import count_shared_subsets
from sparseatoms.llm.similarity.shingles import Similarity
from sparseatoms.plans.arrow import Batches
from sparseatoms.plans.joins import unskewed_lookup_join, lookup_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size, checkpoint_with_metrics

ROW_KEY = ["doc_id", "digest"]


@dataclass(frozen=True)
class Links:
    """Self-join result in which identical texts are represented by their smallest id.

    `pairs` has one row per matching pair of representatives: `doc_id`, the larger `other_id`, and
    their `jaccard` similarity. `members` has each `doc_id`, its `n_shingles` and `representative`.
    """

    pairs: DataFrame
    members: DataFrame

    def per_document(self) -> DataFrame:
        """Return the `jaccard_components` columns plus `n_links`, each document's match count.

        Exact duplicates are counted from their group size, without materializing their pairs.
        """
        members = self.members.withColumnRenamed("representative", "node")
        group_sizes = checkpoint_with_size(
            members.groupBy("node").agg(count("*").alias("n"))
        )
        edges = self.pairs.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (own, node)"
        )
        neighbour_counts = lookup_join(edges, group_sizes, ["node"]).selectExpr(
            "own AS node", "n"
        )
        duplicate_counts = group_sizes.frame.selectExpr("node", "n - 1 AS n")
        degrees = (
            neighbour_counts.union(duplicate_counts)
            .groupBy("node")
            .agg(F.sum("n").alias("n_links"))
        )
        with_degrees = lookup_join(
            members, degrees.where("n_links > 0"), ["node"], "left"
        )
        labels = connected_components(self.pairs.drop("jaccard"))
        return _with_component(with_degrees, labels, "node", "component_id").selectExpr(
            "doc_id", "n_shingles", "component_id", "coalesce(n_links, 0) AS n_links"
        )


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    A null text is treated as empty and forms a singleton component. Texts are never truncated.
    For duplicate `doc_id`s, the text with the lowest SHA-256 is used. Rows with a null id are
    ignored, as are all other columns.
    """
    members, candidate_texts = _screen_documents(docs, similarity)
    labels = _cluster_texts(candidate_texts, similarity)
    return lookup_join(members, labels, ["node"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in each component, preserving all columns."""
    duplicates = jaccard_components(docs, similarity).where("doc_id != component_id")
    return unskewed_lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )


def jaccard_links(docs: DataFrame, similarity: Similarity = Similarity()) -> Links:
    """Find all matching pairs of distinct texts.

    Nulls and duplicate ids are handled as in `jaccard_components`.

    The cost grows with the number of matches: n near-duplicates produce up to n^2/2 pairs. If only
    the clusters are needed, `jaccard_components` avoids that cost.
    """
    members, candidate_texts = _screen_documents(docs, similarity)
    texts = candidate_texts.select("doc_id", "text")
    sketches = checkpoint_with_size(segments.compute_sketches(texts, similarity))
    singleton_columns = {
        "standing": candidates.standing(col("doc_id"), lit(1)),
        "probes": lit(True),
    }
    candidate_pairs = _checkpoint(
        candidates.find_exact_candidates(
            texts.withColumns(singleton_columns), sketches, similarity
        )
    )
    pairs = _score_pairs(candidate_pairs, texts, similarity).selectExpr(
        "least(doc_id, other_id) AS doc_id",
        "greatest(doc_id, other_id) AS other_id",
        "jaccard",
    )
    return Links(
        _checkpoint(pairs),
        members.selectExpr("doc_id", "n_shingles", "node AS representative"),
    )


def _screen_documents(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each id with its representative `node`, and the texts of nodes that may match."""
    texts = docs.dropna(subset="doc_id").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    profiles = _checkpoint(segments.compute_profiles(texts, similarity))
    members, metrics = checkpoint_with_metrics(
        _with_representatives(profiles), total="coalesce(sum(n_shingles), 0)"
    )
    representatives = members.where("doc_id = node")

    duplicates = profiles.select(*ROW_KEY).join(representatives, ROW_KEY, "left_anti")
    distinct_texts = unskewed_lookup_join(texts, duplicates, ROW_KEY, "left_anti")
    shared_counts = count_shared_subsets(distinct_texts, metrics["total"], similarity)
    candidate_docs = (
        representatives.select(*ROW_KEY, "n_shingles", inline("bands"))
        .join(shared_counts, ["doc_id", "band"], "left")
        .withColumn("novelty", expr("(spare - coalesce(n_shared, 0)) / n_shingles"))
        .where("novelty < 0")
        .groupBy(*ROW_KEY)
        .agg(F.min("novelty").alias("novelty"))
    )
    candidate_docs = unskewed_lookup_join(texts, candidate_docs, ROW_KEY).drop("digest")
    return members, _checkpoint(
        _repartition_for_parallelism(candidate_docs, "doc_id").distinct()
    )


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Deduplicate by id and add `node`, the smallest id with the same text."""
    min_profile = F.min(struct("digest", "n_shingles", "bands")).alias("row")
    docs = _checkpoint(
        profiles.groupBy("doc_id").agg(min_profile).select("doc_id", "row.*")
    )
    groups = docs.where("n_shingles > 0").groupBy("digest")
    duplicate_groups = groups.agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    ).where("n > 1")
    joined = lookup_join(docs, duplicate_groups.drop("n"), ["digest"], "left")
    return joined.withColumn("node", coalesce("node", "doc_id"))


def _cluster_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node` and `component` for every text connected to one with a smaller id."""
    sketches = checkpoint_with_size(
        segments.compute_sketches(texts.select("doc_id", "text"), similarity)
    )
    hub_pairs = _checkpoint(candidates.find_hub_candidates(texts, sketches, similarity))
    labels = connected_components(_verify_pairs(hub_pairs, texts, similarity))

    ids = sketches.frame.select("doc_id")
    components = _checkpoint(_with_component(ids, labels, "doc_id", "component"))
    ranked = unskewed_lookup_join(
        texts.drop("novelty"), candidates.rank_by_component(components), ["doc_id"]
    )
    ambiguous = checkpoint_with_size(
        candidates.find_ambiguous_texts(ranked, similarity)
    )
    if ambiguous.n_rows == 0:
        return labels
    texts = _checkpoint(unskewed_lookup_join(ranked, ambiguous, ["doc_id"]))

    # Verify each text's nearest candidate first: a match makes most of its other pairs redundant.
    pairs = _checkpoint(candidates.find_exact_candidates(texts, sketches, similarity))
    nearest = pairs.groupBy("doc_id").agg(
        F.min(struct("distance", "other_id")).alias("pair")
    )
    nearest = _checkpoint(nearest.select("doc_id", "pair.other_id"))
    labels = connected_components(
        labels.union(_verify_pairs(nearest, texts, similarity))
    )

    pairs = _with_component(pairs, labels, "doc_id", "own")
    pairs = _with_component(pairs, labels, "other_id", "other").where("own != other")
    remaining = checkpoint_with_size(
        pairs.join(nearest, ["doc_id", "other_id"], "left_anti")
    )
    if remaining.n_rows == 0:
        return labels
    return connected_components(
        labels.union(_verify_pairs(remaining.frame, texts, similarity))
    )


def _with_component(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = lookup_join(df, labels.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint_with_size(df).frame


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Use all shuffle partitions for work that Spark would underestimate from its input size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `doc_id` and `other_id` of the pairs that meet the similarity threshold."""
    return _score_pairs(pairs, texts, similarity).drop("jaccard")


def _score_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity.

    A hub's pairs are salted to avoid skew, and its text is replicated once per salt in use.
    """
    id_cols = ["doc_id", "other_id"]

    def score_batches(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            scores = [
                similarity.of_link(
                    get_shingles(text.as_py()), get_shingles(other_text.as_py())
                )
                for text, other_text in zip(
                    batch["text"], batch["other_text"], strict=True
                )
            ]
            scored = batch.select(id_cols).append_column(
                "jaccard", pa.array(scores, pa.float64())
            )
            yield scored.filter(scored["jaccard"].is_valid())

    n_salts = shuffle_partitions(pairs.sparkSession)
    pairs = pairs.select(*id_cols, pmod(xxhash64("doc_id"), lit(n_salts)).alias("salt"))
    texts = texts.select("doc_id", col("text").cast("binary"))
    hubs = pairs.groupBy("other_id").agg(explode(collect_set("salt")).alias("salt"))
    hubs = hubs.join(texts.toDF("other_id", "other_text"), "other_id")
    salted = _repartition_for_parallelism(
        pairs.join(texts, "doc_id"), "other_id", "salt"
    )
    joined = salted.join(hubs, ["other_id", "salt"])
    id_fields = pairs.select(*id_cols).schema.toNullable().toDDL()
    return map_texts(joined, score_batches, f"{id_fields}, jaccard double")
