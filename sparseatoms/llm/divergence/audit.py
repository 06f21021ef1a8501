"""Compare the term distributions of sources with each other and with their language as a whole.

Probabilities are fixed-point integers, so results are exact. The divergence of two probabilities
p and q is the triangular discrimination (p - q)^2 / (p + q). The divergence of two sources is the
sum of that value over the vocabulary.

Most terms are absent from most sources, so the sum is never computed term by term. Instead, a
baseline that assumes the two sources share no terms is derived from their count histograms. Each
term's postings then contribute a correction for the pairs of sources that do share it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from sparseatoms.llm.divergence.index import IndexLimits, term_frequencies
from sparseatoms.plans.joins import lookup_join, many_to_many_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size, scratch_folder
from sparseatoms.sources.tables import save_tables

GROUP_KEYS = ["lang", "source"]
TILE_KEYS = ["lang", "term", "low", "high"]

# Fixed-point scale for probabilities, chosen so that a squared difference fits in 64 bits.
FIXED_POINT_SCALE = 1_000_000_000


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the source divergence audit.

    Attributes:
        min_docs: Minimum document frequency for a term to be in its language's vocabulary.
        smoothing: Additive smoothing constant applied to every count.
        top_terms: Number of terms to report per source.
    """

    min_docs: int = 10
    smoothing: int = 2
    top_terms: int = 10

    def __post_init__(self) -> None:
        if min(self.min_docs, self.smoothing, self.top_terms) < 1:
            raise ValueError("min_docs, smoothing and top_terms must be at least 1")

    def share(self, count: str, n_tokens: str) -> str:
        """Return SQL for a term's fixed-point probability (at least 1), smoothed over `n_terms`."""
        numerator = (
            f"(CAST({count} AS DECIMAL(20)) + {self.smoothing:d}) * {FIXED_POINT_SCALE}"
        )
        return f"1 + {numerator} div greatest({n_tokens} + {self.smoothing:d} * n_terms, 1)"


def audit_sources(
    docs: DataFrame,
    settings: AuditSettings = AuditSettings(),
    limits: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Rank the most divergent sources and terms for each `lang` and `source`.

    Each row has a `part`, `item`, `value` and 1-based `rank`. `part` identifies the ranking:

    - "pair": every other source in the language, ranked by divergence from this source. The
      divergence is 0 if the language's vocabulary is empty.
    - "term": terms overrepresented in this source relative to its language, ranked by divergence.

    Ranks follow descending value, with ties broken by the item's byte order. A source with no terms
    still gets its pair rows, and empty input returns no rows. See `term_frequencies` for how `text`
    is tokenized and how nulls, long texts, duplicate rows and extra columns are handled.
    """
    term_counts = term_frequencies(docs, settings.min_docs, limits)
    folder = scratch_folder(docs.sparkSession, "term-index")
    frequencies = save_tables(folder, frequencies=term_counts)["frequencies"]
    group_stats = checkpoint_with_size(_compute_group_stats(frequencies, settings))
    postings = lookup_join(
        frequencies.where("term != ''"), group_stats, GROUP_KEYS
    ).withColumn("p", expr(settings.share("count", "n_tokens")))
    q = expr(settings.share("total", "lang_tokens"))
    terms = postings.withColumn("q", q).where("p > q")
    terms = terms.selectExpr(
        *GROUP_KEYS, "term AS item", f"{_divergence('p', 'q')} AS value"
    )
    pairs = _rank_items(
        _pair_divergences(postings, group_stats.frame, limits.tile_sources), "pair"
    )
    return pairs.union(
        _rank_items(terms, "term").where(col("rank") <= settings.top_terms)
    )


def _compute_group_stats(frequencies: DataFrame, settings: AuditSettings) -> DataFrame:
    """Compute group and language token counts, vocabulary size and unseen-term probability `p0`."""
    token_count = expr("sum(if(term = '', 0, count))")
    lang_stats = frequencies.groupBy("lang").agg(
        token_count.alias("lang_tokens"), (count_distinct("term") - 1).alias("n_terms")
    )
    group_stats = lookup_join(
        frequencies.groupBy(GROUP_KEYS).agg(token_count.alias("n_tokens")),
        lang_stats,
        ["lang"],
    )
    return group_stats.withColumn("p0", expr(settings.share("0", "n_tokens")))


def _pair_divergences(
    postings: DataFrame, group_stats: DataFrame, tile_sources: int
) -> DataFrame:
    contributions = _disjoint_baseline(postings, group_stats).union(
        _shared_term_corrections(_tiles(postings, tile_sources))
    )
    pair_keys = least("source", "other").alias("a"), greatest("source", "other").alias(
        "b"
    )
    pair_totals = contributions.groupBy("lang", *pair_keys).agg(
        F.sum("value").alias("value")
    )
    return pair_totals.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )


def _disjoint_baseline(postings: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute divergence contributions for each source pair, assuming they share no terms.

    One row per pair treats every term as unseen in both sources. Each remaining row adjusts for
    the terms of one source that have the same probability.
    """
    histogram = postings.groupBy(*GROUP_KEYS, "p0", "p").agg(
        F.count("*").alias("n_terms")
    )
    histogram = histogram.union(
        group_stats.selectExpr(*GROUP_KEYS, "p0", "NULL", "n_terms")
    )
    other_sources = group_stats.selectExpr("lang", "source AS other", "p0 AS q0")
    repartitioned = histogram.repartition(
        shuffle_partitions(group_stats.sparkSession), *GROUP_KEYS, "p"
    )
    joined = many_to_many_join(repartitioned, other_sources, ["lang"])
    source_only = _divergence("p", "q0")
    both_absent = _divergence("p0", "q0")
    return joined.where("if(p IS NULL, source < other, source != other)").selectExpr(
        *GROUP_KEYS,
        "other",
        f"n_terms * if(p IS NULL, {both_absent}, {source_only} - {both_absent}) AS value",
    )


def _tiles(postings: DataFrame, tile_sources: int) -> DataFrame:
    """Hash each shared term's postings into buckets and emit one bounded-size row per bucket pair.

    `users` holds bucket `high`. `others` holds bucket `low`, or is empty if the two are the same.
    """
    n_buckets = f"int(ceil(n_sources / {tile_sources:d}))"
    bucketed = postings.where("n_sources > 1").selectExpr(
        "lang",
        "term",
        "(source, p, p0) AS posting",
        f"pmod(hash(source), {n_buckets}) AS own",
        f"explode(sequence(0, {n_buckets} - 1)) AS met",
    )
    tiled = bucketed.selectExpr(
        "* EXCEPT (met)", "least(own, met) AS low", "greatest(own, met) AS high"
    )
    by_tile = tiled.repartition(
        shuffle_partitions(postings.sparkSession), *TILE_KEYS
    ).groupBy(TILE_KEYS)
    return by_tile.agg(
        expr("collect_list(posting) FILTER (WHERE own = high) AS users"),
        expr("collect_list(posting) FILTER (WHERE own < high) AS others"),
    )


def _shared_term_corrections(tiles: DataFrame) -> DataFrame:
    """Emit a baseline correction per shared term and source pair. Tasks sum these incrementally."""
    left_postings = tiles.selectExpr("*", "posexplode(users) AS (place, a)")
    right_postings_sql = "if(low = high, slice(users, 1, place), others)"
    pairs = left_postings.selectExpr("lang", "a", f"explode({right_postings_sql}) AS b")
    both_present = _divergence("a.p", "b.p")
    both_absent = _divergence("a.p0", "b.p0")
    one_sided_sum = f"({_divergence('a.p', 'b.p0')} + {_divergence('a.p0', 'b.p')})"
    correction = f"{both_present} + {both_absent} - {one_sided_sum} AS value"
    return pairs.selectExpr("lang", "a.source", "b.source AS other", correction)


def _divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
