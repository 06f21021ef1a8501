"""Weighted source mixing, interleaved so that every window of the output has the target proportions.

Each source is a stream of documents, reshuffled every epoch and split into fixed-size blocks.
Slot i maps to the point (i * golden ratio) mod 1 and is assigned to the source whose subinterval
of [0, 1) contains that point. A source's k-th slot then receives its k-th block.

Sources, slots and documents all stay in DataFrames. Running totals and ranks use range
partitioning, so a source of any size is distributed across as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)

from sparseatoms.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    sanitize_text,
    record,
)
from sparseatoms.plans.joins import unskewed_lookup_join, lookup_join
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import (
    checkpoint_frame,
    checkpoint_with_size,
    checkpoint_with_metrics,
)
from sparseatoms.plans.ordering import key_positions, rank_within, with_offsets

# Fixed-point scale for points. GOLDEN_STEP is the golden ratio's fractional part at this scale.
POINT_SCALE = 1 << 56
GOLDEN_STEP = (isqrt(5 * POINT_SCALE**2) - POINT_SCALE) // 2

# Gaps between n golden-ratio points are below 2/n, so two slots per block cover every block.
SLOTS_PER_BLOCK = 2

# Bin size, in blocks, used to turn the point-in-interval range join into an equi-join.
BLOCKS_PER_CELL = 64


@dataclass(frozen=True)
class Mix:
    """The scheduled document pieces of a mix, with per-document statistics.

    `pieces` defines the output order by `slot` and `position`, the offset within the block. Each
    piece is `n_tokens` tokens of `doc_id` starting at `first_token`, in its source's `epoch`. Slots
    are skipped only near the end, once their source has run out of blocks.

    `documents` lists each `doc_id` with its `size`, its source's `source_size` and `target`, and the
    number of tokens `taken` from it across all epochs.
    """

    pieces: DataFrame
    documents: DataFrame


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and the word count of `text` as `size` (0 for null text)."""
    return checkpoint_frame(
        docs.select(
            "doc_id",
            "source",
            count_matches(sanitize_text("text"), WORD_PATTERN).alias("size"),
        )
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    source_keys = docs.select(_source_key())
    weight = array(*map(lit, pattern))[col("place") % len(pattern)]
    indexed_keys = key_positions(source_keys, "key", "place").frame
    return indexed_keys.select(
        col("key.name").alias("source"), weight.cast("double").alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix documents (`doc_id`, `source`, `size` in tokens) by `weights` (`source`, `weight`).

    The budget, `budget_share` of all tokens, is allocated to sources by weight. Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed to the others.
    Each source contributes its target rounded to a whole token, so only its last block can be
    partial and only its last document truncated.

    A null source is treated like any other source. Null or negative sizes and weights count as 0,
    as do missing weights. Multiple weights for a source are summed. Rows are deduplicated by
    `doc_id`, keeping the largest. Rows with a null `doc_id` and extra columns are ignored. Empty
    input produces an empty mix. The result is deterministic for a given `seed`, regardless of row
    order or partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and blocks must be positive"
        )
    size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
    deduplicated = (
        sizes.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct(size, _source_key())).alias("row"))
    )
    docs = checkpoint_frame(deduplicated.select("doc_id", "row.*"))
    sources, n_blocks = _plan_sources(
        docs, weights, budget_share, max_epochs, block_tokens
    )
    blocks = _pack_blocks(docs, sources, block_tokens, seed)
    pieces = blocks.join(_schedule_blocks(sources, n_blocks), "block")

    token_counts = pieces.groupBy("doc_id").agg(F.sum("n_tokens").alias("taken"))
    docs_with_targets = lookup_join(
        docs, sources.select("key", "source_size", "target"), ["key"]
    )
    doc_stats = docs_with_targets.join(token_counts, "doc_id", "left").fillna(
        {"taken": 0}
    )
    return Mix(
        pieces.select("slot", "position", "doc_id", "epoch", "first_token", "n_tokens"),
        doc_stats.select("doc_id", "size", "source_size", "target", "taken"),
    )


def extract_mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one document row per piece of `mix`, with `text` sliced to that piece.

    `mix` must be built from `compute_word_counts`. Whitespace stays with the preceding word, so a
    document's pieces concatenate to its text, however many blocks it spans. Texts without words
    produce no pieces. Rows are deduplicated by `doc_id`, keeping the largest. Columns that also
    exist in `mix.pieces` are replaced.
    """
    piece_cols = [name for name in mix.pieces.columns if name != "doc_id"]
    pieces_by_doc = mix.pieces.groupBy("doc_id").agg(
        collect_list(struct(*piece_cols)).alias("pieces")
    )

    def add_piece_texts(words: Column) -> Column:
        def add_text(piece: Column) -> Column:
            piece_words = F.slice(words, piece["first_token"] + 1, piece["n_tokens"])
            return piece.withField("text", array_join(piece_words, ""))

        return transform("pieces", add_text)

    joined = unskewed_lookup_join(
        _keep_largest_per_id(docs.drop("pieces", *piece_cols)),
        pieces_by_doc,
        ["doc_id"],
    )
    pieces_with_text = let(
        extract_matches(sanitize_text("text"), r"\s*+\S++\s*+"), add_piece_texts
    )
    pieces = joined.withColumn("pieces", explode(pieces_with_text))
    return pieces.withColumns(
        {name: col("pieces")[name] for name in ["text", *piece_cols]}
    ).drop("pieces")


def _keep_largest_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the most words per `doc_id`, shuffling text only for duplicate IDs."""
    duplicate_ids = checkpoint_with_size(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.n_rows == 0:
        return docs
    sort_key = struct(
        count_matches(sanitize_text("text"), WORD_PATTERN), _source_key(), "text"
    )
    largest_row = max_by(struct("*"), sort_key).alias("row")
    deduplicated = (
        unskewed_lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(largest_row)
    )
    return unskewed_lookup_join(docs, duplicate_ids, ["doc_id"], "left_anti").union(
        deduplicated.select("row.*")
    )


def _source_key() -> Column:
    """Build a null-safe join key for `source` that sorts nulls last."""
    return record(is_null=isnull("source"), name=col("source")).alias("key")


def _plan_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    block_tokens: int,
) -> tuple[DataFrame, int]:
    """Return each source's target, quota, epoch count and block range, plus the total block count."""
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sizes_and_weights = docs.select(
        "key", "size", lit(0.0).alias("weight")
    ).unionByName(weights.select(_source_key(), lit(0).alias("size"), weight))
    totals = F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    sources, metrics = checkpoint_with_metrics(
        sizes_and_weights.groupBy("key").agg(*totals),
        n_tokens="coalesce(sum(source_size), 0)",
    )
    cap = max_epochs * col("source_size")
    plan = (
        sources.withColumn(
            "target", _capped_share(sources, budget_share * metrics["n_tokens"], cap)
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "n_epochs", expr("(quota + source_size - 1) div greatest(source_size, 1)")
        )
        .withColumn(
            "n_blocks", expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
        )
    )
    plan_with_offsets = with_offsets(
        plan, ["key"], first_block="n_blocks", stream_start="(n_epochs * source_size)"
    )
    sources, metrics = checkpoint_with_metrics(
        plan_with_offsets.frame, n_blocks="coalesce(sum(n_blocks), 0)"
    )
    return sources, metrics["n_blocks"]


def _capped_share(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate `budget` by water-filling: each source gets min(cap, level * weight).

    The level rises until the allocations sum to the budget or every weighted source is capped.
    """
    weight, level = col("weight"), 0.0
    while True:
        is_capped = cap <= level * weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - capped_tokens) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level:
            return least(cap.cast("double"), level * weight)
        level = next_level


def _pack_blocks(
    docs: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document piece."""
    streams = sources.where("quota > 0").select(
        "key", "first_block", "stream_start", "quota", "n_epochs"
    )
    doc_epochs = lookup_join(docs.where("size > 0"), streams, ["key"]).selectExpr(
        "* EXCEPT (key, n_epochs)", "explode(sequence(0, int(n_epochs) - 1)) AS epoch"
    )
    sort_keys = [
        "first_block",
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_id"),
        "doc_id",
    ]
    return (
        with_offsets(doc_epochs, sort_keys, offset="size")
        .frame.withColumn("begin", expr("offset - stream_start"))
        .withColumn("end", expr("least(begin + size, quota)"))
        .where("begin < quota")
        .withColumn(
            "rank",
            expr(
                f"explode(sequence(begin div {block_tokens}, (end - 1) div {block_tokens}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(begin, rank * {block_tokens})"))
        .selectExpr(
            "first_block + rank AS block",
            f"cut % {block_tokens} AS position",
            "doc_id",
            "epoch",
            "cut - begin AS first_token",
            f"least(end, (rank + 1) * {block_tokens}) - cut AS n_tokens",
        )
    )


def _schedule_blocks(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Assign a `slot` to each `block`."""
    spark = sources.sparkSession
    fraction_sql = f"pmod(CAST(id AS DECIMAL(19)) * {GOLDEN_STEP}BD, {POINT_SCALE}BD)"
    points = (
        spark.range(
            0, SLOTS_PER_BLOCK * n_blocks, numPartitions=shuffle_partitions(spark)
        )
        .selectExpr(
            "id AS slot", f"{fraction_sql} * {n_blocks}BD div {POINT_SCALE}BD AS point"
        )
        .withColumn("cell", expr(f"point div {BLOCKS_PER_CELL}"))
    )
    intervals = (
        sources.where("n_blocks > 0")
        .selectExpr("first_block", "first_block + n_blocks - 1 AS last_block")
        .selectExpr(
            "*",
            f"explode(sequence(first_block div {BLOCKS_PER_CELL},"
            f" last_block div {BLOCKS_PER_CELL})) AS cell",
        )
    )
    slots = (
        lookup_join(points, intervals, ["cell"])
        .where("point BETWEEN first_block AND last_block")
        .select("slot", "first_block", "last_block")
    )
    ranked_slots = rank_within(slots, ["first_block"], ["slot"])
    assignments = ranked_slots.withColumn("block", expr("first_block + rank - 1"))
    return assignments.where("block <= last_block").select("block", "slot")
