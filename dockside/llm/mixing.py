"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with a fixed word count. Blocks are allocated to sources by highest
quotient, then to each source's shards in the same way, so every shard gets an integer quota. Each
shard arranges its documents in a ring in seeded order and samples its quota of consecutive blocks
from a seeded offset, making multiple passes if its source is upsampled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from dockside.functions.expressions import comma_separated, alias_exprs
from dockside.llm.documents import AS_ROW_KEY, ROW_KEY, join_annotations, word_count
from dockside.operators.joins import null_safe_join
from dockside.operators.skew import salted_join
from dockside.operators.windows import OrderedGroups, row_number, running_sum
from dockside.sources.scratch import stage, stage_with_metrics

# Limit the block size so the smallest target spans this many blocks, if it has enough words.
_BLOCKS_IN_SMALLEST_TARGET = 1000


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    shard_documents: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    Returns one row per row of `docs`, including duplicates: `doc_id`, `version`, `source`, `size`
    (word count; 0 for null text), `source_size`, the source's `target`, and `taken` (words sampled
    across all passes). A null source is treated as a regular source. The result is deterministic
    for the same rows and seed.

    Args:
        docs: rows with `doc_id`, `text` and `source`.
        weights: `(source, weight)`. Sources without a positive weight are not sampled.
        share: the size of the mix, as a multiple of the total word count.
        max_passes: the maximum number of times a word can be sampled. A source's shortfall is
            redistributed among the other sources by weight.
        block_words: the maximum block size in words.
        shard_documents: the approximate number of documents per shard, sorted together in one task.
    """
    doc_sizes = stage(
        docs.selectExpr(*AS_ROW_KEY, "source", f"{word_count('text')} AS size")
    )
    sources = doc_sizes.groupBy("source").agg(
        *alias_exprs(
            source_size="sum(size)", shards=f"ceil(count(*) / {shard_documents})"
        )
    )
    sources, metrics = stage_with_metrics(
        _with_targets(sources, weights, share, max_passes),
        words="coalesce(sum(target), 0)",
        least="coalesce(min(nullif(target, 0)), 0)",
        sources="count(*)",
    )
    block_size = max(
        1, min(block_words, int(metrics["least"] / _BLOCKS_IN_SMALLEST_TARGET))
    )
    total_words = round(metrics["words"])
    parties = sources.selectExpr(
        "*",
        "target AS votes",
        f"{max(total_words, 1)}L AS all_votes",
        f"{round(total_words / block_size)}L AS seats",
        f"{metrics['sources']}L AS parties",
    )
    sources = stage(apportion_sainte_lague(parties, [], "source"))

    sharded = stage(
        salted_join(doc_sizes, sources, ["source"], spread_by=ROW_KEY).selectExpr(
            "*", f"pmod(xxhash64({comma_separated(ROW_KEY)}, {seed}), shards) AS shard"
        )
    )
    shards = sharded.groupBy("source", "shard").agg(
        *alias_exprs(
            shard_size="sum(size)",
            votes="sum(size)",
            all_votes="greatest(max(source_size), 1)",
            seats="max(quota)",
            parties="max(shards)",
        )
    )
    quotas = apportion_sainte_lague(shards, ["source"], "shard")
    with_quotas = null_safe_join(
        sharded.drop("quota"), quotas, ["source", "shard"], "inner"
    )
    return _sample_blocks(with_quotas, block_size, max_passes, seed)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: one row per planned pass of a document, with a 1-based `pass_no`.

    Texts are never truncated. The sampled blocks partially cover at most two documents per shard,
    and a partial pass is included if it covers at least half of the document. Documents without
    words are excluded.
    """
    plan_by_doc = plan.filter("size > 0").groupBy(*ROW_KEY)
    passes = plan_by_doc.agg(
        *alias_exprs(passes="int(round(sum(taken) / sum(size)))")
    ).filter("passes > 0")
    return join_annotations(docs, passes, pass_no="explode(sequence(1, found.passes))")


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources, sorted by code point with null last."""
    sources, metrics = stage_with_metrics(
        docs.selectExpr("source", "source IS NULL AS is_null").distinct(),
        sources="count(*)",
    )
    ordering = OrderedGroups.whole_table(
        sources, metrics["sources"], ["is_null", "source"]
    )
    weight = f"array({comma_separated(f'{w}D' for w in cycle)})[int((place - 1) % {len(cycle)})]"
    return ordering.annotate(sources, place=row_number()).selectExpr(
        "source", f"{weight} AS weight"
    )


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Allocate each group's seats to the highest quotients votes / 1, votes / 3, votes / 5, ...

    Each row of `parties` holds a party's `votes` and its group's `all_votes`, `seats` and number of
    `parties`. These four columns are replaced by the allocated `quota`. Ties are broken by
    `party_col`, ascending.

    The final divisor is within half a seat per party of the proportional divisor. Most seats are
    therefore guaranteed, and only about two per party need ranking, regardless of the seat count.
    """
    seat_bound = "floor(votes / all_votes * (seats {} (parties / 2 + 1)) + 0.5)".format
    with_bounds = parties.selectExpr(
        "*",
        f"greatest({seat_bound('-')}, 0) AS certain",
        f"{seat_bound('+')} + 1 AS most",
    )
    guaranteed = "struct(double('inf') AS quotient, certain AS claimed)"
    nth_seat = "n -> struct(double(votes / (2 * n - 1)) AS quotient, 1L AS claimed)"
    contested = f"transform(sequence(certain + 1, most), {nth_seat})"
    candidates_expr = f"inline(array_prepend({contested}, {guaranteed}))"
    candidates = stage(with_bounds.selectExpr(*parties.columns, candidates_expr))
    ordering = OrderedGroups.sized_on(
        candidates, group_cols, ["quotient DESC", party_col]
    )
    ranked = ordering.annotate(candidates, filled=running_sum("claimed"))
    output_cols = parties.drop("votes", "all_votes", "seats", "parties").columns
    return ranked.groupBy(*output_cols).agg(
        *alias_exprs(quota="sum(if(filled <= seats, claimed, 0))")
    )


def _with_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted, metrics = stage_with_metrics(
        null_safe_join(sources, positive_weights, ["source"], "left").selectExpr(
            *sources.columns,
            "double(weight) AS weight",
            f"source_size * {max_passes} AS supply",
            f"source_size * {max_passes} / weight AS exhausted_at",
        ),
        words="coalesce(sum(source_size), 0)",
        sources="count(*)",
    )
    # Water-filling: each target is min(supply, weight * level). Each prefix of the sources, in
    # order of exhaustion, gives a candidate level when fully consumed; `level` is the maximum.
    ordering = OrderedGroups.whole_table(
        weighted, metrics["sources"], ["exhausted_at DESC", "source"]
    )
    running_totals = ordering.annotate(
        weighted.filter("weight > 0"),
        supply_left=running_sum("supply"),
        weight_left=running_sum("weight"),
    )
    total_supply = weighted.filter("weight > 0").select(F.sum("supply")).scalar()
    unmet_demand = lit(share * metrics["words"]) - (total_supply - col("supply_left"))
    level = (
        running_totals.select(F.max(unmet_demand / col("weight_left"))).first()[0]
        or 0.0
    )
    target = least(col("supply").cast("double"), coalesce("weight", lit(0.0)) * level)
    return weighted.select(*sources.columns, target.alias("target"))


def _sample_blocks(
    docs: DataFrame, block_size: int, max_passes: int, seed: int
) -> DataFrame:
    order = f"xxhash64({seed}, {comma_separated(ROW_KEY)}), {comma_separated(ROW_KEY)}"
    end = f"sum(size) OVER (PARTITION BY source, shard ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    ring_size = "greatest(shard_size, 1)"
    offset = f"pmod(xxhash64(source, shard, {seed}), ceil({ring_size} / {block_size})) * {block_size}"
    with_offsets = docs.selectExpr(
        "*",
        f"pmod({end} - size - {offset}, {ring_size}) AS start",
        f"least(quota * {block_size}, shard_size * {max_passes}) AS run",
    )
    remainder = f"run % {ring_size}"
    before_wrap = f"greatest(least({remainder} - start, size), 0)"
    after_wrap = f"greatest(least(start + size - {ring_size}, {remainder}), 0)"
    taken_expr = f"(run div {ring_size}) * size + {before_wrap} + {after_wrap} AS taken"
    return with_offsets.selectExpr(
        *ROW_KEY, "source", "size", "source_size", "target", taken_expr
    )
