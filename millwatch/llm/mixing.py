"""Mix sources to target weights with systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.corpus import deduplicate_by_id, total
from millwatch.operators.frames import aggregate, broadcast_if_small, derive
from millwatch.operators.ordering import add_global_row_number
from millwatch.storage.scratch import checkpoint_dataframe, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OFFSET_STEPS = 2**30


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count) for each document.

    A null text has size 0. Documents are deduplicated with `deduplicate_by_id`. Other columns are
    ignored.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    return materialize(
        deduplicate_by_id(documents).select(
            "doc_id", "source", word_count.alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = derive(sizes.select("source").distinct(), unnamed="source IS NULL")
    weight = F.lit([float(value) for value in weights])[
        F.expr(f"int((position - 1) % {len(weights)})")
    ]
    return add_global_row_number(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(
        checkpoint_dataframe(sources.withColumnRenamed("source", "listed"))
    )
    return df.join(lookup_df, F.expr("source <=> listed"), "left").drop("listed")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    Each iteration runs one aggregation, and every iteration but the last caps more sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document in `sizes` to include in the mix.

    A budget of `share` times the total word count is split across sources by their `weight` in
    `weights`. Each source is capped at `max_epochs` times its size, and the excess is redistributed
    to the others. A null source is treated like any other. Sources with no positive weight or no
    words are not sampled. Weights of duplicate source entries are summed.

    The expected number of copies of each document is `target / source_size`. These expectations
    form a running sum per source, starting from an offset derived from `seed`, and a document gets
    one copy for each integer the sum crosses at its row. Documents are ordered by size and then id,
    so the sampled word count differs from the target by less than the source's longest document.
    The ordered rows are partitioned evenly, so skewed sources are supported.

    Adds `source_size`, `target`, `copies` and `taken` (the word count across all copies).
    """
    numbered_df = add_global_row_number(sizes, ["source", "size", "doc_id"])
    source_weights = aggregate(weights, ["source"], weight="double(sum(weight))")
    source_totals = aggregate(
        numbered_df, ["source"], source_size="sum(size)", first="min(position)"
    )
    sources = checkpoint_dataframe(
        derive(
            _join_on_source(source_totals, source_weights),
            weight="greatest(weight, 0D)",
        )
    )
    targets = _allocate_budget(
        sources, share * total(sources, "source_size"), max_epochs
    )
    rates = derive(
        targets,
        rate="coalesce(try_divide(target, source_size), 0D)",
        offset=f"pmod(xxhash64(source, {int(seed)}L), {_OFFSET_STEPS}) / {_OFFSET_STEPS}",
    )
    # Keep the rate's integer part out of the running sum, where rounding could add an extra copy.
    cumulative_copies = (
        "floor(offset + (rate - floor(rate)) * (position - first + {}))".format
    )
    plan = derive(
        _join_on_source(numbered_df, rates),
        copies=f"floor(rate) + {cumulative_copies(1)} - {cumulative_copies(0)}",
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def replicate_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its number of `copies` in `plan`, preserving all columns."""
    copy_counts = broadcast_if_small(
        checkpoint_dataframe(plan.where("copies > 0").select("doc_id", "copies"))
    )
    joined_df = (
        deduplicate_by_id(documents)
        .selectExpr("doc_id", "struct(*) AS row")
        .join(copy_counts, "doc_id")
    )
    return joined_df.selectExpr("row", "explode(sequence(1, copies))").select("row.*")
