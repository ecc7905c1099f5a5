"""Deterministic mixing of data sources to target weights, with exact word counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    join_decisions,
    wrap_with_key,
    unwrap_rows,
    words,
)
from tamiz.operators.joins import lookup_join
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize

# Either a mapping from source name to weight, where unlisted sources get weight 0, or a sequence
# of weights cycled over the sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size``, ``target`` and ``taken`` to each document.

    A budget of ``budget_share`` times the corpus size is allocated to sources by weight. A source's
    ``target`` is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others. The target is filled with full epochs, then with documents in a hash order determined by
    ``seed``; the document at the cutoff contributes only the words still needed. ``taken`` is the
    number of words sampled from a document across all epochs.

    Null sources form one group. Null or blank text has size 0 and is never sampled. Rows with null
    ids are treated like any other. Duplicate rows all count; at the cutoff they split the remaining
    words equally, rounded down. Texts of any length are counted in full, empty input gives empty
    output, and the added columns replace input columns of the same name.
    """
    keyed_df = wrap_with_key(docs, source)
    word_counts_df = materialize(
        keyed_df.select(
            *DOCUMENT_KEY,
            F.col("row")[source].cast("string").alias("source"),
            F.size(words(F.col("row.text"))).cast("bigint").alias("size"),
        )
        .groupBy(*DOCUMENT_KEY, "source", "size")
        .agg(F.count("*").alias("copies"), F.sum("size").alias("words"))
    )
    sources_df = materialize(
        word_counts_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets_df = _allocate_budget(
        _assign_weights(sources_df, weights), budget_share, max_epochs
    )

    hashed_df = word_counts_df.withColumn("lot", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
    cumulative_df = running_totals(
        hashed_df, ["source"], ["lot", *DOCUMENT_KEY], {"through": F.col("words")}
    )

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_words = budget % epoch_size - (F.col("through") - F.col("words"))
    partial_epoch_words = _integer_divide(
        F.least(F.greatest(remaining_words, F.lit(0)), "words"), F.col("copies")
    )
    sampled_words = (
        _integer_divide(budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    output_cols = ("size", "source_size", "target", "taken")
    plan_df = lookup_join(cumulative_df, targets_df, ["source"]).withColumn(
        "taken", sampled_words
    )
    joined_df = join_decisions(
        keyed_df, plan_df.select(*DOCUMENT_KEY, *output_cols), "inner"
    )
    return unwrap_rows(joined_df, {name: F.col(name) for name in output_cols})


def draw_mix(plan_df: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` to one row per sampled document and zero-based ``epoch``.

    The ``text`` at a source's cutoff is truncated after the last sampled word.
    """
    sampled_df = plan_df.filter(F.col("taken") > 0).select(F.struct("*").alias("row"))
    text = F.col("row.text")
    size = F.col("row.size")
    sampled_words = F.col("row.taken")
    epochs = F.sequence(F.lit(0), _integer_divide(sampled_words - 1, size).cast("int"))
    remaining_words = sampled_words - F.col("epoch") * size
    suffix = F.element_at(
        F.split(text, F.lit(WORD), (remaining_words + 1).cast("int")), -1
    )
    truncated = F.left(text, F.length(text) - F.length(suffix))
    return unwrap_rows(
        sampled_df.withColumn("epoch", F.explode(epochs)),
        {
            "text": F.when(remaining_words < size, truncated).otherwise(text),
            "epoch": F.col("epoch"),
        },
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _assign_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    flagged_df = sources_df.withColumn("unnamed", source.isNull())
    numbered_df = running_totals(
        flagged_df, [], ["unnamed", "source"], {"number": F.lit(1)}
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return materialize(
        numbered_df.select(*sources_df.columns, weight_array[index].alias("weight"))
    )


def _allocate_budget(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across any number of sources by non-iterative water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Treating a prefix of that order as
    capped and the rest as uncapped underestimates the words per unit of weight unless it is the
    correct prefix, so the maximum over all prefixes is the true rate.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    totals_df = sources_df.agg(F.sum("source_size"), F.sum(F.when(weight > 0, weight)))
    corpus_size, total_weight = totals_df.first()
    weighted_df = sources_df.filter(weight > 0).withColumn("full_at", cap / weight)
    cumulative_df = running_totals(
        weighted_df, [], ["full_at", "source"], {"caps": cap, "weights": weight}
    )
    remaining_words = budget_share * (corpus_size or 0) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - weight), weight
    )
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.greatest(
        F.least(cap.cast("double"), words_per_weight * weight), F.lit(0.0)
    )
    return sources_df.select("source", "source_size", target.alias("target"))
