"""Mix data sources to target weights using weighted sampling without replacement.

Each source's target size is first filled with full epochs over its documents. The remaining budget is
sampled following Efraimidis and Spirakis (2006): each document gets an exponential sampling key divided
by its quality, and documents are selected in ascending key order while their cumulative size fits.

To avoid sorting a whole source in one task, keys are binned, a cumulative sum over the bins locates
the bin where the budget runs out, and only that bin is sorted. This yields one cutoff key per source,
so document text is never shuffled. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.llm.columns import (
    WORD_PATTERN,
    null_safe_join_key,
    row_key,
    text_or_empty,
)
from stopclock.operators.lookup import LookupTable
from stopclock.workspace import materialize

DEFAULT_WEIGHT_CYCLE = (5.0, 2.0, 1.0)
LEAST_QUALITY, GREATEST_QUALITY = 1e-12, 1e12

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def equal_quality(text: Column) -> Column:
    """Return the same weight for every text. See ``QualityRules.weight`` for a learned alternative."""
    return F.lit(1.0)


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = DEFAULT_WEIGHT_CYCLE
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


@dataclass(frozen=True)
class DataMixture:
    """Mixture specification for documents with ``doc_id``, ``text`` and ``source``. Sizes are word counts.

    A total of ``volume`` times the corpus size is split across sources according to ``weights``, a table
    of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources. The source list (one row each) is sorted in a single task.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null text has size 0. ``quality`` maps the text to a sampling
    weight and may reference other columns; documents with a null, NaN or non-positive weight are sampled
    last. Documents are never truncated: the one that crosses the budget is included if that brings the
    total closer to the budget. Duplicate rows share a sampling key, so they are selected or skipped
    together. Results are deterministic for a given seed.
    """

    weights: DataFrame
    volume: float = 1.5
    max_epochs: float = 2.0
    quality: Callable[[Column], Column] = equal_quality
    seed: int = 0

    def allocate(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per row."""
        keyed_df = materialize(
            documents.select("doc_id", "source", _size(), *self._keys())
        )
        planned_df = (
            self._plan(keyed_df).join(keyed_df).withColumn("copies", _copy_count())
        )
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        return planned_df.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row as determined by :meth:`allocate`."""
        plan = self._plan(materialize(documents.select(_size(), *self._keys())))
        planned_df = plan.join(
            documents.select(F.struct("*").alias("document"), *self._keys())
        )
        return planned_df.select(F.inline(F.array_repeat("document", _copy_count())))

    def draw(self) -> Column:
        """Return the sampling key: an exponential variate from a hash of the id and text, divided by quality."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), row_key()), 12) + 0.5
        ) / float(1 << 52)
        quality = F.nanvl(self.quality(text_or_empty()).cast("double"), F.lit(0.0))
        clamped_quality = F.least(
            F.greatest(quality, F.lit(LEAST_QUALITY)), F.lit(GREATEST_QUALITY)
        )
        return -F.log(uniform) / clamped_quality

    def _keys(self) -> tuple[Column, Column]:
        return null_safe_join_key(F.col("source")).alias(
            "source_key"
        ), self.draw().alias("key")

    def _plan(self, keyed_df: DataFrame) -> LookupTable:
        """Compute each source's size, target, number of full epochs and cutoff key for the partial epoch."""
        sources_df = keyed_df.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        budgets_df = self._targets(sources_df).withColumns(
            {
                "epochs": epochs,
                "budget": F.col("target") - epochs * F.col("source_size"),
            }
        )
        budget_lookup = LookupTable.of_computed(budgets_df, ["source_key"])
        plan_df = budget_lookup.table.join(
            _compute_sampling_cutoffs(budget_lookup.join(keyed_df)),
            "source_key",
            "left",
        )
        return LookupTable.of_computed(
            plan_df.drop("documents", "budget"), ["source_key"]
        )

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Compute each source's target size by water-filling. Sources saturate in order of cap / weight.

        For each source, assuming that all earlier sources are capped gives a level (size per unit of weight)
        for the rest. No such level exceeds the true one and one equals it, so the true level is their maximum.
        """
        valid_weights_df = self.weights.filter(
            (F.col("weight") > 0) & ~F.isnan("weight")
        )
        weights_df = valid_weights_df.groupBy(
            null_safe_join_key(F.col("source")).alias("source_key")
        ).agg(F.sum("weight").alias("weight"))
        cap = F.col("source_size") * float(self.max_epochs)
        global_window = Window.partitionBy()
        saturation_window = Window.orderBy(
            (cap / F.col("weight")).asc_nulls_last(), "source_key"
        )
        allocated_size = F.coalesce(
            F.sum(cap).over(saturation_window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0.0)
        )
        remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
            F.sum("weight").over(saturation_window.rowsBetween(*_PRECEDING_ROWS)),
            F.lit(0.0),
        )
        remaining_size = (
            F.sum("source_size").over(global_window) * float(self.volume)
            - allocated_size
        )
        has_weight = F.col("weight").isNotNull()
        levels_df = sources_df.join(weights_df, "source_key", "left").withColumn(
            "level",
            F.when(
                has_weight,
                remaining_size / F.greatest(remaining_weight, F.col("weight")),
            ),
        )
        target = F.when(
            has_weight,
            F.least(cap, F.max("level").over(global_window) * F.col("weight")),
        ).otherwise(0.0)
        return levels_df.select(*sources_df.columns, target.alias("target"))


def _size() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )


def _copy_count() -> Column:
    return (
        F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    ).cast("int")


def _compute_sampling_cutoffs(keyed_df: DataFrame) -> DataFrame:
    """Return the largest sampling key that fits within each source's budget.

    The density of log(key) is at most 1/e regardless of quality. For n documents, a bin of width
    4 / sqrt(n) on the log scale therefore holds at most about 1.5 sqrt(n) of them.
    """
    binned_df = keyed_df.filter("budget > 0").withColumn(
        "bin", F.floor(F.log("key") * F.sqrt("documents") / 4)
    )
    bins_df = binned_df.groupBy("source_key", "budget", "bin").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    preceding_bins = (
        Window.partitionBy("source_key").orderBy("bin").rowsBetween(*_PRECEDING_ROWS)
    )
    cumulative_df = bins_df.withColumns(
        {
            "spent": F.coalesce(F.sum("size").over(preceding_bins), F.lit(0)),
            "key_before": F.max("key").over(preceding_bins),
        }
    )
    cutoff_bins = cumulative_df.filter("spent < budget AND budget <= spent + size")
    cutoff_bins = LookupTable.of_computed(
        cutoff_bins.select("source_key", "bin", "spent", "key_before"),
        ["source_key", "bin"],
    )

    key_window = Window.partitionBy("source_key").orderBy("key")
    ties_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    midpoint = (
        F.col("spent")
        + F.sum("size").over(key_window)
        - F.sum("size").over(ties_window) / 2
    )
    candidate_cutoff = F.when(midpoint <= F.col("budget"), F.col("key")).otherwise(
        F.col("key_before")
    )
    candidates_df = cutoff_bins.join(binned_df).select(
        "source_key", candidate_cutoff.alias("cutoff")
    )
    return candidates_df.groupBy("source_key").agg(F.max("cutoff").alias("cutoff"))
