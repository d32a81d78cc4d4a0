"""Curriculum data mixing with source weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. Its integral determines the source's share of the word budget.
The source's cumulative demand grows with the running integral, and each document is placed at the
point where that demand reaches it.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import document_key, key_hash, settle, with_running_totals
from fleetlake.llm.words import WORD_PATTERN
from fleetlake.operators.joins import lookup_join

Schedule = Sequence[float]

_HIGH_REPEAT_THRESHOLD = 1000


def assign_round_robin(*schedules: Schedule) -> Column:
    """Assign schedules to sources round-robin, ordered by source name (code point order, nulls last)."""
    return _schedules_literal(schedules)[
        (F.col("source_rank") % len(schedules)).cast("int")
    ]


def assign_by_name(schedules: Mapping[str, Schedule], others: Schedule) -> Column:
    """Assign schedules by source name, using ``others`` as the default for unlisted sources."""
    source_names = F.lit(list(schedules)).cast("array<string>")
    index = F.coalesce(F.array_position(source_names, F.col("source")), F.lit(0))
    return _schedules_literal([others, *schedules.values()])[index.cast("int")]


def _schedules_literal(schedules: Sequence[Schedule]) -> Column:
    if (
        len({len(schedule) for schedule in schedules}) != 1
        or len(schedules[0]) < 2
        or min(map(min, schedules)) < 0
    ):
        raise ValueError(
            "Schedules need equally many weights, at least two and none negative"
        )
    return F.lit([[float(weight) for weight in schedule] for schedule in schedules])


class Curriculum:
    """A training mix of ``docs`` (``doc_id``, ``source``, ``text``), weighted by a per-source ``schedule``.

    Build ``schedule`` with ``assign_round_robin`` or ``assign_by_name``.

    The word budget, ``budget`` times the total word count, is allocated to sources in proportion to
    their mean weights. Each source is capped at ``max_epochs`` times its word count, and any shortfall
    is redistributed to the others in the same way. Each source is shuffled by ``seed``, read in the
    same order every epoch, and cut off at the document boundary nearest its target. Documents are never
    truncated, so the one that best closes the remaining gap is added to or removed from the last epoch.

    A null source is treated as a separate source. Null or blank texts have no words and are never
    sampled. Null and duplicate ids are allowed, and duplicate rows count as separate documents.
    Documents at the same position keep their shuffled order. Other columns only break ties between
    identical texts, so results are deterministic regardless of partitioning. Empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: Column,
        budget: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "The budget must not be negative, and max_epochs must be positive"
            )
        metadata_hash = key_hash(F.to_json(F.struct("*").dropFields("text")))
        self._docs = docs.select(
            document_key().withField("others", metadata_hash).alias("key"),
            F.struct("*").alias("row"),
        )
        doc_sizes = settle(
            self._docs.select(
                "key",
                F.struct("row.source").alias("group"),
                F.coalesce(F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0))
                .cast("long")
                .alias("size"),
                F.xxhash64(F.lit(seed), "key.doc_id", "key.text_hash").alias("draw"),
                F.monotonically_increasing_id().alias("number"),
            )
        )
        self._sources = _plan_sources(doc_sizes, schedule, budget, max_epochs)
        order_by = [F.asc_nulls_last("group.source"), "draw", "key", "number"]
        doc_offsets = with_running_totals(
            doc_sizes, order_by, {"offset": F.col("size")}
        )
        queue = lookup_join(doc_offsets, self._sources, "group", "inner").withColumn(
            "demands", _cumulative_demands(ceil(max_epochs))
        )
        self._queue = _adjust_to_targets(queue)

    def shares(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled word count (``taken``).

        ``positions`` has one entry per occurrence in the mix: the number of training words before the
        document's midpoint. Rows are sorted by first position, with unsampled documents last.
        """
        sampled_words = (F.size("positions") * F.col("size")).alias("taken")
        sorted_docs = self._placed().orderBy(
            F.get("positions", 0).asc_nulls_last(), "draw", "number"
        )
        return sorted_docs.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "group.source",
            "positions",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs``, one per occurrence, range-partitioned and sorted by position."""
        positions = settle(
            self._placed().select(
                "key", "draw", F.explode("positions").alias("position")
            )
        )
        unique_docs = self._docs.groupBy("key").agg(
            F.first("row").alias("row"), F.count("*").alias("repeats")
        )
        # Most texts reuse the groupBy partitioning. Only heavily duplicated keys need a skew-tolerant join.
        is_hot_key = F.col("repeats") > _HIGH_REPEAT_THRESHOLD
        joined = positions.join(unique_docs.where(~is_hot_key), "key")
        joined = joined.unionByName(
            lookup_join(positions, unique_docs.where(is_hot_key), "key", "inner")
        )
        return joined.orderBy("position", "draw").select("row.*")

    def _placed(self) -> DataFrame:
        schedule_points = F.posexplode("schedule").alias("point", "rate")
        rates = self._sources.where("weight > 0").select(
            "target", "weight", schedule_points
        )
        rates = rates.groupBy("point").agg(
            F.sum((F.col("rate") * F.col("target") / F.col("weight")).cast("dec(38,9)"))
        )
        total_rates = [float(rate) for _, rate in sorted(rates.collect())]
        positions = F.transform(
            "demands", lambda demand: _global_position(demand, total_rates)
        )
        return self._queue.withColumn("positions", positions)


def _plan_sources(
    doc_sizes: DataFrame, schedule: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, global word offset, schedule, mean weight and target word count."""
    sources = (
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "group.source")
    )
    increments = {"source_rank": F.lit(1), "source_offset": F.col("source_size")}
    sources = with_running_totals(
        sources, [F.asc_nulls_last("source")], increments
    ).withColumn("schedule", schedule)
    weights = F.col("schedule")
    weight_sum = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    mean_weight = (weight_sum - (weights[0] + F.element_at(weights, -1)) / 2) / (
        F.size(weights) - 1
    )
    sources = settle(sources.withColumn("weight", mean_weight).drop("source"))

    # Water-filling: raise the level (words per unit of weight) until no more sources reach their cap.
    max_words = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("dec(38,18)"))),
        ).first()
        next_level = (
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * level)
            )
        level = next_level


def _cumulative_demands(epochs: int) -> Column:
    """Return the source's cumulative word count at the document's midpoint, for each epoch that samples it."""
    midpoint = F.col("offset") - F.col("source_offset") + F.col("size") / 2
    demands = F.array(
        *(midpoint + epoch * F.col("source_size") for epoch in range(epochs))
    )
    return F.filter(
        demands, lambda demand: (demand < F.col("target")) & (F.col("size") > 0)
    )


def _adjust_to_targets(queue: DataFrame) -> DataFrame:
    """In each source's last epoch, add or remove the document that brings the source closest to its target."""
    size = F.col("size")
    occurrences = F.size("demands")
    residual = F.col("miss")
    residuals = settle(
        queue.groupBy("group").agg(
            (F.first("target") - F.sum(occurrences * size)).alias("miss")
        )
    )

    epochs = F.try_divide("target", "source_size")
    reduces_error = (
        (size > 0)
        & (size < 2 * F.abs(residual))
        & F.when(residual > 0, occurrences < epochs).otherwise(occurrences > epochs)
    )
    best = F.min(
        F.struct(F.abs(size - F.abs(residual)).alias("left"), "offset", "miss")
    ).alias("change")
    adjustments = settle(
        lookup_join(queue, residuals, "group", "inner")
        .where(reduces_error)
        .groupBy("group")
        .agg(best)
    )

    extended = F.array_append("demands", F.col("target") - size / 2)
    trimmed = F.slice("demands", 1, occurrences - 1)
    adjusted = F.when(F.col("change.miss") > 0, extended).otherwise(trimmed)
    demands = F.when(
        (F.col("offset") == F.col("change.offset")) & (size > 0), adjusted
    ).otherwise(F.col("demands"))
    return lookup_join(queue, adjustments, "group").withColumn("demands", demands)


def _global_position(demand: Column, total_rates: Sequence[float]) -> Column:
    """Return the cumulative word demand across all sources when this row's source reaches ``demand``."""
    rates = F.lit(list(total_rates)).cast("array<double>")
    num_steps = max(len(total_rates) - 1, 1)

    def integrate_step(acc: Column, step: Column) -> Column:
        start_weight = F.col("schedule")[step]
        end_weight = F.col("schedule")[step + 1]
        remaining = acc["left"]
        area = (start_weight + end_weight) / 2
        # The elapsed fraction x of the step solves start_weight * x + (end_weight - start_weight) * x^2 / 2 = remaining.
        root = (
            2
            * remaining
            / (
                start_weight
                + F.sqrt(
                    F.abs(
                        start_weight * start_weight
                        + 2 * (end_weight - start_weight) * remaining
                    )
                )
            )
        )
        fraction = (
            F.when(remaining <= 0, 0.0).when(remaining >= area, 1.0).otherwise(root)
        )
        step_words = (
            (rates[step] + (rates[step + 1] - rates[step]) * fraction / 2)
            * fraction
            / num_steps
        )
        return F.struct(
            (remaining - area).alias("left"), (acc["words"] + step_words).alias("words")
        )

    initial = F.struct(
        (demand / F.col("target") * F.col("weight") * num_steps).alias("left"),
        F.lit(0.0).alias("words"),
    )
    return F.floor(
        F.aggregate(F.lit(list(range(num_steps))), initial, integrate_step)["words"]
    )
