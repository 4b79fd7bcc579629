"""Mix data sources using weights that change over the course of training.

A schedule defines each source's weights at evenly spaced knots, with linear interpolation in between.
The total area under this curve sets the source's share of the mix, and the area up to a given time is
its cumulative demand in words. A source's documents follow a seeded shuffle that repeats every epoch.
Inverting the demand at a document's midpoint gives its time, and the total demand of all sources at
that time gives its position.

A source's last epoch usually ends partway through a document. Shorter documents after it fill the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.seeded import random_int64
from tamiz.llm.rows import (
    group_key,
    prepare_join_side,
    unnest_documents,
    text_or_empty,
    nest_documents,
)
from tamiz.operators.ranking import top_n_per_group
from tamiz.session import get_shuffle_partitions, stage_as_parquet

# Split each source into this many buckets per task to parallelize the cumulative sum over large sources.
BUCKETS_PER_TASK = 8
# Number of subsequent documents considered for filling the gap at the end of a source's last epoch.
MAX_FILL_CANDIDATES = 64


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Determine how often and where each document appears in the training order.

    `schedule` has one row per `source` with its `weights`: at least two non-negative values, the same
    number for every source. The mix has `share` times the word count of the corpus. Each source is capped
    at `max_epochs` epochs, and any shortfall is redistributed to the others by weight, as far as possible.

    Adds the columns `size` (word count), `source_size`, `target` (the source's word budget), `taken` (words
    sampled from the row) and `positions` (the approximate word offset of each occurrence in the mix).
    Documents are never split, so a source misses its target by at most half the shortest unused fill candidate.

    A null source is treated as a separate source. Sources without weights and texts without words are never
    sampled. Duplicates and rows with a null id count like any others. The result is deterministic
    regardless of partitioning.
    """
    bucket_bits = (
        BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession) - 1
    ).bit_length()
    shuffle_key = random_int64(seed, "curriculum", "doc_id", "text").alias("lot")
    rows = nest_documents(
        docs,
        "doc_id",
        group_key("source").alias("key"),
        word_count().alias("size"),
        shuffle_key,
    )
    rows = rows.withColumn("bucket", F.shiftright("lot", 64 - bucket_bits))
    doc_sizes = stage_as_parquet(rows.drop("doc"))
    bucket_aggs = F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias(
        "n_docs"
    )
    buckets = stage_as_parquet(doc_sizes.groupBy("key", "bucket").agg(*bucket_aggs))
    source_sizes = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = stage_as_parquet(
        _compute_source_demands(source_sizes, schedule, share, max_epochs)
    )
    bucket_offsets = buckets.selectExpr(
        "*", "sum(words) OVER (PARTITION BY key ORDER BY bucket) - words AS start"
    )
    bucket_offsets = stage_as_parquet(bucket_offsets.join(sources, "key"))
    buckets_with_fill = stage_as_parquet(
        bucket_offsets.join(
            _select_fill_documents(
                _with_word_offsets(doc_sizes, _find_cutoff_buckets(bucket_offsets))
            ),
            "key",
            "left",
        )
    )

    positioned = _with_word_offsets(rows, buckets_with_fill).withColumn(
        "positions", _global_positions(_word_midpoints(), _total_rates(sources))
    )
    positioned = positioned.withColumn("taken", F.size("positions") * F.col("size"))
    return unnest_documents(
        positioned, "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def build_training_order(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per occurrence, range-sorted by `position` and then `doc_id`."""
    occurrences = nest_documents(
        mixed_docs, "doc_id", F.explode("positions").alias("position")
    )
    return unnest_documents(occurrences.orderBy("position", "doc_id"), "position").drop(
        "positions"
    )


def build_round_robin_schedule(docs: DataFrame, curves: list[list[float]]) -> DataFrame:
    """Assign weight `curves` to the sources round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed = stage_as_parquet(
        sorted_sources.withColumns(
            {"part": F.spark_partition_id(), "seat": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("n"), F.min("seat").alias("first_seat")
    )
    partition_offsets = prepare_join_side(
        partition_stats.selectExpr(
            "part", "sum(n) OVER (ORDER BY part) - n - first_seat AS shift"
        )
    )
    curve_index = ((F.col("seat") + F.col("shift")) % len(curves)).cast("int")
    return indexed.join(partition_offsets, "part").select(
        "source", F.lit(curves)[curve_index].alias("weights")
    )


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def _compute_source_demands(
    source_sizes: DataFrame, schedule: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, and its `rates` (words per segment) and cumulative `demand` at each knot.

    The target is split into `epochs` full passes over the source and a remainder of `rest` words.
    """
    weights = stage_as_parquet(
        schedule.select(
            group_key("source").alias("key"), F.col("weights").cast("array<double>")
        )
    )
    _validate_schedule(weights)
    area = F.coalesce(
        F.element_at(_cumulative_trapezoid(F.col("weights")), -1), F.lit(0.0)
    )
    cap = F.col("source_size") * float(max_epochs)
    sources = stage_as_parquet(
        source_sizes.join(weights, "key", "left").withColumns(
            {"area": area, "cap": cap}
        )
    )
    scale = F.coalesce(F.try_divide("target", "area"), F.lit(0.0))
    return (
        sources.withColumn(
            "target",
            F.least("cap", F.col("area") * _solve_water_filling(sources, share)),
        )
        .withColumn("rates", F.transform("weights", lambda weight: weight * scale))
        .withColumn(
            "epochs", F.expr("int(zeroifnull(try_divide(target, source_size)))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
        .select(
            "key",
            "source_size",
            "target",
            "epochs",
            "rest",
            "rates",
            _cumulative_trapezoid(F.col("rates")).alias("demand"),
        )
    )


def _with_word_offsets(rows: DataFrame, bucket_offsets: DataFrame) -> DataFrame:
    """Join each row to its bucket and add `ahead`, the row's word offset within its shuffled source."""
    running_window = (
        Window.partitionBy("key", "bucket")
        .orderBy("lot", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    word_offset = F.col("start") + F.sum("size").over(running_window) - F.col("size")
    return rows.join(bucket_offsets, ["key", "bucket"]).withColumn("ahead", word_offset)


def _find_cutoff_buckets(bucket_offsets: DataFrame) -> DataFrame:
    """Return the bucket where each source's last epoch ends, plus the following buckets that hold its fill candidates."""
    unused_docs = F.when(F.col("start") >= F.col("rest"), F.col("n_docs")).otherwise(0)
    preceding_unused = (
        F.sum(unused_docs).over(Window.partitionBy("key").orderBy("bucket"))
        - unused_docs
    )
    remaining_buckets = bucket_offsets.filter("start + words > rest").withColumn(
        "queued", preceding_unused
    )
    return remaining_buckets.filter(F.col("queued") < MAX_FILL_CANDIDATES).select(
        "key", "bucket", "start", "rest"
    )


def _select_fill_documents(doc_offsets: DataFrame) -> DataFrame:
    """Select the documents that fill each source's last epoch, as a map from original offset (`ahead`) to new offset.

    Candidates that fit are added greedily, longest first. The shortest remaining one is then added if more
    than half of it fits.
    """

    def make_state(words: Column, new_offsets: Column, last_skipped: Column) -> Column:
        return F.struct(
            words.alias("words"), new_offsets.alias("moved"), last_skipped.alias("left")
        )

    def add_document(acc: Column, doc: Column) -> Column:
        new_offsets = F.map_concat(
            acc["moved"], F.create_map(doc["ahead"], acc["words"])
        )
        return make_state(acc["words"] + doc["size"], new_offsets, acc["left"])

    def add_if_fits(acc: Column, doc: Column) -> Column:
        fits = acc["words"] + doc["size"] <= F.col("rest")
        return F.when(fits, add_document(acc, doc)).otherwise(
            make_state(acc["words"], acc["moved"], doc)
        )

    def finalize(acc: Column) -> Column:
        mostly_fits = acc["words"] + acc["left"]["size"] / 2 < F.col("rest")
        return F.when(mostly_fits, add_document(acc, acc["left"])).otherwise(acc)[
            "moved"
        ]

    candidates = doc_offsets.filter("size > 0 AND ahead + size > rest").select(
        "key", "rest", "size", "ahead"
    )
    gaps = top_n_per_group(candidates, ["ahead"], MAX_FILL_CANDIDATES, ["key"]).groupBy(
        "key", "rest"
    )
    longest_first = F.sort_array(F.collect_list(F.struct("size", "ahead")), asc=False)
    gaps = gaps.agg(F.min("ahead").alias("words"), longest_first.alias("spare"))
    initial_state = make_state(
        F.col("words"), F.create_map().cast("map<long, long>"), F.get("spare", 0)
    )
    return gaps.select(
        "key",
        F.aggregate("spare", initial_state, add_if_fits, finalize).alias("fillers"),
    )


def _word_midpoints() -> Column:
    """Return the midpoint of each occurrence of a row, as a word offset within its source across epochs."""
    full_epoch_offsets = "transform(array_repeat(ahead, epochs), (words, epoch) -> words + epoch * source_size)"
    last_epoch_offset = "if(ahead + size <= rest, ahead, try_element_at(fillers, ahead)) + epochs * source_size"
    offsets = F.expr(
        f"array_compact(array_append({full_epoch_offsets}, {last_epoch_offset}))"
    )
    return F.transform(
        F.when(F.col("size") > 0, offsets).otherwise(F.array()),
        lambda offset: offset + F.col("size") / 2,
    )


def _validate_schedule(weights: DataFrame) -> None:
    row_check = (
        "size(weights) >= 2 AND forall(weights, weight -> weight BETWEEN 0 AND 1e300)"
    )
    schedule_check = f"every(({row_check}) IS TRUE) AND count(*) = count(DISTINCT key) AND min(size(weights)) = max(size(weights))"
    if weights.selectExpr(schedule_check).first()[0] is False:
        raise ValueError(
            "A schedule needs one row per source, with equally many weights, at least two, none negative."
        )


def _solve_water_filling(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight that meet the total budget, with each source limited to its cap."""
    level = 0.0
    while True:
        is_capped = F.col("cap") < F.col("area") * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("area"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _total_rates(sources: DataFrame) -> Column:
    """Return the sum of all sources' rates at each knot, as an array literal."""
    by_knot = sources.select(F.posexplode("rates").alias("moment", "rate")).groupBy(
        "moment"
    )
    # Sum as decimals so that the result does not depend on the summation order.
    totals = sorted(by_knot.agg(F.sum(F.col("rate").cast("decimal(28, 6)"))).collect())
    return F.lit([float(rate) for _, rate in totals] or [0.0, 0.0])


def _cumulative_trapezoid(rates: Column) -> Column:
    """Return the cumulative integral of `rates` at each knot, using the trapezoidal rule."""
    return F.aggregate(
        F.sequence(F.lit(1), F.array_size(rates) - 1),
        F.array(F.lit(0.0)),
        lambda areas, i: F.array_append(
            areas, areas[i - 1] + (rates[i - 1] + rates[i]) / 2
        ),
    )


def _global_positions(midpoints: Column, total_rates: Column) -> Column:
    """Map word offsets within a source to positions in the mix: the total demand when the source reaches each offset."""
    rates, demand = F.col("rates"), F.col("demand")

    def find_segment(offset: Column) -> Column:
        segment = (
            F.least(
                F.size(F.filter(demand, lambda knot_demand: knot_demand <= offset)),
                F.size(demand) - 1,
            )
            - 1
        )
        return F.struct(segment.alias("stretch"), offset.alias("words"))

    def invert_demand(location: Column) -> Column:
        segment = location["stretch"]
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        remainder = location["words"] - demand[segment]
        # Solve rate * t + slope * t^2 / 2 = remainder, using a form that is also valid for a slope of 0.
        elapsed = F.try_divide(
            2 * remainder,
            rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remainder, F.lit(0.0))),
        )
        return F.struct(
            segment.alias("stretch"), F.coalesce(elapsed, F.lit(0.0)).alias("elapsed")
        )

    def compute_total_demand(time_point: Column) -> Column:
        segment = time_point["stretch"]
        elapsed = time_point["elapsed"]
        rate = total_rates[segment]
        slope = total_rates[segment + 1] - total_rates[segment]
        return F.round(
            _cumulative_trapezoid(total_rates)[segment]
            + elapsed * (rate + slope * elapsed / 2)
        ).cast("long")

    return F.transform(
        F.transform(F.transform(midpoints, find_segment), invert_demand),
        compute_total_demand,
    )
