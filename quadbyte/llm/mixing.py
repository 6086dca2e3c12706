"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Each document gets a sampling rate: its expected number of copies in the mix. Among all rates that
meet every source's token target without exceeding ``max_copies``, entropy balancing (Hainmueller,
2012) picks those closest to a uniform rate of 1 in relative entropy. They are exponentially tilted,

    rate = min(max_copies, exp(tilt * size)),

with one multiplier ``tilt`` per source, so long documents absorb most of the change and few
documents are affected. The multipliers minimise a convex dual, solved by Newton's method with
one distributed aggregation per iteration. The rates are then rounded to integer copy counts.

No per-source data is collected to the driver, so the number of sources is not limited.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.llm.columns import seeded_uniform, unwrap_row, wrap_row, word_count
from quadbyte.parallel.joins import LookupTable
from quadbyte.parallel.prefix import SUM, bucket_by_range, with_prefix_aggregates
from quadbyte.workspace import materialize, materialize_with_metrics

# Relative tolerance on each target for Newton's method. Rounding corrects the residual.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100

_JOIN_KEYS = ["source_key"]


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source, weight``, repeating ``cycle`` over sources in code point order, null last."""
    sources = materialize(docs.select(F.col(source_col).alias("source")).distinct())
    sources = sources.select("source", _source_key("source"), F.lit(1).alias("one"))
    ranked = with_prefix_aggregates(
        bucket_by_range(sources, [], _JOIN_KEYS), rank=(SUM, "one")
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size, source_size, target, rate, copies`` columns, replacing any with the same name.

    A total of ``budget`` times the corpus size is allocated by ``weights`` (``source, weight``).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed.
    ``size`` is a row's token count, by default the word count of ``text``; null and negative sizes
    count as 0. Each source's sampled size is within half a document of its target, and the same
    ``seed`` gives the same copy counts on any cluster.

    Null is treated as a regular source. A source without a positive weight gets no copies, and
    multiple weights for one source are summed. An empty document gets one copy if its source is
    sampled at all. Rows with the same source, id and size are rounded together as one document.
    Empty input returns an empty DataFrame.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    size = word_count("text") if size is None else size
    rows = docs.select(
        wrap_row(),
        _source_key(source_col),
        F.col(id_col).alias("id"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("draw", seeded_uniform("id", "size", F.lit(seed)))

    sampling_inputs = materialize(rows.select(*_JOIN_KEYS, "size", "draw"))
    histogram = materialize(
        sampling_inputs.groupBy(*_JOIN_KEYS, "size").agg(F.sum("size").alias("tokens"))
    )
    targets = _allocate_token_targets(histogram, weights, budget, max_copies)
    tilts = _solve_dual(histogram, targets, max_copies)
    cutoffs = _find_priority_cutoffs(sampling_inputs, tilts, max_copies)

    with_rates = LookupTable(
        tilts.rows.join(cutoffs, _JOIN_KEYS, "left"), _JOIN_KEYS
    ).join_to(rows)
    with_rates = with_rates.withColumn("rate", _sampling_rate(max_copies))
    rounds_up = F.coalesce(_pareto_priority() <= F.col("cutoff"), F.lit(False))
    plan = with_rates.withColumn(
        "copies", F.floor("rate").cast("int") + rounds_up.cast("int")
    )
    return unwrap_row(plan, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row, unchanged, according to its copy count from :func:`plan_mix`."""
    wrapped = docs.select(
        wrap_row(),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        (word_count("text") if size is None else size).alias("size"),
    )
    plan = plan_mix(wrapped, weights, budget, max_copies, F.col("size"), seed)
    return unwrap_row(plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))))


def _source_key(source_col: str) -> Column:
    """Return a non-null join key that sorts like the source, with null last."""
    prefixed = F.concat(F.lit("0"), F.col(source_col).cast("string"))
    return F.coalesce(prefixed, F.lit("1")).alias("source_key")


def _allocate_token_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise tokens per unit weight until the budget is used."""
    source_sizes = histogram.groupBy(*_JOIN_KEYS).agg(
        F.sum("tokens").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        source_sizes.join(source_weights, _JOIN_KEYS, "left").withColumn(
            "weight", weight
        )
    )

    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(cap, F.col("weight") * level)
            return sources.select(*_JOIN_KEYS, "source_size", target.alias("target"))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("target") == 0, 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> LookupTable:
    """Solve for each source's ``tilt`` and its token ``shortfall`` after rounding rates down.

    Sources are disjoint, so the Hessian is diagonal and each source is updated independently.
    """
    max_tilt = math.log(max_copies)
    is_capped = F.col("target") >= F.col("source_size") * float(max_copies)
    initial_values = {
        "tilt": F.when(is_capped, max_tilt).otherwise(0.0),
        "low": F.lit(-math.inf),
    }
    state = targets.withColumns(initial_values | {"high": F.lit(max_tilt)})
    state_cols = state.columns

    rate = _sampling_rate(max_copies)
    tokens = F.col("tokens")
    is_unconverged = F.abs(F.col("expected") - F.col("target")) > TOLERANCE * F.col(
        "target"
    )
    for _ in range(MAX_ITERATIONS):
        joined = LookupTable(state, _JOIN_KEYS).join_to(histogram)
        stats = joined.groupBy(*state_cols).agg(
            F.sum(rate * tokens).alias("expected"),
            F.sum(F.when(rate < max_copies, rate * tokens * F.col("size"))).alias(
                "curvature"
            ),
            (F.col("target") - F.sum(F.floor(rate) * tokens)).alias("shortfall"),
            F.max("size").alias("longest"),
        )
        stats, (num_unconverged,) = materialize_with_metrics(
            stats, F.count_if(is_unconverged)
        )
        if not num_unconverged:
            solution = stats.select(
                *_JOIN_KEYS, "source_size", "target", "tilt", "shortfall"
            )
            return LookupTable(solution, _JOIN_KEYS)
        state = stats.withColumns(_newton_step(is_unconverged)).select(*state_cols)
    raise ArithmeticError(
        f"The rates did not converge in {MAX_ITERATIONS} Newton steps"
    )


def _newton_step(is_unconverged: Column) -> dict[str, Column]:
    """Take a Newton step towards ``log(expected) = log(target)``, within the root's bracket."""
    tilt = F.col("tilt")
    expected = F.col("expected")
    target = F.col("target")
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.try_divide(
        (F.log(target) - F.log(expected)) * expected, "curvature"
    )
    fallback = F.when(low > -math.inf, (low + high) / 2).otherwise(
        high - 1 / F.col("longest")
    )
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise(fallback)

    # Round to single precision to drop the last digits, which depend on task summation order.
    next_tilt = next_tilt.cast("float").cast("double")
    return {
        "low": low,
        "high": high,
        "tilt": F.when(is_unconverged, next_tilt).otherwise(tilt),
    }


def _pareto_priority() -> Column:
    """Return a row's Pareto sampling priority for rounding up; null if its rate is an integer."""
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _find_priority_cutoffs(
    sampling_inputs: DataFrame, tilts: LookupTable, max_copies: int
) -> DataFrame:
    """Find the largest priority value at which rounding up moves each source nearer its target."""
    with_rates = tilts.join_to(sampling_inputs).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    priorities = with_rates.withColumn("priority", _pareto_priority()).filter(
        "priority IS NOT NULL"
    )
    priorities = priorities.groupBy(*_JOIN_KEYS, "shortfall", "priority").agg(
        F.sum("size").alias("tokens")
    )
    running_totals = with_prefix_aggregates(
        bucket_by_range(priorities, _JOIN_KEYS, ["priority"]), before=(SUM, "tokens")
    )
    rounded_up = running_totals.filter("before + tokens / 2 <= shortfall")
    return rounded_up.groupBy(*_JOIN_KEYS).agg(F.max("priority").alias("cutoff"))
