"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is first filled with as many full copies of the source as fit. The remainder
is sampled without replacement, with inclusion probabilities proportional to each document's preference.
Documents whose probability reaches 1 are always selected. The others share the remaining word budget and are
ranked by random odds divided by their inclusion odds. The sample size is measured in words: the lowest ranks
are selected until their total is closest to the remainder, so a source misses its target by at most half a
document.

Each source's rank cutoff is found by building a histogram of word counts over a few dozen rank bins and
repeatedly refining the bin that contains the cutoff. This avoids sorting large sources or shuffling the
documents. Random numbers are hashes of the seed, id and text, so results are deterministic.

A null source is treated like any other source. Documents with no words are only included in the full copies.
Rows with the same id and text have the same rank and are sampled together as a single document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.keyed_random import Seed, uniform
from millrace.functions.sql import columns, literal
from millrace.llm.frames import broadcast_if_small, settle
from millrace.llm.text_sql import NON_WHITESPACE, count_matches
from millrace.operators.ordering import order_by_key

# Non-null join key that preserves the sort order of the sources, with nulls last.
_SOURCE_KEY = "coalesce('0' || string(source), '1')"
_PER_SOURCE_BYTES = "96 + octet_length(source_key)"
# Ranks are log odds ratios.
_ALWAYS_SELECTED_RANK = "-1000D"
_REFINEMENT_FACTOR = 64
_BINS_PER_OCTAVE = 64


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of the mix and the sampling preference of each document.

    The mix contains ``total_share`` times the corpus word count, limited to ``max_copies`` of each document.
    A document's preference is its size to the power ``size_power``, times the SQL expression ``preference``
    (e.g. a quality score). Documents for which the expression is null, NaN or not positive are never sampled.
    """

    total_share: float = 1.0
    max_copies: int = 3
    size_power: float = 0.5
    preference: str = "1"
    seed: Seed = "mix"


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = settle(
        docs.selectExpr(
            "string(source) AS source", f"{_SOURCE_KEY} AS source_key"
        ).distinct(),
        "sources",
    )
    weight = f"{literal(map(float, cycle))}[int(row_no % {len(cycle)})]"
    return (
        order_by_key(sources, "source_key")
        .numbered()
        .selectExpr("source", f"{weight} AS weight")
    )


def _with_size_and_preference(
    docs: DataFrame, settings: MixSettings, doc_expr: str
) -> DataFrame:
    with_size = docs.select(
        *columns(
            doc=doc_expr,
            source_key=_SOURCE_KEY,
            size=count_matches("coalesce(text, '')", NON_WHITESPACE),
            chance=f"greatest({uniform(settings.seed, 'doc_id, text')}, 1e-17D)",
            liking=f"greatest(nanvl(double({settings.preference}), 0D), 0D)",
        )
    )
    preference = (
        f"if(size > 0, liking * pow(size, {literal(float(settings.size_power))}), 0D)"
    )
    return with_size.selectExpr("* EXCEPT (liking)", f"{preference} AS preference")


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for words per unit of weight by water-filling, redistributing the excess from capped sources."""
    level = 0.0
    while True:
        is_capped = f"weight * {literal(level)} > cap"
        remaining = f"sum(source_size) * {literal(float(settings.total_share))} - sum(if({is_capped}, cap, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, number of full copies and remaining words to sample."""
    totals = doc_stats.groupBy("source_key").agg(*columns(source_size="sum(size)"))
    key_weights = weights.selectExpr(
        f"{_SOURCE_KEY} AS source_key", "nanvl(double(weight), 0D) AS weight"
    )
    joined = totals.join(
        key_weights.groupBy("source_key").agg(*columns(given="max(weight)")),
        "source_key",
        "left",
    )
    with_cap = joined.selectExpr(
        "*",
        "greatest(given, 0D) AS weight",
        f"source_size * {settings.max_copies} AS cap",
    )
    sources = settle(with_cap, "source-sizes")
    target = f"least(double(cap), weight * {literal(_solve_words_per_weight(sources, settings))})"
    return (
        sources.selectExpr("source_key", "source_size", f"{target} AS target")
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies"
        )
        .selectExpr("*", "target - whole_copies * source_size AS rest")
    )


def _with_sampling_rates(targets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add each source's ``rate``, the inclusion probability per unit of preference.

    The rate is chosen so that the expected number of sampled words equals ``rest``. Treating too few or too
    many of the most preferred documents as always selected underestimates it, so it is the maximum over all
    such thresholds. Thresholds are evaluated at the boundaries of preference bins that are about 1% wide.
    """
    bins = (
        doc_stats.filter("preference > 0")
        .groupBy(
            "source_key",
            *columns(liking=f"floor({_BINS_PER_OCTAVE} * log2(preference))"),
        )
        .agg(*columns(words="sum(size)", liked_words="sum(preference * size)"))
    )
    thresholds = bins.selectExpr(
        "source_key",
        "sum(words) OVER (PARTITION BY source_key ORDER BY liking DESC) - words AS certain_words",
        "sum(liked_words) OVER (PARTITION BY source_key ORDER BY liking) AS liked_words",
    )
    rate = "max((rest - certain_words) / liked_words)"
    rates = (
        thresholds.join(targets, "source_key")
        .groupBy("source_key")
        .agg(*columns(rate=rate))
    )
    return settle(targets.join(rates, "source_key", "left"), "inclusion-rates")


def _with_sampling_rank(doc_stats: DataFrame, per_source: DataFrame) -> DataFrame:
    log_odds_ratio = "ln(chance / (1 - chance)) - ln(inclusion / (1 - inclusion))"
    rank = f"CASE WHEN inclusion = 1 THEN {_ALWAYS_SELECTED_RANK} WHEN inclusion > 0 THEN {log_odds_ratio} END"
    return (
        doc_stats.join(per_source, "source_key")
        .selectExpr("*", "least(coalesce(rate * preference, 0D), 1D) AS inclusion")
        .selectExpr("*", f"{rank} AS rank")
    )


def _find_cutoff_bins(candidates: DataFrame, bin_expr: str) -> DataFrame:
    """Find the rank bin in which each source's cumulative word count exceeds its ``wanted`` budget.

    Returns the bin's rank bounds, its word count and the budget remaining at the start of the bin.
    """
    histogram = candidates.groupBy(
        "source_key", "wanted", *columns(rank_range=bin_expr)
    ).agg(*columns(low="min(rank)", high="max(rank)", words="sum(size)"))
    preceding_words = (
        "sum(words) OVER (PARTITION BY source_key ORDER BY rank_range) - words"
    )
    bins = histogram.selectExpr(
        "source_key", "low", "high", "words", f"wanted - ({preceding_words}) AS wanted"
    )
    return settle(bins.filter("wanted >= 0 AND wanted < words"), "last-ranges")


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff rank, if any, and whether including that rank gets closer to the target."""
    candidates = ranked.filter("rank IS NOT NULL")
    bins = _find_cutoff_bins(
        candidates.selectExpr("*", "rest AS wanted"), "floor(rank * 4)"
    )
    while not bins.filter("low < high").isEmpty():
        with_bounds = candidates.join(
            broadcast_if_small(bins, _PER_SOURCE_BYTES), "source_key"
        )
        refined_bin_expr = (
            f"floor({_REFINEMENT_FACTOR} * try_divide(rank - low, high - low))"
        )
        bins = _find_cutoff_bins(
            with_bounds.filter("rank BETWEEN low AND high"), refined_bin_expr
        )
    return bins.selectExpr(
        "source_key", "low AS last_rank", "words / 2 <= wanted AS takes_last"
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``docs``, created by ``plan_mix``."""

    docs: DataFrame
    settings: MixSettings
    measured: DataFrame
    per_source: DataFrame

    def _with_copies(self, doc_stats: DataFrame) -> DataFrame:
        sampled = "rank IS NOT NULL AND (last_rank IS NULL OR rank < last_rank OR rank = last_rank AND takes_last)"
        return _with_sampling_rank(doc_stats, self.per_source).selectExpr(
            "*", f"whole_copies + if({sampled}, 1, 0) AS copies"
        )

    def allocation(self) -> DataFrame:
        """Return each document's size, source size and target, words taken, copies and inclusion probability."""
        return self._with_copies(self.measured).selectExpr(
            "doc AS doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "inclusion",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated once per copy in the mix."""
        with_copies = self._with_copies(
            _with_size_and_preference(self.docs, self.settings, "struct(*)")
        )
        return with_copies.selectExpr(
            "doc", "explode(array_repeat(0, int(copies)))"
        ).select("doc.*")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the number of copies of each document, given its ``source`` and a table of ``source`` and ``weight``.

    The word budget is split across sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources by weight. A source listed more than
    once uses its highest weight. Sources without a positive weight are excluded.
    """
    doc_stats = settle(
        _with_size_and_preference(docs, settings, "doc_id"), "document-sizes"
    )
    targets = _with_sampling_rates(
        _compute_source_targets(doc_stats, weights, settings), doc_stats
    )
    cutoffs = _find_rank_cutoffs(
        _with_sampling_rank(doc_stats, broadcast_if_small(targets, _PER_SOURCE_BYTES))
    )
    per_source = settle(targets.join(cutoffs, "source_key", "left"), "mix-plan")
    return MixPlan(
        docs, settings, doc_stats, broadcast_if_small(per_source, _PER_SOURCE_BYTES)
    )
