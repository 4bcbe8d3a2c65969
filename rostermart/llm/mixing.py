"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a tree, such as domain, language, source. Siblings split their
parent's budget by weight, each capped at what its subtree can supply. Any shortfall is redistributed
to the node's siblings, and to an ancestor's siblings only when that ancestor's subtree is exhausted.

Each leaf then samples its documents epoch by epoch, in a seeded order, until its budget is used up.
Only built-in functions are used, nothing is collected to the driver, and texts aren't sorted: each
leaf's sampling cutoff is computed from a histogram, and the documents are then filtered against it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from rostermart.functions.names import unique_column_name
from rostermart.llm.columns import word_count
from rostermart.llm.runtime import stored
from rostermart.operators.joins import lookup_join
from rostermart.sources.scratch import materialized

_MAX_SAMPLING_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    Weights are keyed by name or by full path, such as `("web", "en")`, and a path takes precedence.
    All other nodes, including the null node, use `default`. A weight of 0 excludes a subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0


@dataclass(frozen=True)
class MixConfig:
    """The mixing hierarchy and its token budget.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. No
    leaf is sampled for more than `max_epochs` epochs, even if that leaves the budget unmet.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (level.default, *level.weights.values())
        ]
        if (
            not self.levels
            or min(*weights, self.total_tokens or 0, self.corpus_share, self.max_epochs)
            < 0
        ):
            raise ValueError(
                "A recipe needs at least one level, and no negative weights or amounts"
            )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return one row per sampled document and epoch, with `epoch` (zero-based), `n_tokens` and sampling key `draw`.

    Within a leaf, `epoch` and `draw` define the seeded order, and the result is the longest prefix
    of that order that fits the leaf's budget. It depends on the seed and the `identity` columns,
    not on partitioning. `tokens` is the per-row token count and defaults to the word count of `text`.

    Null level values form their own nodes. Rows with no tokens, such as null text, are never sampled.
    Rows with the same `identity` all count towards the budget and are included or excluded together.
    Other columns are preserved unless an output column has the same name.
    """
    tokens = _token_count(tokens)
    doc_hash = xxhash64(lit(config.seed), *identity)
    doc_stats = docs.select(
        _path(config).alias("path"), doc_hash.alias("ticket"), tokens.alias("tokens")
    )
    with materialized(doc_stats, "tickets") as doc_stats:
        doc_stats = doc_stats.where("tokens > 0")
        leaves = stored(_allocate_budgets(doc_stats, config), "budgets")
        cutoffs = stored(_compute_sampling_cutoffs(doc_stats, leaves), "prefixes")

    path_col, cutoff_col, sample_col = (
        unique_column_name(docs, base_name) for base_name in ("path", "prefix", "use")
    )
    docs_with_cutoffs = lookup_join(
        docs.withColumn(path_col, _path(config)),
        cutoffs.toDF(path_col, cutoff_col),
        path_col,
    )
    full_epochs = col(cutoff_col)["whole_epochs"]
    cutoff_key = col(cutoff_col)["last_draw"]
    n_epochs = full_epochs + when(
        _sampling_key(doc_hash, full_epochs) <= cutoff_key, 1
    ).otherwise(0)
    sampled = docs_with_cutoffs.where(n_epochs > 0).select(
        "*", explode(_repeat_for_epochs(tokens, doc_hash, n_epochs)).alias(sample_col)
    )
    output_cols = {
        name: col(sample_col)[name] for name in ("epoch", "n_tokens", "draw")
    }
    return (
        sampled.withColumns(output_cols)
        .where("n_tokens > 0")
        .drop(path_col, cutoff_col, sample_col)
    )


def plan_budgets(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's `path`, `n_docs`, `tokens` and the `budget` that `mix_sources` allocates to it."""
    doc_stats = docs.select(
        _path(config).alias("path"), _token_count(tokens).alias("tokens")
    )
    return _allocate_budgets(doc_stats.where("tokens > 0"), config)


def _token_count(tokens: Column | None) -> Column:
    return word_count("text") if tokens is None else tokens.cast("long")


def _path(config: MixConfig) -> Column:
    return array(*(col(level.column).cast("string") for level in config.levels))


def _sampling_key(doc_hash: Column, epoch: Column) -> Column:
    return shiftrightunsigned(xxhash64(doc_hash, epoch.cast("long")), 1)


def _repeat_for_epochs(tokens: Column, doc_hash: Column, n_epochs: Column) -> Column:
    def build_sample(row: Column, epoch: Column) -> Column:
        sampling_key = _sampling_key(row["ticket"], epoch)
        return struct(
            epoch.alias("epoch"),
            row["tokens"].alias("n_tokens"),
            sampling_key.alias("draw"),
        )

    row = struct(tokens.alias("tokens"), doc_hash.alias("ticket"))
    return transform(array_repeat(row, n_epochs.cast("int")), build_sample)


def _allocate_budgets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Aggregate available tokens bottom-up and allocate the budget top-down, one level at a time."""
    leaf_sizes = doc_stats.groupBy("path").agg(
        count("*").alias("n_docs"), F.sum("tokens").alias("tokens")
    )
    leaves = stored(leaf_sizes, "leaves")
    weights = [
        _ancestor_weight(level, depth) for depth, level in enumerate(config.levels, 1)
    ]
    is_included = reduce(Column.__and__, (weight > 0 for weight in weights))
    available_tokens = when(
        is_included, floor(col("tokens") * config.max_epochs)
    ).otherwise(0)

    def aggregate_level(depth: int) -> DataFrame:
        nodes = leaves.groupBy(
            F.slice("path", 1, depth).alias("node"), weights[depth - 1].alias("weight")
        )
        nodes = nodes.agg(F.sum(available_tokens).alias("supply")).where("supply > 0")
        return nodes.withColumn("parent", F.slice("node", 1, depth - 1))

    default_budget = leaves.agg(floor(F.sum("tokens") * config.corpus_share)).scalar()
    total_budget = (
        default_budget if config.total_tokens is None else lit(config.total_tokens)
    )
    budgets = _allocate_by_water_filling(
        aggregate_level(1).withColumn("parent_budget", total_budget)
    )
    for depth in range(2, len(weights) + 1):
        budgets = _allocate_by_water_filling(
            aggregate_level(depth).join(
                budgets.toDF("parent", "parent_budget"), "parent"
            )
        )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        0, "budget"
    )


def _ancestor_weight(level: MixLevel, depth: int) -> Column:
    """Return the weight of a leaf's ancestor at the given level."""
    weight = lit(float(level.default))
    for key, value in sorted(
        level.weights.items(), key=lambda item: isinstance(item[0], tuple)
    ):
        names = list(key) if isinstance(key, tuple) else [key]
        matches = F.slice(
            "path", 1 if isinstance(key, tuple) else depth, len(names)
        ) == lit(names)
        weight = when(matches, float(value)).otherwise(weight)
    return weight


def _allocate_by_water_filling(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: a child gets min(supply, weight * rate) for a common rate.

    Siblings saturate in order of supply / weight. Assuming that all siblings before a given one are
    saturated gives a lower bound on the rate for the rest, so the maximum bound is the true rate.
    Rounding the cumulative sum yields integer budgets that add up to the parent's budget.
    """
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(
        col("supply") / col("weight"), "node"
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining_window = sibling_window.orderBy(
        (col("supply") / col("weight")).desc(), desc("node")
    )
    preceding_supply = F.sum("supply").over(running_window) - col("supply")
    rates = nodes.withColumn(
        "rate",
        (col("parent_budget") - preceding_supply)
        / F.sum("weight").over(remaining_window),
    )
    shares = rates.withColumn(
        "share",
        least(F.max("rate").over(sibling_window) * col("weight"), col("supply")),
    )
    preceding_share = F.sum("share").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.round(F.sum("share").over(running_window)) - F.round(
        coalesce(preceding_share, lit(0.0))
    )
    return shares.select("node", budget.cast("long").alias("budget"))


def _compute_sampling_cutoffs(doc_stats: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compute each leaf's number of full epochs and the inclusive sampling key cutoff for its partial epoch.

    A leaf of n documents is split into sqrt(n) buckets by key range. Cumulative sums identify the bucket
    where the budget runs out, and only that one is sorted, so no task sees more than about sqrt(n) rows.
    """
    leaves = leaves.select(
        "path",
        expr("budget div tokens").alias("whole_epochs"),
        (col("budget") % col("tokens")).alias("rest"),
        expr(f"{_MAX_SAMPLING_KEY} div ceil(sqrt(n_docs))").alias("range_width"),
    )
    candidates = lookup_join(doc_stats, leaves.where("rest > 0"), "path")
    candidates = candidates.withColumn(
        "draw", _sampling_key(col("ticket"), col("whole_epochs"))
    )
    candidates = candidates.withColumn("range", expr("draw div range_width"))

    buckets = candidates.groupBy("path", "rest", "range").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("range")
    ) - col("tokens")
    boundary_buckets = buckets.withColumn("room", col("rest") - preceding_tokens).where(
        "0 <= room AND room < tokens"
    )
    boundary_docs = candidates.join(
        boundary_buckets.select("path", "range", "room"), ["path", "range"]
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("path", "range").orderBy("draw")
    )
    over_budget_docs = boundary_docs.withColumn("needed", cumulative_tokens).where(
        "needed > room"
    )
    cutoffs = over_budget_docs.groupBy("path").agg(
        (F.min("draw") - 1).alias("last_draw")
    )
    return leaves.join(cutoffs, "path", "left").select(
        "path", struct("whole_epochs", "last_draw").alias("prefix")
    )
