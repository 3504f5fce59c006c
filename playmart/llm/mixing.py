"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, repeated for several epochs. A document's virtual
finish time is its source's cumulative word count through that document, divided by the source's weight.
When sorted by finish time, every prefix of the queue matches the target proportions to within one document
per source. An exhausted source's share is redistributed. The mix is the prefix that fits the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from playmart.llm.documents import IDENTITY_COLUMNS, replicate_documents, row_key
from playmart.llm.running_totals import with_running_totals
from playmart.llm.words import WORD_PATTERN
from playmart.operators.joins import lookup_join, measured
from playmart.operators.numbering import with_sequential_id
from playmart.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources default to 1, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The budget is ``share`` times the total word count.
    Each document is sampled at most ``epochs`` times.
    """

    weights: Mapping[str, float] | Sequence[float]
    share: float = 1.0
    epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        is_mapping = isinstance(self.weights, Mapping)
        if (
            min([*self.weights.values(), 1] if is_mapping else self.weights, default=0)
            <= 0
            or self.epochs < 1
        ):
            raise ValueError("weights and epochs have to be positive")


def fair_queue(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch``, with its ``finish`` time and cumulative word count ``sent``.

    ``sent`` defines the order of the mix, and ``in_budget`` flags the entries included in it. ``place`` is a
    row number over ``docs``. See :func:`plan_mix` for the other columns.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", row_key(docs), "source", word_count.alias("size"))
    )
    sources, budget = _allocate_source_budgets(doc_sizes, config)

    shuffled = lookup_join(
        doc_sizes, sources, ["source"], nulls_match=True
    ).withColumns({"draw": xxhash64(lit(config.seed), "doc_id"), "one": lit(1)})
    # Use one global ordering across sources so that a large source can span multiple slices.
    ordered, _ = with_running_totals(
        shuffled,
        ["turn", "draw", *IDENTITY_COLUMNS],
        {"through": "size", "place": "one"},
    )
    entries = ordered.withColumn("epoch", explode(lit(list(range(config.epochs)))))
    source_running_total = (
        col("epoch") * col("source_size") + col("through") - col("before")
    )
    output_cols = (
        "place",
        *IDENTITY_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        "epoch",
    )
    scheduled = entries.select(
        *output_cols, (source_running_total / col("weight")).alias("finish")
    )

    queue, _ = with_running_totals(
        scheduled, ["finish", "place", "epoch"], {"sent": "size"}
    )
    return queue.withColumn("in_budget", (col("sent") <= budget) & (col("size") > 0))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's identity columns, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sizes are word counts. ``target`` is the source's share of the budget, capped at ``epochs`` times its
    size, with the excess redistributed by weight. ``taken`` is ``copies`` times ``size``. Documents are
    never truncated, so a source can miss its target by about the size of one document.

    Null or empty texts have size 0 and are never sampled. A null source counts as a separate source. Ties in
    finish time are broken deterministically, so reruns are reproducible. Duplicate rows count as separate
    documents, ids may be null, extra columns are ignored, and empty input produces empty output.
    """
    output_cols = (*IDENTITY_COLUMNS, "source", "size", "source_size", "target")
    copy_counts = (
        fair_queue(docs, config)
        .groupBy("place", *output_cols)
        .agg(count_if("in_budget").alias("copies"))
    )
    return copy_counts.select(
        *output_cols, "copies", (col("copies") * col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``copies`` count from :func:`plan_mix`, preserving all columns."""
    return replicate_documents(docs, plan_mix(docs, config), F.sum("copies"))


def _allocate_source_budgets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return the per-source allocations and the total budget.

    Each source has a size, weight, target, rank in exhaustion order (``turn``) and word offset in that order (``before``).
    """
    weighted = _with_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    size = col("source_size")
    weight = col("weight")
    ordered, totals = with_running_totals(
        weighted.withColumns({"lasts": size / weight, "one": lit(1)}),
        ["lasts", "source"],
        {"sizes": "source_size", "weights": "weight", "turn": "one"},
    )
    budget = config.share * totals["sizes"]
    preceding_words = col("sizes") - size
    # Words per unit of weight, assuming all earlier sources are exhausted. A wrong cutoff underestimates, so take the max.
    words_per_weight = (budget - config.epochs * preceding_words) / greatest(
        totals["weights"] - col("weights") + weight, weight
    )
    target = least(
        size * float(config.epochs),
        weight * lit(ordered.agg(F.max(words_per_weight)).first()[0]),
    )
    allocations = ordered.select(
        "source",
        size,
        weight,
        "turn",
        preceding_words.alias("before"),
        target.alias("target"),
    )
    return measured(allocations), budget


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(1.0)))
    ranked = with_sequential_id(sources, "rank", ["source"], start=0)
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    )
