"""URL classification using a host and path allow/block list, falling back to association rules mined from labels."""

import string
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from playmart.operators.frames import empty_frame, union_distinct
from playmart.operators.joins import lookup_join, measured
from playmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_MINED_RULE_COLUMNS = {
    "items": "array<string>",
    "anchor": "string",
    "support": "double",
    "confidence": "double",
}

_URL_PARTS = ("host", "path", "query", "fragment")
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)(.*)"
# "bet365" produces the tokens "bet365", "bet" and "365".
_TOKEN_PATTERNS = (r"[\p{L}\p{N}]+", r"\p{L}+|\p{N}+")


class ListRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[ListRule],
    labels: DataFrame | None = None,
    **mining_options,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching list rule applies, with block rules winning ties. A URL that matches no list rule
    is blocked if it contains all tokens of a mined rule. Rules are mined (see :func:`mine_rules` for the
    options) from ``labels``, which has ``url`` and a boolean ``blocked``, or by default from the pages that
    match a list rule. If several mined rules match, the one with the highest confidence is reported, with
    ties broken by highest support and then by name.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs are never truncated:
    their tokens are the words and numbers in the host, path, query string and fragment. Null labels are
    ignored. Duplicate rows get the same verdict, ids may be null, other columns are ignored, and empty
    input produces empty output.
    """
    parsed = _parse_urls(pages, "page_id").withColumn(
        "listed", _longest_matching_rule(rules)
    )
    list_results = materialize(
        parsed.select("page_id", "host", "path", "tokens", "listed.*")
    )
    if labels is None:
        examples = list_results.select(
            "tokens", (col("verdict") == BLOCK).alias("blocked")
        )
    else:
        examples = _parse_urls(labels, "blocked")

    matches = match_rules(
        list_results.filter(isnull("rule")).select("tokens").distinct(),
        mine_rules(examples, **mining_options),
    )
    rule_name = array_join("items", " ")
    best_rule = min_by(
        rule_name, struct(-col("confidence"), -col("support"), rule_name)
    ).alias("mined_rule")
    join_key = array_join("tokens", " ")
    blocked = measured(
        matches.groupBy(join_key.alias("key")).agg(
            best_rule, F.max("confidence").alias("confidence")
        )
    )

    joined = lookup_join(
        list_results.withColumn("key", when(isnull("rule"), join_key)),
        blocked,
        ["key"],
        "left",
    )
    verdict = coalesce("verdict", when(isnull("mined_rule"), ALLOW).otherwise(BLOCK))
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.02,
    min_confidence: float = 0.95,
    min_count: int = 5,
    max_tokens: int = 8,
) -> DataFrame:
    """Mine the minimal token sets (``items``) that predict a block from rows of ``tokens`` and ``blocked``.

    A rule's ``support`` is the fraction of blocked rows that contain its items; at least ``min_count``
    such rows are required. Its ``confidence`` is the fraction of rows containing its items that are
    blocked. Its ``anchor`` is its rarest item. Both metrics are computed over all tokens of all rows.

    A single frequent URL with 40 tokens has a trillion frequent subsets, so FP-growth only receives the
    ``max_tokens`` most predictive frequent tokens of each blocked row. Rows with more also go through a
    level-wise search that stops at minimal rules. All rules are found regardless of ``max_tokens``.
    """
    labelled = examples.filter(isnotnull("blocked"))
    count_exprs = (count_if("blocked").alias("blocks"), count("*").alias("rows"))
    baskets = materialize(labelled.groupBy("tokens").agg(*count_exprs))
    total_blocked = baskets.agg(F.sum("blocks")).first()[0] or 0
    min_blocked = max(min_support * total_blocked, min_count)
    if total_blocked < min_blocked:
        return empty_frame(examples.sparkSession, _MINED_RULE_COLUMNS)

    token_counts = _aggregate_counts(
        baskets.withColumn("token", explode("tokens")), "token"
    )
    frequent_tokens = measured(token_counts.filter(col("blocks") >= min_blocked))
    ranked_tokens = materialize(_rank_predictive_tokens(baskets, frequent_tokens))
    blocked_rows = lookup_join(
        labelled.filter("blocked").select("tokens"), ranked_tokens, ["tokens"], "left"
    )
    transactions = materialize(
        blocked_rows.select(
            coalesce(F.slice("telling", 1, max_tokens), array()).alias("items")
        )
    )
    itemsets = (
        FPGrowth(minSupport=(min_blocked - 1e-6) / total_blocked)
        .fit(transactions)
        .freqItemsets
    )

    metrics = {
        "support": col("blocks") / total_blocked,
        "confidence": col("blocks") / col("rows"),
    }
    is_confident = metrics["confidence"] >= min_confidence
    long_baskets = (
        ranked_tokens.filter(size("telling") > max_tokens)
        .select(col("telling").alias("tokens"))
        .distinct()
    )
    itemset_counts = [
        _counted(itemsets, baskets, frequent_tokens),
        *_generate_itemsets(
            long_baskets, baskets, frequent_tokens, min_blocked, is_confident
        ),
    ]
    confident_rules = measured(
        union_distinct(itemset_counts).filter(is_confident).withColumns(metrics)
    )

    subset_matches = match_rules(
        confident_rules.select(col("items").alias("tokens")), confident_rules
    )
    redundant = subset_matches.filter(size("items") < size("tokens")).select(
        col("tokens").alias("items")
    )
    return measured(
        confident_rules.join(redundant, "items", "anti").select(*_MINED_RULE_COLUMNS)
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every mined rule whose ``items`` are a subset of the row's ``tokens``.

    The rules act as an inverted index on ``anchor``, so a row is only compared with rules whose rarest
    item it contains.
    """
    candidates = lookup_join(
        df.withColumn("anchor", explode("tokens")), rules, ["anchor"]
    )
    return candidates.filter(
        forall("items", lambda item: array_contains("tokens", item))
    )


def _rank_predictive_tokens(
    baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Collect each blocked basket's frequent ``tokens`` into ``telling``, ordered by descending block rate."""
    exploded = baskets.filter(col("blocks") > 0).select(
        "tokens", explode("tokens").alias("token")
    )
    ranked = sort_array(collect_list(struct(-col("blocks") / col("rows"), "token")))
    return (
        lookup_join(exploded, frequent_tokens, ["token"])
        .groupBy("tokens")
        .agg(ranked["token"].alias("telling"))
    )


def _generate_itemsets(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    min_blocked: float,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield, level by level with counts, the itemsets in ``long_baskets`` that may be or extend to a minimal rule.

    An itemset is not extended once it meets the confidence threshold. It is pruned if it matches the same
    rows without one of its items, since that item is then redundant in every superset too.
    """
    if long_baskets.isEmpty():
        return
    level = frequent_tokens.select(
        array("token").alias("items"), col("token").alias("anchor"), "blocks", "rows"
    )
    while not level.isEmpty():
        yield level
        frontier = measured(level.filter(~is_confident))
        next_token = explode(
            F.filter("tokens", lambda token: token > array_max("items"))
        ).alias("token")
        supersets = match_rules(long_baskets, frontier).select("items", next_token)
        supersets = supersets.select(
            array_append("items", col("token")).alias("larger")
        ).distinct()
        subsets = explode(
            transform("larger", lambda item: array_remove("larger", item))
        )
        parents = lookup_join(
            supersets.withColumn("items", subsets), frontier, ["items"]
        ).groupBy("larger")
        candidates = parents.agg(
            count("*").alias("parents"), F.min("rows").alias("fewest")
        )
        candidates = materialize(
            candidates.filter(col("parents") == size("larger")).toDF(
                "items", "parents", "fewest"
            )
        )
        candidate_counts = _counted(candidates, baskets, frequent_tokens).join(
            candidates, "items"
        )
        should_keep = (col("blocks") >= min_blocked) & (col("rows") < col("fewest"))
        level = materialize(candidate_counts.filter(should_keep).select(*level.columns))


def _counted(
    itemsets: DataFrame, baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each itemset with its ``anchor`` and the total ``blocks`` and ``rows`` of the baskets containing it."""
    exploded = itemsets.select(
        sort_array("items").alias("items"), explode("items").alias("token")
    )
    rarest_token = min_by("token", struct("rows", "token")).alias("anchor")
    candidates = measured(
        lookup_join(exploded, frequent_tokens, ["token"])
        .groupBy("items")
        .agg(rarest_token)
    )
    return _aggregate_counts(match_rules(baskets, candidates), "items", "anchor")


def _aggregate_counts(baskets: DataFrame, *keys: str) -> DataFrame:
    return baskets.groupBy(*keys).agg(
        F.sum("blocks").alias("blocks"), F.sum("rows").alias("rows")
    )


def _parse_urls(df: DataFrame, passthrough_column: str) -> DataFrame:
    """Parse each ``url`` into ``host``, ``path`` and word and number ``tokens`` prefixed with their URL part."""
    parts = {
        part: coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group, part in enumerate(_URL_PARTS, 1)
    }
    parts["host"] = translate(
        parts["host"], string.ascii_uppercase, string.ascii_lowercase
    )

    def tokenize(part: str) -> Column:
        part_tokens = concat(
            *(
                regexp_extract_all(lower(part), lit(pattern), 0)
                for pattern in _TOKEN_PATTERNS
            )
        )
        return transform(part_tokens, lambda token: concat(lit(f"{part}:"), token))

    parsed = df.select(
        passthrough_column, *(text.alias(part) for part, text in parts.items())
    )
    tokens = sort_array(array_distinct(concat(*map(tokenize, _URL_PARTS))))
    return parsed.select(passthrough_column, "host", "path", tokens.alias("tokens"))


def _longest_matching_rule(rules: Sequence[ListRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest list rule matching ``host`` and ``path``, or null."""

    def build_match_expr(rule: ListRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return coalesce(
        *map(build_match_expr, sorted_rules),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )
