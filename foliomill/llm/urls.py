"""URL filtering: allow or block by the longest matching rule, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to URLs not yet on any list. Features, gradients and scores are computed in Spark SQL.

The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
lowercased. The path spans from there to the next ``?`` or ``#``. Both are empty if the URL is null
or has no ``://``.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.expressions import let
from foliomill.llm.columns import constant_array, sigmoid, text_or_empty
from foliomill.llm.optimize import minimise
from foliomill.operators.frames import with_pushdown_barrier, unique_column_name
from foliomill.operators.joins import join_lookup
from foliomill.sources.scratch import discard, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


def extract_host_and_path(url_col: str) -> dict[str, Column]:
    """Parse ``url_col`` into ``host`` and ``path`` columns."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on L2-normalized binary features, with one weight per n-gram bucket."""

    weights: tuple[float, ...]
    bias: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_buckets: int = 2**15,
        l2_penalty: float = 1e-4,
        max_examples: int = 50_000,
    ) -> "UrlModel":
        """Fit on ``(url, blocked)`` rows with balanced class weights.

        Duplicate and unlabelled rows are dropped. If more than ``max_examples`` remain, those with
        the smallest hashes are used. With no examples, every score is 0.5, which is allowed at the
        default threshold.
        """
        train_df = materialize(
            labelled_df.select("url", F.col("blocked").cast("boolean"))
            .filter("blocked IS NOT NULL")
            .distinct()
            .orderBy(F.xxhash64("url", "blocked"))
            .limit(max_examples)
            .withColumns(extract_host_and_path("url"))
            .select(
                "blocked",
                _ngram_buckets(F.col("host"), F.col("path"), n_buckets).alias(
                    "buckets"
                ),
            )
        )
        class_counts = train_df.selectExpr(
            "count_if(blocked)", "count_if(NOT blocked)"
        ).first()
        sample_weight = F.when(
            F.col("blocked"), 0.5 / max(class_counts[0], 1)
        ).otherwise(0.5 / max(class_counts[1], 1))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(tuple(params[:-1]), float(params[-1]))._gradient(
                train_df, sample_weight
            )
            return (
                loss + l2_penalty / 2 * (params @ params),
                gradient + l2_penalty * params,
            )

        best_params = minimise(
            loss_and_gradient, n_buckets + 1, tolerance=1e-3
        ).tolist()
        discard(train_df)
        return cls(tuple(best_params[:-1]), best_params[-1])

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        return sigmoid(let(_ngram_buckets(host, path, len(self.weights)), self._logit))

    def _logit(self, buckets: Column) -> Column:
        weights = constant_array(self.weights)
        weight_sum = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return self.bias + weight_sum * _feature_value(buckets)

    def _gradient(
        self, train_df: DataFrame, sample_weight: Column
    ) -> tuple[float, np.ndarray]:
        """Compute the logistic loss and its weight and bias gradients in a single aggregation."""
        bias_index = len(self.weights)
        loss_index = len(self.weights) + 1
        sign = F.when(F.col("blocked"), 1).otherwise(-1)
        margin = F.col("margin")
        margins_df = with_pushdown_barrier(
            train_df.withColumn("margin", sign * self._logit(F.col("buckets"))),
            "margin",
        )
        logit_gradient = -sign * sigmoid(-margin) * sample_weight
        loss = (
            F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
        ) * sample_weight
        example_terms = F.array(
            logit_gradient * _feature_value(F.col("buckets")), logit_gradient, loss
        )
        indices = F.explode(F.concat("buckets", F.lit([bias_index, loss_index]))).alias(
            "slot"
        )
        terms_df = margins_df.withColumn("terms", example_terms).select(
            "terms", indices
        )
        term = F.col("terms")[F.greatest(F.col("slot") - bias_index + 1, F.lit(0))]
        sums = np.zeros(loss_index + 1)
        # The training set is bounded, so use a single task for a deterministic summation order.
        for index, value in (
            terms_df.coalesce(1).groupBy("slot").agg(F.sum(term)).collect()
        ):
            sums[index] = value
        return sums[-1], sums[:-1]


def classify_urls(
    df: DataFrame,
    rules_df: DataFrame,
    model: UrlModel,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    ``rules_df`` has columns ``(host, path, verdict)``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The rule with the longest combined host and
    path applies, and block rules win ties. A null rule path is treated as empty, and rules with a
    null host or verdict are ignored. If no rule matches, ``rule`` is null and the URL is blocked
    when ``score`` exceeds ``threshold``. Each input row produces exactly one output row.

    Rules are matched by equi-joins on domain suffixes and path prefixes, so a domain can have any
    number of rules.
    """
    parsed_df = df.withColumns(extract_host_and_path(url_col))
    max_length_col, prefix_col, match_col = (
        unique_column_name(parsed_df, name) for name in ("reach", "stem", "fitting")
    )
    unique_rules_df = materialize(_deduplicate_rules(rules_df))
    domains_df = materialize(
        _find_domains_with_rules(parsed_df.select("host").distinct(), unique_rules_df)
    )
    max_lengths_df = materialize(
        domains_df.groupBy("host").agg(
            F.max(F.array_max("lengths")).alias(max_length_col)
        )
    )
    # Truncate paths to the host's longest rule path so URLs sharing that prefix need one lookup.
    truncated_df = join_lookup(parsed_df, max_lengths_df, ["host"], "left").withColumn(
        prefix_col, F.left(F.col("path"), F.col(max_length_col))
    )
    prefixes_df = (
        truncated_df.filter(F.isnotnull(max_length_col))
        .select("host", F.col(prefix_col).alias("stem"))
        .distinct()
    )
    matches_df = materialize(
        _find_longest_matching_rules(prefixes_df, domains_df, unique_rules_df).toDF(
            "host", prefix_col, match_col
        )
    )
    discard(unique_rules_df, domains_df)
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return (
        join_lookup(truncated_df, matches_df, ["host", prefix_col], "left")
        .withColumn("score", model.score(F.col("host"), F.col("path")))
        .withColumn("rule", F.col(match_col)["name"])
        .withColumn("verdict", F.coalesce(F.col(match_col)["verdict"], model_verdict))
        .drop(max_length_col, prefix_col, match_col)
    )


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Return one ``(domain, prefix, verdict)`` per host and path, preferring block over allow."""
    domain = F.translate("host", ascii_uppercase, ascii_lowercase)
    return (
        rules_df.dropna(subset=["host", "verdict"])
        .groupBy(domain.alias("domain"), text_or_empty("path").alias("prefix"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _find_domains_with_rules(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``(host, domain, lengths)`` for each host or parent domain that has rules.

    ``lengths`` holds the distinct lengths of the domain's path prefixes, so its size is bounded by
    the length of the longest prefix.
    """
    lengths_df = rules_df.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = (
        rules_df.agg(F.max(F.regexp_count("domain", F.lit(r"\.")))).first()[0] or 0
    )
    suffixes = F.array(
        *[F.substring_index("host", ".", -1 - depth) for depth in range(max_depth + 1)]
    )
    domains_df = hosts_df.select(
        "host", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    return join_lookup(domains_df, lengths_df, ["domain"])


def _find_longest_matching_rules(
    prefixes_df: DataFrame, domains_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return the longest matching rule for each ``(host, stem)`` that has a match."""
    host_domains_df = domains_df.groupBy("host").agg(
        F.collect_list(F.struct("domain", "lengths")).alias("of")
    )
    candidates_df = (
        join_lookup(prefixes_df, host_domains_df, ["host"])
        .select("host", "stem", F.inline("of"))
        .select("host", "stem", "domain", F.explode("lengths").alias("size"))
        .filter("size <= length(stem)")
        .selectExpr("host", "stem", "domain", "left(stem, size) AS prefix")
    )
    rule_name = F.concat("domain", "prefix")
    rule = F.struct(
        F.length(rule_name).alias("size"), "verdict", rule_name.alias("name")
    )
    matches_df = join_lookup(candidates_df, rules_df, ["domain", "prefix"])
    return matches_df.groupBy("host", "stem").agg(F.max(rule))


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    def hash_ngrams(field: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_SIZES
        ]
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(n_buckets)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", F.lower(path)))
    )


def _feature_value(buckets: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.array_size(buckets), F.lit(1)))
