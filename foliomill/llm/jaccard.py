"""Exact Jaccard self-join on word shingles, by adaptive prefix filtering (Wang, Li and Feng, 2012).

Texts are split on ASCII whitespace, with A to Z lowercased. Each text is represented by its set of
``width``-word shingles. A shorter text is a single shingle, and a null or blank text has an empty
set, which never matches. Two texts match if their Jaccard similarity (intersection over union) is
at least ``threshold``.

Shingles are ordered globally by the number of distinct sets containing them. The first ``m`` common
shingles of two matching sets then fall within prefixes ``m - 1`` longer than the standard ones.
Each set chooses its own ``m`` by estimated cost, and a pair is verified only if its prefix overlap
reaches the smaller ``m``. Posting lists are never truncated, and no candidate is dropped.

Identical sets are deduplicated up front. Finding matches shuffles no text but scans it several
times, so the input should be a materialised table. Sets are identified by 64-bit digests, and
shingles by 48-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.kernels import jaccard as kernels
from foliomill.llm.tasks import map_batches
from foliomill.operators.components import connected_components
from foliomill.operators.frames import unique_column_name
from foliomill.operators.joins import join_lookup, salted_join
from foliomill.sources.scratch import (
    discard,
    materialize,
    materialize_parts,
    scratch_scope,
)

# Caps the broadcast size. Hot tokens beyond this limit are counted normally, but with more skew.
_MOST_HOT_TOKENS = 2**20
# A token is hot if it accounts for at least this fraction of a task's entries.
_HOT_SHARE = 1 / 2048
# Sets that share a token are compared in tiles of about this many sets per side.
_TILE = 1024
_POSTING = ("set_id", "n", "matches", "rest")


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard self-join. Each task holds about ``task_entries`` shingles, at 60 bytes each.

    Frequency counting shuffles up to 15 bytes per shingle. It is split into ``passes``, each of
    which rescans the texts and needs disk space only for its share of the shuffle data.

    Keys may be null or duplicated, and columns other than ``key`` and ``text`` are ignored.
    Empty input yields empty output.
    """

    threshold: float = 0.75
    width: int = 5
    key: str = "doc_id"
    text: str = "text"
    task_entries: int = 2**21
    passes: int = 2

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and min(self.width, self.task_entries, self.passes) > 0
        ):
            raise ValueError("the threshold must be in (0, 1], and the sizes positive")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, n_shingles, component_id)`` per row. The ID is the component's min key."""
        df = self._grouped(docs)
        min_keys = (
            df.filter("label IS NOT NULL")
            .groupBy("label")
            .agg(F.min("key").alias("least"))
        )
        return join_lookup(df, materialize(min_keys), ["label"], "left").select(
            F.col("key").alias(self.key),
            "n_shingles",
            F.coalesce("least", "key").alias("component_id"),
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``(key, n_shingles, set_id)`` per row, and ``(a, b, similarity)`` per set match.

        Unlike ``components``, this lists every edge, so the output is quadratic in cluster size.
        """
        profiles, sets = self._prepare(docs)
        postings = _build_prefix_postings(sets).withColumn("label", F.col("set_id"))
        members = profiles.select(F.col("key").alias(self.key), "n_shingles", "set_id")
        return members, self._verified(self._pairs_across_labels(postings, sets), sets)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest key in each component.

        Null keys sort last, and only one row is kept in a tie. Rows without words are all kept.
        """
        df = self._grouped(docs).filter("label IS NOT NULL")
        sort_key = F.struct(F.isnull("key").alias("no_key"), "key", "text_hash")
        groups = df.groupBy("label").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
        keep_flags = materialize(
            join_lookup(df, materialize(groups.filter("size > 1")), ["label"])
            .groupBy(
                "key", "text_hash", sort_key.eqNullSafe(F.col("first")).alias("stays")
            )
            .count()
            .filter("NOT stays OR count > 1")
            .drop("count")
        )
        key_col, hash_col, keep_col = temp_cols = [
            unique_column_name(docs, name) for name in keep_flags.columns
        ]
        keyed_df = docs.withColumns(
            {key_col: F.col(self.key), hash_col: F.xxhash64(self.text)}
        )
        flagged_df = join_lookup(
            keyed_df, keep_flags.toDF(*temp_cols), [key_col, hash_col], "left"
        )
        deduped_df = flagged_df.filter(F.isnull(keep_col))
        if not keep_flags.filter("stays").isEmpty():
            deduped_df = deduped_df.union(
                flagged_df.filter(F.col(keep_col)).dropDuplicates([key_col, hash_col])
            )
        return deduped_df.drop(*temp_cols)

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, text_hash, n_shingles, label)``, with one label per connected component.

        The first phase compares each set with just one representative per prefix token, which
        connects a large cluster of near-duplicates in linear time. The second finds all remaining
        edges between those clusters; edges within a cluster cannot change the result.
        """
        with scratch_scope() as keep:
            profiles, sets = self._prepare(docs)
            postings = _build_prefix_postings(sets)
            clusters = connected_components(
                self._verified(_pair_with_top_posting(postings), sets)
            )
            pairs = self._pairs_across_labels(
                _assign_component_labels(postings, "set_id", clusters), sets
            )
            cross_edges = self._verified(
                pairs, sets, *_sort_pair("label", "low", "high")
            )
            merged_clusters = connected_components(
                cross_edges.selectExpr("low AS a", "high AS b")
            )
            labelled_df = _assign_component_labels(
                _assign_component_labels(profiles, "set_id", clusters),
                "label",
                merged_clusters,
            )
            return keep(labelled_df.select("key", "text_hash", "n_shingles", "label"))

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's shingle set size and digest, and the sets that could have a match."""
        texts = docs.select(
            F.col(self.key).alias("key"),
            F.xxhash64(self.text).alias("text_hash"),
            F.col(self.text).cast("string").alias("text"),
        )
        schema = (
            f"key {texts.schema['key'].dataType.simpleString()}, text_hash bigint, "
            "n_shingles bigint, set_id bigint, frequent array<struct<token:bigint,count:bigint>>"
        )
        profiles = materialize(
            map_batches(texts, kernels.profile, schema, width=self.width)
        )
        n_entries = profiles.agg(F.sum("n_shingles")).first()[0] or 0
        cores = docs.sparkSession.sparkContext.defaultParallelism
        partitions_per_pass = max(
            cores, math.ceil(n_entries / self.task_entries / self.passes)
        )
        n_partitions = self.passes * partitions_per_pass
        hot_tokens = self._hot_tokens(profiles)

        def build_shuffle_blocks(df: DataFrame, kernel, **kwargs) -> DataFrame:
            return map_batches(
                df,
                kernel,
                kernels.SHUFFLE_BLOCK_SCHEMA,
                partitions=n_partitions,
                **kwargs,
            )

        def find_shared_tokens(first_partition: int) -> DataFrame:
            tokens = build_shuffle_blocks(
                texts.select("text"),
                kernels.send_tokens,
                width=self.width,
                hot=hot_tokens,
                wanted=range(first_partition, first_partition + partitions_per_pass),
                capacity=self.task_entries,
            )
            shuffled_df = tokens.repartitionById(
                partitions_per_pass, F.col("partition") - first_partition
            )
            return build_shuffle_blocks(
                shuffled_df, kernels.rank_shared_tokens, hot=hot_tokens
            )

        shared_tokens = materialize_parts(
            map(find_shared_tokens, range(0, n_partitions, partitions_per_pass))
        )
        sizes = build_shuffle_blocks(
            profiles.select("set_id", "n_shingles").dropna(), kernels.send_sizes
        )
        sets = map_batches(
            shared_tokens.union(sizes).repartitionById(n_partitions, "partition"),
            kernels.choose_prefixes,
            "set_id bigint, n bigint, matches int, prefix int, "
            "tokens array<bigint>, sketch array<bigint>",
            threshold=self._exact_threshold,
        )
        materialized_sets = materialize(sets)
        discard(shared_tokens)
        return profiles, materialized_sets

    def _hot_tokens(self, profiles: DataFrame) -> Broadcast:
        counts = (
            profiles.select(F.inline("frequent"))
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= self.task_entries * _HOT_SHARE)
            .orderBy(F.desc("count"), "token")
            .limit(_MOST_HOT_TOKENS)
            .toArrow()
        )
        hot_tokens = kernels.HotTokens(
            counts["token"].to_numpy(), counts["count"].to_numpy()
        )
        return profiles.sparkSession.sparkContext.broadcast(hot_tokens)

    def _least_overlap(self) -> Column:
        """Return the minimum overlap for sets of ``n`` and ``other_n`` shingles to match."""
        num, denom = self._exact_threshold.as_integer_ratio()
        return F.expr(f"({num} * (n + other_n) + {num + denom - 1}) DIV {num + denom}")

    def _pairs_across_labels(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Generate candidate pairs of postings that share a token but differ in ``label``.

        Postings with a token's most frequent label appear on only one side of the join, so they are
        never paired with each other. Long posting lists are tiled to spread them across tasks. Sets
        that are similar but below the threshold, such as templated texts, are pruned inside the
        join by their bitmap sketches (Sandes, Teodoro and Melo, 2020), so they produce no rows.
        """
        sketches = sets.selectExpr("set_id", "size(tokens) AS n_shared", "sketch")
        multi_label_df = materialize(
            join_lookup(_filter_multi_label_postings(postings), sketches, ["set_id"])
        )
        minority_df = _replicate_to_tiles(
            multi_label_df.filter("label != commonest"), "row", "column", ""
        )
        pairs = minority_df.join(
            _replicate_to_tiles(multi_label_df, "column", "row", "other_"),
            ["token", "row", "column"],
        )
        hamming_distance = sum(
            F.bit_count(F.get("sketch", word).bitwiseXOR(F.get("other_sketch", word)))
            for word in range(kernels.SKETCH_WORDS)
        )
        return pairs.filter("other_label = commonest OR label < other_label").filter(
            F.col("n_shared") + F.col("other_n_shared") - hamming_distance
            >= 2 * self._least_overlap()
        )

    def _verified(
        self, pairs: DataFrame, sets: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        """Verify candidate pairs and return ``(a, b, extra_cols..., similarity)`` for the matches.

        ``pairs`` has one row per prefix token shared by two sets. A token counts only if enough
        tokens follow it in both sets to reach the minimum overlap (positional filtering).
        """
        min_overlap = self._least_overlap()
        min_matches = F.least("matches", "other_matches")
        candidates = materialize(
            pairs.filter(F.least("n", "other_n") >= min_overlap)
            .filter(F.least("rest", "other_rest") > min_overlap - min_matches)
            .groupBy(*_sort_pair("set_id", "a", "b"), *extra_cols)
            .agg((F.count("*") >= F.min(min_matches)).alias("enough"))
            .filter("enough")
            .drop("enough")
        )
        candidate_ids = candidates.select(
            F.explode(F.array("a", "b")).alias("set_id")
        ).distinct()
        candidate_sets = materialize(
            sets.select("set_id", "n", "tokens").join(candidate_ids, "set_id", "semi")
        )
        joined_df = salted_join(
            candidates, candidate_sets.toDF("a", "n", "tokens"), ["a"]
        )
        other_sets = candidate_sets.toDF("b", "other_n", "others")
        joined_df = salted_join(joined_df, other_sets, ["b"], keys_from=candidates)
        overlap = F.array_size(F.array_intersect("tokens", "others"))
        similarity = overlap / (F.col("n") + F.col("other_n") - overlap)
        matched_df = joined_df.filter(overlap >= min_overlap)
        return matched_df.select(*candidates.columns, similarity.alias("similarity"))


def _sort_pair(column: str, low: str, high: str) -> list[Column]:
    """Return a pair's values in canonical order, since the sets may swap sides between tokens."""
    pair_cols = (column, f"other_{column}")
    return [F.least(*pair_cols).alias(low), F.greatest(*pair_cols).alias(high)]


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix ``token``. ``rest`` counts that token and those after it."""
    # The set with the least unique content is most likely a cluster's original. Its ID breaks ties.
    priority_expr = (
        "shiftleft(size(tokens) * 1024L DIV n, 48) + shiftrightunsigned(set_id, 16)"
    )
    return (
        sets.selectExpr(
            "set_id",
            "n",
            "matches",
            f"{priority_expr} AS seniority",
            "size(tokens) AS n_shared",
            "slice(tokens, 1, prefix) AS tokens",
        )
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .selectExpr(
            "token", "set_id", "n", "matches", "n_shared - place AS rest", "seniority"
        )
    )


def _assign_component_labels(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Set ``label`` to the component of ``column``, falling back to the column's own value."""
    joined_df = join_lookup(df, components.toDF(column, "component"), [column], "left")
    return joined_df.withColumn("label", F.coalesce("component", column)).drop(
        "component"
    )


def _pair_with_top_posting(postings: DataFrame) -> DataFrame:
    """Pair each posting with its token's top posting by ``seniority``, excluding self-pairs."""
    top_postings = materialize(
        postings.groupBy("token")
        .agg(
            F.count("*").alias("n_sets"),
            *[F.max_by(name, "seniority").alias(f"other_{name}") for name in _POSTING],
        )
        .filter("n_sets > 1")
        .drop("n_sets")
    )
    pairs = salted_join(postings.drop("seniority"), top_postings, ["token"])
    return pairs.filter("set_id != other_set_id")


def _filter_multi_label_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of multi-label tokens, adding the most frequent label and tile grid size."""
    token_stats = materialize(
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("label", "count").alias("commonest"),
            F.ceil((F.sum("count") - F.max("count")) / _TILE).alias("n_rows"),
            F.ceil(F.sum("count") / _TILE).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )
    return join_lookup(postings.drop("seniority"), token_stats, ["token"])


def _replicate_to_tiles(
    postings: DataFrame, hash_axis: str, every: str, prefix: str
) -> DataFrame:
    """Bucket postings on the tile grid's ``hash_axis`` and replicate them along axis ``every``."""
    payload_cols = (*_POSTING, "label", "commonest", "n_shared", "sketch")
    return postings.select(
        "token",
        F.pmod("set_id", f"n_{hash_axis}s").alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{every}s") - 1)).alias(every),
        *[F.col(name).alias(prefix + name) for name in payload_cols],
    )
