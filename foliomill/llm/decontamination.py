"""Detect and remove documents that contain an exact or fuzzy match of a benchmark item.

Texts are compared as lowercase words without punctuation. A passage matches an item if their
word-level edit distance is at most ``edit_rate`` times the item's word count.

Item-sized sliding windows, one per word, are embedded with CGK random walks and looked up in
bit-sampling LSH tables. Tables are added until simulated items with the maximum allowed edits are
found at the target ``recall``; exact matches are always found. Every candidate is verified by exact
edit distance, so there are no false positives. The corpus is read once and never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.columns import valid_text
from foliomill.llm.kernels import cgk
from foliomill.llm.tasks import map_column
from foliomill.operators.frames import unique_column_name
from foliomill.sources.scratch import discard, materialize


@dataclass(frozen=True)
class Decontaminator:
    """Detects items from ``benchmark`` in documents.

    Items without words never match, and duplicate items count once. A benchmark larger than
    ``block_bytes`` is indexed and searched one block at a time to limit the broadcast size.
    """

    benchmark: DataFrame
    item_key: str = "item_id"
    item_text: str = "text"
    edit_rate: float = 0.2
    recall: float = 0.95
    block_bytes: int = 2**23

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.block_bytes > 0
        ):
            raise ValueError(
                "edit_rate must be in [0, 0.5), recall in (0, 1), block_bytes over 0"
            )

    def with_leaks(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "leaks"
    ) -> DataFrame:
        """Add or replace ``output_col`` with ``(item, distance, first_word, n_words)`` per match.

        The array is sorted by item and holds each matched item's closest passage, or the first in a
        tie. It is empty for clean, null or empty text. Rows are checked independently, using only
        ``text_col``.
        """
        spark = docs.sparkSession
        items = self.benchmark.select(
            F.col(self.item_key).alias("key"),
            valid_text(self.item_text).alias("text"),
        ).distinct()
        total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
        n_blocks = math.ceil(total_bytes / self.block_bytes)
        leak_fields = (
            f"item:{items.schema['key'].dataType.simpleString()},distance:bigint"
        )
        leaks_type = f"array<struct<{leak_fields},first_word:bigint,n_words:bigint>>"

        acc_col = unique_column_name(docs, "leaks_so_far")
        df = docs.withColumn(acc_col, F.array().cast(leaks_type))
        checkpoints = []
        for block_id in range(n_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks)) == block_id
            )
            keys, texts = (
                column.combine_chunks() for column in block.toArrow().columns
            )
            index = spark.sparkContext.broadcast(
                cgk.ItemIndex(keys, texts, self.edit_rate, self.recall)
            )
            leaks = map_column(
                spark, valid_text(text_col), cgk.find_items, leaks_type, index=index
            )
            df = df.withColumn(acc_col, F.concat(acc_col, leaks))
            if block_id < n_blocks - 1:
                df = materialize(df)
                discard(*checkpoints)
                checkpoints = [df]
                index.destroy()
        return df.withColumn(output_col, F.sort_array(acc_col)).drop(acc_col)

    def drop_contaminated(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows of ``docs`` that match no benchmark item."""
        leaks_col = unique_column_name(docs, "leaks")
        return (
            self.with_leaks(docs, text_col, leaks_col)
            .filter(F.array_size(leaks_col) == 0)
            .drop(leaks_col)
        )
