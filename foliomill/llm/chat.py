"""Format conversations as training text with a loss mask, validated by round-trip parsing.

Text containing the template's control strings could inject fake turns. Each rendered conversation
is therefore parsed and compared with its source, and mismatched turns are escaped until all of them
round-trip. Text without conflicts is left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.llm.columns import valid_text
from foliomill.llm.kernels.chat import Template, digest_parts, format_parts
from foliomill.llm.tasks import map_batches
from foliomill.operators.joins import join_lookup
from foliomill.sources.scratch import materialize

INSTRUCT_TEMPLATE = Template(
    marks={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<s>",),
)


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    block_turns: int = 256,
    part_chars: int = 2**18,
) -> DataFrame:
    """Apply the chat template to ``(conv_id, turn, role, text)`` rows, ordered by ``turn``.

    Returns ``(conv_id, block, piece, is_whole, text, loss_spans, n_turns, n_escaped)``. Each span
    holds the ``start`` and ``stop`` code point offsets of one message from ``loss_roles``. A typical
    conversation yields a single row. A very long one is split at turn boundaries into blocks of
    ``block_turns`` turn numbers, which are processed in parallel, and pieces of about
    ``part_chars``. Concatenating them in ``(block, piece)`` order gives the full text.

    A null role or text is treated as empty, null turns sort last, and rows with a null ``conv_id``
    form one conversation. Rows with the same ``turn`` are all kept, ordered by role and text. Other
    columns are ignored, and empty input yields empty output.
    """
    df = turns.select(
        "conv_id",
        F.floor(F.col("turn") / block_turns).alias("block"),
        "turn",
        *[valid_text(name).alias(name) for name in ("role", "text")],
    )
    split_convs = (
        df.where("NOT block <=> 0")
        .selectExpr("conv_id", "true AS has_blocks")
        .distinct()
    )
    flagged_df = join_lookup(df, materialize(split_convs), ["conv_id"], "left")
    sorted_df = flagged_df.repartition("conv_id", "block").sortWithinPartitions(
        *df.columns
    )
    return _map_conversations(
        sorted_df.select("conv_id", "block", "has_blocks", "role", "text"),
        format_parts,
        "block bigint, piece int, is_whole boolean, text string, "
        "loss_spans array<struct<start:int,stop:int>>, n_turns int, n_escaped int",
        template=template,
        loss_roles=tuple(loss_roles),
        part_chars=part_chars,
    )


def parse_conversations(
    df: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests for each.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
    ``loss_sha256`` covers the unescaped text under the loss mask. Unsplit conversations are parsed
    without a shuffle. Split ones are repartitioned by ``conv_id`` and streamed one part at a time,
    so a conversation does not need to fit in memory.
    """

    def compute_digests(parts: DataFrame) -> DataFrame:
        return _map_conversations(
            parts.select("conv_id", "text", "loss_spans"),
            digest_parts,
            "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
            "formatted_chars bigint",
            template=template,
        )

    sort_cols = ["conv_id", F.asc_nulls_last("block"), "piece"]
    sorted_parts = (
        df.where("NOT is_whole").repartition("conv_id").sortWithinPartitions(*sort_cols)
    )
    return compute_digests(df.where("is_whole")).union(compute_digests(sorted_parts))


def _map_conversations(df: DataFrame, kernel, fields_ddl: str, **kwargs) -> DataFrame:
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields_ddl}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(df, kernel, schema, output=arrow_schema, **kwargs)
