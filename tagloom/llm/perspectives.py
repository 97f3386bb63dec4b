"""Chat training data from every speaker's point of view.

A dialogue teaches as many voices as it has speakers: for each of them, the
turns are rendered with that speaker as the assistant to imitate and with all
others as named users. One output row holds one rendered turn, so that a
dialogue of any length never has to fit into one row or one task; reading the
rows of a ``(conv_id, perspective)`` by ``turn`` gives the training sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"


def _plain(text: Column) -> Column:
    """``text`` with the turn markers inside it made harmless by a backslash: ``<\\|im_end|>``."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", r"<\\|$1|>")


def rotate_perspectives(turns: DataFrame, system_role: str = "system") -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text), once for each speaker.

    Speakers are the distinct non-null roles of a conversation apart from
    ``system_role``. Per speaker ("perspective") and turn, ``role`` is
    ``assistant`` for the speaker's own turns, ``system`` for instructions and
    ``user`` otherwise; ``name`` tells the users apart. ``rendered`` is the
    turn in chat markup, ``trained`` whether it is to be learned, and
    ``loss_start`` and ``loss_end`` bound the learned characters of
    ``rendered``: the text and its end marker, nothing of a turn that isn't
    the speaker's.

    A null text is an empty turn. A turn without a role is a user without a
    name and no perspective. Rows without ``conv_id`` make up one
    conversation. Repeated turns stay repeated. A conversation without
    speakers, or an empty table, gives no rows. Further columns are left out.
    """
    turns = turns.select("conv_id", "turn", F.col("role").alias("speaker"), "text")
    speakers = (
        turns.where(F.col("speaker") != system_role)
        .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective"))
        .distinct()
    )
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker") == system_role, "system").otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), _plain(name)), F.lit("")), F.lit("\n"))
    body = F.concat(_plain(F.coalesce("text", F.lit(""))), F.lit(END))
    return (
        turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .select(
            "conv_id",
            "perspective",
            "turn",
            role.alias("role"),
            name.alias("name"),
            F.concat(head, body, F.lit("\n")).alias("rendered"),
            own.alias("trained"),
            F.when(own, F.length(head)).otherwise(0).alias("loss_start"),
            F.when(own, F.length(head) + F.length(body)).otherwise(0).alias("loss_end"),
        )
    )


def speaker_perspectives(spark: SparkSession, data: str) -> DataFrame:
    """All stored conversations, rendered from every speaker's side."""
    return rotate_perspectives(spark.read.parquet(f"{data}/conversations.parquet"))
