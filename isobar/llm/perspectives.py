"""Chat training data from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns one row per turn and point of view: ``conv_id, perspective, turn, speaker,
    chat_role, rendered, in_loss``.  The turns of one (``conv_id``, ``perspective``) in
    order of ``turn`` make up the chat.  The participant's own turns are those of the
    ``assistant`` and bear loss; all others are turns of a ``user`` with the speaker's
    name; ``system`` turns stay so and are no participant's.

    A null or blank role is the speaker ``unknown`` and a null text is empty.
    Repeated turns are rendered each, as are turns with a null number.  A dialogue of
    system turns alone has no participant and gives no rows.  Turns are rendered one by
    one, so a dialogue of any length is never gathered in one task.
    """
    speaker = F.coalesce(F.nullif(F.btrim("role"), F.lit("")), F.lit(UNNAMED))
    turns = conversations.select("conv_id", "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    participants = turns.where(F.col("speaker") != SYSTEM).select(
        F.col("conv_id").alias("dialogue"), F.col("speaker").alias("perspective")
    ).distinct()
    chat_role = (
        F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user")
    )
    name = F.when(F.col("chat_role") == "user", F.concat(F.lit(" name="), "speaker")).otherwise("")
    return (
        turns.join(participants, F.col("conv_id").eqNullSafe(F.col("dialogue")))
        .withColumn("chat_role", chat_role)
        .select(
            "conv_id",
            "perspective",
            "turn",
            "speaker",
            "chat_role",
            F.concat(F.lit("<|im_start|>"), "chat_role", name, F.lit("\n"), "text", F.lit("<|im_end|>\n")).alias("rendered"),
            (F.col("chat_role") == "assistant").alias("in_loss"),
        )
    )
