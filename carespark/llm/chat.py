"""Chat training examples from multi-party dialogues, one for every participant.

Each participant takes the assistant's part once: their own turns carry the loss, and everyone
else becomes a named user. System turns stay what they are. The result has a row per perspective
and turn, so a dialogue of any length never has to fit into one task; sorted by ``turn`` the rows of
a perspective are the rendered dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, system_role: str = "system", unknown: str = "unknown") -> DataFrame:
    """Render dialogues from every participant's side.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``. Returns ``conv_id, perspective,
    turn, role, name, rendered, mask_start, mask_length``: the chat role, the speaker's name for users,
    the turn in chat markup, and the characters of ``rendered`` to train on (length 0 for others' turns).
    A participant is trained on the message and its end marker.

    Turns without a role belong to the participant ``unknown``; pass another name where a speaker is called so.
    A NULL text is empty. Repeated turns are all kept. A dialogue with system turns only has no participant
    and gives no rows. Chat markers inside a text or name are broken up and names stay on one line, so that
    neither can open or close a turn.
    """
    unmarked = lambda text: F.replace(text, F.lit("<|im_"), F.lit("<| im_"))
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(unknown)).alias("speaker"), unmarked(F.coalesce("text", F.lit(""))).alias("message"))
    sides = (said.where(F.col("speaker") != system_role)
             .groupBy("conv_id", F.col("speaker").alias("perspective")).agg(F.count("*").alias("own_turns"))
             .select(F.col("conv_id").alias("side_conv"), "perspective"))
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == system_role, "system").otherwise("user")
    name = F.when(role == "user", unmarked(F.regexp_replace("speaker", r"\s+", " ")))
    head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    return (said.join(sides, F.col("conv_id") == F.col("side_conv"))
            .select("conv_id", "perspective", "turn", role.alias("role"), name.alias("name"),
                    F.concat(head, "message", F.lit(END)).alias("rendered"),
                    F.when(own, F.length(head)).otherwise(0).alias("mask_start"),
                    F.when(own, F.length("message") + len(END)).otherwise(0).alias("mask_length")))
