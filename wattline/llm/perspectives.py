"""Chat formatting by multi-party perspective rotation.

A conversation of n speakers gives n training samples: in each, one speaker is the
assistant and all others are named users. Only what the assistant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """The turns of every conversation as seen by each of its speakers.

    ``turns`` has ``conv_id, turn, role, text``. Each row of the result is one turn of one
    sample: ``conv_id``, ``perspective`` (the speaker who is the assistant), ``turn``,
    ``speaker``, ``rendered``, and the span ``train_start:train_end`` of ``rendered``, in
    characters, that the loss counts: the text and end mark of the assistant's own turns,
    and an empty span elsewhere. A sample's full text is its ``rendered`` values in the order
    of ``turn``, so a conversation of any length never has to fit into one task.

    Turns without a ``conv_id`` form one conversation; other columns are ignored. System
    turns keep their role in every sample, and the system is no speaker; a
    conversation that has only system turns gives no sample. A null or empty role is the
    speaker ``unknown``, a null text is empty, and repeated turns stay. Names are cut down to
    letters, digits, ``_`` and ``-``; a turn mark inside a text gets a space after ``<``, so
    that no text can open or close a turn.
    """
    speaker = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown"))
    said = turns.select(
        "conv_id", "turn", speaker.alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias("text"))
    speakers = (said.where("speaker != 'system'")
                .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective"))
                .distinct())
    own = F.col("speaker") == F.col("perspective")
    name = F.regexp_replace("speaker", "[^A-Za-z0-9_-]", "_")
    header = F.concat(
        F.lit(START),
        F.when(own, F.lit("assistant")).when(F.col("speaker") == "system", F.lit("system"))
        .otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"))
    begin = F.length("header")
    return (said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
            .withColumn("header", header)
            .select("conv_id", "perspective", "turn", "speaker",
                    F.concat("header", "text", F.lit(END + "\n")).alias("rendered"),
                    F.when(own, begin).otherwise(0).cast("long").alias("train_start"),
                    F.when(own, begin + F.length("text") + len(END)).otherwise(0)
                    .cast("long").alias("train_end")))
