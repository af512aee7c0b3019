"""Format conversations for fine-tuning by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are the context, and the
loss mask covers only that reply.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpoint_to_storage
from tillhouse.operators.lookup import Lookup, join_lookups

TARGET_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Render turns as ``role_start``, role, ``role_end``, text and ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Inside a role or text they are
    escaped with a backslash after their first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>``
    becomes ``<\\/s>``. All other text is unchanged.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string needs two characters, no "
                    "backslash, and no first character of any control string further inside"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._heads(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._heads(r"\\++") + r"\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        header = F.concat(
            F.lit(self.role_start), self.escape(role), F.lit(self.role_end)
        )
        return F.concat(header, self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            header, text = (
                F.split_part(rendered, F.lit(self.role_end), F.lit(n)) for n in (1, 2)
            )
            role = F.substr(header, F.lit(len(self.role_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _heads(self, backslash_pattern: str) -> str:
        """Build a regex capturing a control string's first character, given its escape pattern."""
        patterns = (
            f"{re.escape(c[0])}(?={backslash_pattern}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    keep_unanswered: bool = True,
    turns_per_task: int = 64,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one example per assistant turn.

    Each example has ``conv_id``, ``n_turns`` (its turn count), the formatted ``text``, the loss
    mask as ``loss_start`` and ``loss_length`` (code points, zero-based) and ``is_complete``
    (whether it contains the whole conversation). With ``keep_unanswered``, a conversation that
    does not end in a reply gets a final example with an empty mask, so that no turn is lost.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows count as
    separate turns, and a null role or text is treated as empty. Rows with a null ``conv_id`` are
    dropped, other columns are ignored, and empty input returns an empty result.

    Output size is quadratic in conversation length, so long conversations are salted across one
    task per ``turns_per_task`` turns. A task holds no more of a conversation than its longest
    example.
    """
    valid_turns = turns.select("conv_id", "turn", "role", "text").filter(
        "conv_id IS NOT NULL"
    )
    valid_turns = valid_turns.fillna("", ["role", "text"])
    salt_counts = valid_turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_task).alias("lanes")
    )
    long_conversations = Lookup(
        checkpoint_to_storage(salt_counts.filter("lanes > 1"), "lanes"), ["conv_id"]
    )
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    conversations = (
        join_lookups(valid_turns, [long_conversations], spread_by=["turn", "text"])
        .fillna({"lanes": 1})
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
        .groupBy("conv_id", "lanes", "lane")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )

    def should_emit_prefix(n_turns: Column) -> Column:
        is_reply = F.element_at("turns", n_turns).role == TARGET_ROLE
        keep_final_turn = F.lit(keep_unanswered) & (n_turns == F.size("turns"))
        return (is_reply | keep_final_turn) & (
            F.pmod(F.hash(n_turns), "lanes") == F.col("lane")
        )

    prefixes = conversations.withColumns(
        {
            "rendered": F.transform(
                "turns", lambda turn: template.render(turn.role, turn.text)
            ),
            "ends": F.filter(F.sequence(F.lit(1), F.size("turns")), should_emit_prefix),
        }
    ).withColumn("n_turns", F.explode("ends"))
    last_turn = F.element_at("turns", F.col("n_turns"))
    reply = F.when(last_turn.role == TARGET_ROLE, last_turn.text).otherwise("")
    examples = prefixes.select(
        "conv_id",
        "n_turns",
        F.concat_ws("", F.slice("rendered", 1, F.col("n_turns"))).alias("text"),
        F.length(template.escape(reply)).alias("loss_length"),
        (F.col("n_turns") == F.size("turns")).alias("is_complete"),
    )
    loss_start = F.length("text") - len(template.turn_end) - F.col("loss_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
        "is_complete",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with the source.

    ``n_turns`` and ``turns_sha256`` cover the role and text of each turn of the complete example,
    each followed by a line feed. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in
    the loss masks, in order. ``formatted_chars`` is the total length of all ``n_examples``.
    """
    target_text = template.unescape(
        F.expr("substring(text, loss_start + 1, loss_length)")
    )
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct("n_turns", target_text.alias("text")).alias("reply"),
        F.when(F.col("is_complete"), template.parse(F.col("text"))).alias("turns"),
    )
    transcript = F.expr(
        r"concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n')))"
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.when(F.isnotnull("turns"), F.sha2(transcript, 256))).alias(
            "turns_sha256"
        ),
        F.concat_ws("", F.sort_array(F.collect_list("reply")).text).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
