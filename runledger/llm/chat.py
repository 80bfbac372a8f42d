"""Chat formatting: validate turn order and render turns as text with a loss mask.

A template declares each role's markers and a finite-state machine over the roles. The template is
compiled to built-in Spark expressions only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_STATE = "<start>"

# Partition conversations into slices of 2**10 turn numbers to spread very long ones across tasks.
SLICE_BITS = 10

_MAX_TURN_INDEX = 2**63 - 1

DEFAULT_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("tool", "assistant"),
}


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether that text contributes to the training loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting and ordering rules for conversation turns.

    ``transitions`` defines the state machine by mapping each state to the roles allowed next. Every
    turn, valid or not, moves to the state named after its role, so a violation is reported once and
    does not cascade to later turns. A complete conversation ends in one of the ``final_states``.
    ``other_role`` is the fallback format for undeclared roles, with ``{role}`` as the placeholder.
    """

    roles: Mapping[str, RoleFormat]
    other_role: RoleFormat
    control_strings: Sequence[str]
    transitions: Mapping[str, Sequence[str]]
    final_states: Sequence[str] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for role_format in [*self.roles.values(), self.other_role]:
            for marker in (*role_format.opening.split("{role}"), role_format.closing):
                if not marker.startswith(tuple(self.control_strings)):
                    raise ValueError(
                        f"The marker {marker!r} must begin with a control string."
                    )


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>\n", "<</SYS>>\n"),
        "user": RoleFormat("[INST] ", "[/INST]\n"),
        "assistant": RoleFormat("<s>", "</s>\n", loss=True),
        "tool": RoleFormat("[TOOL] ", "[/TOOL]\n"),
    },
    other_role=RoleFormat("[ROLE]{role}[SAYS] ", "[/ROLE]\n"),
    control_strings=(
        *("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[SAYS]", "[/ROLE]"),
    ),
    transitions=DEFAULT_TRANSITIONS,
)

CHATML = ChatTemplate(
    roles={
        role: RoleFormat(
            f"<|im_start|>{role}\n", "<|im_end|>\n", loss=role == "assistant"
        )
        for role in ("system", "user", "assistant", "tool")
    },
    other_role=RoleFormat("<|im_role|>{role}<|im_sep|>", "<|im_end|>\n"),
    control_strings=(
        "<|im_start|>",
        "<|im_end|>",
        "<|im_role|>",
        "<|im_sep|>",
        "<|endoftext|>",
    ),
    transitions=DEFAULT_TRANSITIONS,
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Insert a backslash after each backslash and after each control string's first character."""
    control_pattern = "|".join(
        rf"\Q{control}\E" for control in template.control_strings
    )
    first_chars = "".join(sorted({control[0] for control in template.control_strings}))
    return F.regexp_replace(
        text, rf"(?s)\\|(?=[\Q{first_chars}\E])(?={control_pattern}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape``, regardless of the template used."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Validate and render rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, the zero-based ``position``, ``role``, the ``state``
    before the turn, whether the transition is ``allowed``, and ``segments``: the opening marker,
    escaped text and closing marker, each with a ``loss`` flag.

    No rows are dropped. A null text or role is treated as empty, null turns sort last, and rows
    with a null ``conv_id`` form one conversation. Rows with the same turn number, including
    duplicates, are ordered by role and text. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    turn_index = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX))
    sliced_df = turns.select(
        F.struct("conv_id", F.shiftright(turn_index, SLICE_BITS).alias("number")).alias(
            "slice"
        ),
        turn_index.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    # Compute the initial state and offset of each slice after the first, without reading the text.
    conversation_window = Window.partitionBy("slice.conv_id").orderBy("slice.number")
    slice_starts_df = (
        sliced_df.groupBy("slice")
        .agg(
            F.count("*").alias("n_turns"),
            F.max(F.struct("turn", "role"))["role"].alias("role"),
        )
        .select(
            "slice",
            F.lag("role").over(conversation_window).alias("carried_state"),
            (F.sum("n_turns").over(conversation_window) - F.col("n_turns")).alias(
                "earlier_turns"
            ),
        )
        .where(F.col("earlier_turns") > 0)
    )
    slice_window = Window.partitionBy("slice").orderBy("turn", "role", "text")
    transitions_df = sliced_df.join(slice_starts_df, "slice", "left").select(
        "slice.conv_id",
        (F.zeroifnull("earlier_turns") + F.row_number().over(slice_window) - 1).alias(
            "position"
        ),
        "role",
        F.coalesce(
            F.lag("role").over(slice_window), "carried_state", F.lit(START_STATE)
        ).alias("state"),
        "text",
    )

    is_allowed = _is_valid_transition(F.col("state"), F.col("role"), template)
    segments = _build_turn_segments(F.col("role"), F.col("text"), template)
    return transitions_df.select(
        "conv_id",
        "position",
        "role",
        "state",
        is_allowed.alias("allowed"),
        segments.alias("segments"),
    )


def _is_valid_transition(state: Column, role: Column, template: ChatTemplate) -> Column:
    """Return whether the template allows a turn by ``role`` in ``state``."""
    is_allowed = F.lit(False)
    for from_state, next_roles in template.transitions.items():
        is_allowed |= (state == from_state) & role.isin(*next_roles)
    return is_allowed


def _build_turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Build a turn's opening marker, escaped text and closing marker, each with a ``loss`` flag."""
    role_prefix, role_suffix = template.other_role.opening.split("{role}")
    opening = F.concat(F.lit(role_prefix), escape(role, template), F.lit(role_suffix))
    closing = F.lit(template.other_role.closing)
    loss = F.lit(template.other_role.loss)
    for role_name, role_format in template.roles.items():
        opening = F.when(role == role_name, role_format.opening).otherwise(opening)
        closing = F.when(role == role_name, role_format.closing).otherwise(closing)
        loss = F.when(role == role_name, role_format.loss).otherwise(loss)

    return F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(text, template).alias("text"), loss.alias("loss")),
        F.struct(
            closing.alias("text"),
            (loss & F.lit(template.loss_on_closing)).alias("loss"),
        ),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Build one training example per conversation, handling turns as in ``format_turns``.

    Returns ``conv_id``, ``segments``, ``valid`` (all transitions are allowed), ``first_fault`` (the
    position of the first invalid turn), ``complete`` (ends in a final state) and the formatted
    ``text``. The text is shuffled once, then the state machine runs over each conversation's roles.
    Each example is a single row, so use ``format_turns`` if a conversation may not fit in memory.
    """
    turn_struct = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX)),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    roles = F.col("turns.role")
    states = F.slice(F.array_prepend(roles, START_STATE), 1, F.size(roles))
    valid_flags = F.zip_with(
        states, roles, lambda state, role: _is_valid_transition(state, role, template)
    )
    segments = F.transform(
        "turns", lambda turn: _build_turn_segments(turn["role"], turn["text"], template)
    )
    examples_df = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("fault", F.array_position(valid_flags, False))
        .select(
            "conv_id",
            F.flatten(segments).alias("segments"),
            (F.col("fault") == 0).alias("valid"),
            (F.nullifzero("fault") - 1).alias("first_fault"),
            F.element_at(roles, -1).isin(*template.final_states).alias("complete"),
        )
    )
    return examples_df.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into an array of structs with ``role`` and unescaped ``text``."""
    fallback = template.other_role
    role_prefix, role_suffix = fallback.opening.split("{role}")
    fallback_pattern = (
        rf"(?s)\Q{role_prefix}\E(.*?)\Q{role_suffix}\E(.*?)\Q{fallback.closing}\E"
    )
    role_patterns = [
        rf"\Q{fmt.opening}\E.*?\Q{fmt.closing}\E" for fmt in template.roles.values()
    ]

    def parse_turn(turn: Column) -> Column:
        role, body = (
            F.regexp_extract(turn, fallback_pattern, group) for group in (1, 2)
        )
        for role_name, role_format in template.roles.items():
            body_length = (
                F.length(turn) - len(role_format.opening) - len(role_format.closing)
            )
            between_markers = F.substring(
                turn, len(role_format.opening) + 1, body_length
            )
            role = F.when(turn.startswith(role_format.opening), role_name).otherwise(
                role
            )
            body = F.when(
                turn.startswith(role_format.opening), between_markers
            ).otherwise(body)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    turn_pattern = F.lit("|".join([fallback_pattern, *role_patterns]))
    return F.transform(F.regexp_extract_all(text, turn_pattern, 0), parse_turn)
