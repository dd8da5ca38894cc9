"""Format conversations as training text using a declarative chat template.

A template defines each role's markers, which roles contribute to the loss, and the valid turn order
as a finite-state machine. Markers inside message text are escaped, which prevents turn injection
and lets the output be parsed back losslessly. Only Spark's built-in functions are used.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is treated as an
empty string, and turns with a null ``conv_id`` form one conversation. Turns are sorted by turn
number (nulls last), then by role and escaped text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.operators.rows import union_all

# The state machine is evaluated in blocks of this many consecutive turn numbers.
_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Role:
    """A role's markers, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role markers and valid turn order for a chat format.

    ``transitions`` maps a state and a role to the next state. A conversation begins in the first
    state listed and must end in one of ``accepting``. An unknown role is rendered as its name,
    ``name_end`` and its text, wrapped in the markers of ``other``.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    beginning: str = "<s>"
    other: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        markers = self.markers
        if any(
            not marker or "&" in marker or marker[0] in "0123456789;"
            for marker in markers
        ):
            raise ValueError(
                "a marker is empty or could be mistaken for an escape such as '&1;'"
            )
        for left, right in product(markers, repeat=2):
            overlap = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlap or (left != right and left in right):
                raise ValueError(f"the markers {left} and {right} overlap")
        roles = [*self.roles.values(), self.other]
        openings = {role.opening for role in roles} | {self.beginning, self.name_end}
        if len(openings - {role.closing for role in roles}) < len(roles) + 2:
            raise ValueError("only closing markers may be shared")
        edges = [
            edge for outgoing in self.transitions.values() for edge in outgoing.items()
        ]
        states = {state for _, state in edges} | set(self.accepting)
        if (
            states - self.transitions.keys()
            or {role for role, _ in edges} - self.roles.keys()
        ):
            raise ValueError(
                "the transitions name a state or role that is not declared"
            )

    @property
    def markers(self) -> list[str]:
        roles = [*self.roles.values(), self.other]
        role_markers = [
            marker for role in roles for marker in (role.opening, role.closing)
        ]
        return list(dict.fromkeys([self.beginning, *role_markers, self.name_end]))

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Reserved strings paired with their escape sequences."""
        return [
            (reserved, f"&{index};")
            for index, reserved in enumerate(["&", *self.markers])
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=("answered",),
)


def escape_markers(text_expr: str, template: ChatTemplate) -> str:
    """Return a SQL expression that escapes all template markers in ``text_expr``."""
    for reserved, escape_sequence in template.escapes:
        text_expr = (
            f"replace({text_expr}, {literal(reserved)}, {literal(escape_sequence)})"
        )
    return text_expr


def unescape_markers(text_expr: str, template: ChatTemplate) -> str:
    """Return a SQL expression that reverses ``escape_markers``."""
    for reserved, escape_sequence in reversed(template.escapes):
        text_expr = (
            f"replace({text_expr}, {literal(escape_sequence)}, {literal(reserved)})"
        )
    return text_expr


def _plain(turns: DataFrame) -> DataFrame:
    coalesce_exprs = {name: f"coalesce({name}, '')" for name in ("role", "text")}
    return turns.select(
        "conv_id", *named_columns(turn="CAST(turn AS BIGINT)", **coalesce_exprs)
    )


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return each ``conv_id`` with a ``valid`` flag and its first rejected turn, ``bad_turn``.

    Null and duplicate turn numbers are also rejected. A conversation that only ends prematurely is
    invalid with a null ``bad_turn``. Each block of turns is reduced to a mapping from start state
    to end state, and only those mappings are composed, so no task collects a long conversation.
    """
    state_ids = {name: index for index, name in enumerate(template.transitions)}
    transition_cases = " ".join(
        f"WHEN run.state = {state_ids[state]} AND step.role = {literal(role)}"
        f" THEN struct({state_ids[next_state]} AS state, run.bad_turn AS bad_turn)"
        for state, outgoing in template.transitions.items()
        for role, next_state in outgoing.items()
    )
    error_state = "struct(-1 AS state, step.turn AS bad_turn)"
    apply_turn = f"(run, step) -> CASE WHEN run.state < 0 THEN run {transition_cases} ELSE {error_state} END"
    init_state = "struct({} AS state, CAST(NULL AS BIGINT) AS bad_turn)".format
    end_state = f"aggregate(steps, {init_state('entered')}, {apply_turn})"
    state_mapping = (
        f"transform(sequence(0, {len(state_ids) - 1}), entered -> {end_state})"
    )

    turn_aggs = named_columns(
        role="IF(count(turn) = 1, min(role), NULL)",
        block=f"turn DIV {_TURNS_PER_BLOCK}",
    )
    steps = _plain(turns).groupBy("conv_id", "turn").agg(*turn_aggs)
    blocks = steps.groupBy("conv_id", "block").agg(
        *named_columns(steps="sort_array(collect_list(struct(turn, role)))")
    )
    sorted_blocks = (
        "sort_array(collect_list(struct(block IS NULL AS late, block, effect)))"
    )
    apply_block = "(run, link) -> IF(run.state < 0, run, link.effect[run.state])"
    outcomes = (
        blocks.select("conv_id", "block", *named_columns(effect=state_mapping))
        .groupBy("conv_id")
        .agg(
            *named_columns(
                outcome=f"aggregate({sorted_blocks}, {init_state(0)}, {apply_block})"
            )
        )
    )
    accepting_ids = ", ".join(str(state_ids[state]) for state in template.accepting)
    result_columns = named_columns(
        valid=f"outcome.state IN ({accepting_ids})", bad_turn="outcome.bad_turn"
    )
    return outcomes.select("conv_id", *result_columns)


def _segment_expr(text_expr: str, loss: bool) -> str:
    return f"struct({text_expr} AS text, {loss} AS loss)"


def with_turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return each turn with its ``segments``: opening marker, escaped text and closing marker.

    Each segment is a struct of ``text`` and ``loss``. No shuffle is needed, so this also works for
    conversations too long to fit in a single value.
    """

    def render_turn(role: Role, opening: str) -> str:
        body = _segment_expr("body", role.loss)
        closing = _segment_expr(literal(role.closing), role.closing_loss)
        return f"array({_segment_expr(opening, False)}, {body}, {closing})"

    role_cases = " ".join(
        f"WHEN {literal(name)} THEN {render_turn(role, literal(role.opening))}"
        for name, role in template.roles.items()
    )
    fallback_opening = (
        f"{literal(template.other.opening)} || {escape_markers('role', template)}"
        f" || {literal(template.name_end)}"
    )
    segments_expr = f"CASE role {role_cases} ELSE {render_turn(template.other, fallback_opening)} END"
    escaped_turns = _plain(turns).select(
        "*", *named_columns(body=escape_markers("text", template))
    )
    return escaped_turns.select(
        "conv_id", "turn", "role", "text", *named_columns(segments=segments_expr)
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one training example per ``conv_id``: ``text``, ``segments``, ``valid``, ``bad_turn``.

    Conversations with an invalid turn order are still formatted, keeping all turns and duplicates.
    """
    sortable_turn = named_columns(
        placed="struct(turn IS NULL AS late, turn, role, segments)"
    )
    bos_segment = _segment_expr(literal(template.beginning), False)
    chat_aggs = {
        "segments": f"array({bos_segment}) || flatten(sort_array(collect_list(placed)).segments)",
        "valid": "max(valid)",
        "bad_turn": "max(bad_turn)",
    }
    # Union the validation results with the turns, because a join would shuffle the text again.
    rendered_turns = with_turn_segments(turns, template).select(
        "conv_id", *sortable_turn
    )
    combined = union_all([rendered_turns, validate_turn_order(turns, template)])
    chats = combined.groupBy("conv_id").agg(*named_columns(**chat_aggs))
    return chats.select(
        "conv_id", *named_columns(text="concat_ws('', segments.text)"), *chat_aggs
    )


def parse_turns(text_expr: str, template: ChatTemplate = INSTRUCT_TEMPLATE) -> str:
    """Return a SQL expression that parses a formatted chat into an array of ``(role, text)``."""
    closings = {role.closing for role in (*template.roles.values(), template.other)}
    closing_pattern = literal("|".join(rf"\Q{marker}\E" for marker in sorted(closings)))
    parts = f"array_remove(split(substr({text_expr}, {len(template.beginning) + 1}), {closing_pattern}), '')"
    role_cases = " ".join(
        f"WHEN startswith(part, {literal(role.opening)})"
        f" THEN array({escape_markers(literal(name), template)}, substr(part, {len(role.opening) + 1}))"
        for name, role in template.roles.items()
    )
    name_end_pattern = literal(rf"\Q{template.name_end}\E")
    fallback = (
        f"split(substr(part, {len(template.other.opening) + 1}), {name_end_pattern})"
    )
    pairs = f"transform({parts}, part -> CASE {role_cases} ELSE {fallback} END)"
    role, body = (unescape_markers(f"pair[{index}]", template) for index in (0, 1))
    return f"transform({pairs}, pair -> struct({role} AS role, {body} AS text))"


def extract_loss_text(
    segments_expr: str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> str:
    """Return a SQL expression that concatenates and unescapes all segments with ``loss`` set."""
    return unescape_markers(
        f"concat_ws('', filter({segments_expr}, segment -> segment.loss).text)",
        template,
    )
