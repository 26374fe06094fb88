"""Apply chat templates to conversations, producing text segments with a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    lit,
    regexp_replace,
    shiftright,
    struct,
    try_element_at,
    when,
)

from floorpulse.llm.batches import map_batches, text_or_empty
from floorpulse.operators.sequences import with_previous_row
from floorpulse.operators.skew import broadcast_if_small
from floorpulse.sources.storage import checkpointed

START_STATE = "start"

_TURN_COLUMNS = ("conv_id", "turn", "role")
_BLOCK_BITS = 12
_TURNS_PER_BATCH = 256
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, is_valid boolean"""


@dataclass(frozen=True)
class Role:
    """A chat role's turn header, allowed source states, next state and loss flag."""

    header: str
    speaks_in: tuple[str, ...]
    leads_to: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format and the state machine that defines valid turn order.

    Every marker must contain one of ``controls``. Message text is escaped by doubling backslashes
    and inserting one after the first character of each control string, so it can never contain a
    marker. Undeclared role names are written between the two ``other_role`` markers.
    """

    roles: Mapping[str, Role] = field(
        default_factory=lambda: {
            "system": Role("### System: ", (START_STATE,), "instructed"),
            "user": Role(
                "### User: ", (START_STATE, "instructed", "answered"), "asked"
            ),
            "assistant": Role("### Assistant: ", ("asked",), "answered", loss=True),
        }
    )
    other_role: tuple[str, str] = ("### Role ", " ###: ")
    end_of_turn: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    loss_on_end: bool = False

    def __post_init__(self):
        headers = [role.header for role in self.roles.values()] + [self.other_role[0]]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        for marker in (*headers, self.other_role[1], self.end_of_turn):
            if not any(control in marker for control in self.controls):
                raise ValueError(f"the marker {marker!r} holds no control string")
        if sum(
            header.startswith(prefix) for header in headers for prefix in headers
        ) > len(headers):
            raise ValueError("no header may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text

    def read_turns(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse ``(role, text)`` pairs from arbitrarily chunked formatted text, using only markers."""
        buffer = ""
        for chunk in chunks:
            *turns, buffer = (buffer + chunk).split(self.end_of_turn)
            yield from map(self._read_turn, turns)
        if buffer:
            raise ValueError("the formatted text ends within a turn")

    def _read_turn(self, turn: str) -> tuple[str, str]:
        for name, role in self.roles.items():
            if turn.startswith(role.header):
                return name, self.unescape(turn.removeprefix(role.header))
        name, text = turn.removeprefix(self.other_role[0]).split(self.other_role[1], 1)
        return self.unescape(name), self.unescape(text)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``turn``, ``role``, ``segments`` and ``in_order``. Each segment has a
    ``text`` and a ``loss`` flag. Concatenating a conversation's segments in ``turn_sort_keys()``
    order gives its formatted text. Turns flagged by ``find_turn_order_violations`` are still
    formatted, with ``in_order`` set to false.

    A null text or role is treated as empty, and duplicate rows are kept as repeated turns. Rows
    with a null ``conv_id`` form one conversation. Extra columns are ignored.
    """
    role, roles = col("role"), template.roles
    prefix, suffix = map(lit, template.other_role)
    header = coalesce(
        _lookup({name: spec.header for name, spec in roles.items()}),
        concat(prefix, template.escape(role), suffix),
    )
    loss = role.isin([name for name, spec in roles.items() if spec.loss])
    parts = [
        (header, lit(False)),
        (template.escape(text_or_empty()), loss),
        (lit(template.end_of_turn), loss & lit(template.loss_on_end)),
    ]
    segments = array(
        *(struct(text.alias("text"), flag.alias("loss")) for text, flag in parts)
    )

    violations = find_turn_order_violations(turns, template).select(
        struct(*_TURN_COLUMNS).alias("fault")
    )
    violations = broadcast_if_small(checkpointed(violations))
    return (
        turns.select("conv_id", "turn", text_or_empty("role").alias("role"), "text")
        .join(violations, struct(*_TURN_COLUMNS) == col("fault"), "left")
        .select(
            *_TURN_COLUMNS,
            segments.alias("segments"),
            isnull("fault").alias("in_order"),
        )
    )


def find_turn_order_violations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``state`` for turns the state machine rejects.

    After a violation, validation continues from the role's next state; any turn directly after an
    undeclared role is invalid. The state therefore depends only on the previous turn, so even very
    long conversations are validated in parallel blocks. Rows with the same turn and role are
    validated together.
    """
    next_states = {name: role.leads_to for name, role in template.roles.items()}
    allowed_states = _lookup(
        {name: list(role.speaks_in) for name, role in template.roles.items()}
    )
    state = when(isnull("previous"), START_STATE).otherwise(
        _lookup(next_states, "previous.role")
    )
    may_repeat = array_contains(allowed_states, _lookup(next_states))
    is_allowed = array_contains(allowed_states, state) & (
        (col("count") == 1) | may_repeat
    )

    sort_key = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn_counts = turns.groupBy(
        "conv_id", "turn", text_or_empty("role").alias("role")
    ).count()
    violations = with_previous_row(
        turn_counts.withColumn("place", sort_key),
        ["conv_id"],
        order=["place", "role"],
        columns=["role"],
        blocks=[shiftright("place", _BLOCK_BITS)],
        keep=~is_allowed.eqNullSafe(True),
    )
    return violations.select(*_TURN_COLUMNS, state.alias("state"))


def turn_sort_keys() -> list[Column]:
    """Return sort keys for formatted turns: null turn numbers last, ties broken by role and text."""
    return [col("conv_id"), asc_nulls_last("turn"), col("role"), col("segments")]


def audit_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the formatted text and loss mask.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text flagged for loss. Hashing is order-dependent, so
    each conversation streams through a single task that holds only a few turns at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(
            zip(*batch.slice(start, _TURNS_PER_BATCH).to_pydict().values())
            for batch in batches
            for start in range(0, len(batch), _TURNS_PER_BATCH)
        )
        digests = (
            (key, *_digest_conversation(group, template))
            for key, group in groupby(rows, itemgetter(0))
        )
        for chunk in batched(digests, 4096):
            yield list(map(list, zip(*chunk)))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        turn_sort_keys()
    )
    columns = col("conv_id").cast("long"), "in_order", "segments.text", "segments.loss"
    return map_batches(sorted_df.select(*columns), compute_digests, _DIGEST_SCHEMA)


def _digest_conversation(rows: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    is_valid = True

    def iter_turn_texts() -> Iterator[str]:
        nonlocal loss_chars, formatted_chars, is_valid
        for _, in_order, segments, loss_mask in rows:
            formatted_chars += sum(map(len, segments))
            is_valid &= in_order
            for text in map(template.unescape, compress(segments, loss_mask)):
                loss_chars += len(text)
                loss_hash.update(text.encode())
            yield "".join(segments)

    for role, text in template.read_turns(iter_turn_texts()):
        n_turns += 1
        turns_hash.update(f"{role}\n{text}\n".encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        is_valid,
    )


def _lookup(mapping: Mapping[str, object], key_col: str = "role") -> Column:
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(map_col, col(key_col))
