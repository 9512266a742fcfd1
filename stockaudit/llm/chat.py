"""Split conversations at turn boundaries into training windows that fit a token budget.

Cumulative token counts determine where a window ends. Every window starts with the system turn, then
repeats a few preceding turns so that a reply keeps its question as context. The loss mask covers each
assistant message only in the window where it first appears, never where it is repeated.
"""

import hashlib
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_first,
    expr,
    isnull,
    lit,
    nullif,
    regexp_replace,
    spark_partition_id,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockaudit.llm.arrays import iter_rows, iter_slices
from stockaudit.llm.expressions import null_to_empty
from stockaudit.llm.tokens import Vocabulary, token_count, token_ids
from stockaudit.operators.aggregates import first_per_group, top_k_per_group
from stockaudit.operators.skew import lookup
from stockaudit.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# Reasons for including a turn in a section. The values define the processing order within the section.
CARRIED_SYSTEM, CARRIED_HISTORY, OWN = range(3)
BLOCK_KEY = ("conv_id", "stretch", "part")
ROWS_PER_BATCH = 256
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
WINDOW_SCHEMA = pa.schema(
    dict.fromkeys(
        ("conv_id", "first_turn", "n_repeated", "n_turns", "n_tokens"), pa.int64()
    )
    | {"is_last": pa.bool_(), "text": pa.string(), "loss_spans": SPANS_TYPE}
)
DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
    | {
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
# Map-side output: each row holds either a conversation's final digest or one of its windows.
PARTIAL_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "digest": pa.struct(DIGEST_SCHEMA),
        "window": pa.struct(WINDOW_SCHEMA),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the percent-encoded role, a newline, the text, ``turn_end`` and a newline.

    The text is escaped by doubling backslashes and inserting one after the first character of every turn marker
    and ``reserved`` string. This prevents the text from injecting a turn, and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        special_token_pattern = "|".join(
            map(re.escape, (self.turn_start, self.turn_end, *self.reserved))
        )
        escaped = regexp_replace(
            text, rf"(?s)(?=\\|{special_token_pattern})(.)", r"$1\\"
        )
        return concat(
            lit(self.turn_start),
            url_encode(role),
            lit("\n"),
            escaped,
            lit(self.turn_end + "\n"),
        )

    def text_span(self, turn: str) -> tuple[int, int]:
        """Return the start and end offsets of the text within a formatted turn."""
        return (
            turn.index("\n", len(self.turn_start)) + 1,
            len(turn) - len(self.turn_end) - 1,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        for turn in formatted.split(self.turn_end + "\n")[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition("\n")
            yield unquote_plus(role), self.unescape(text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse the escaping applied by :meth:`render`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


@dataclass(frozen=True)
class WindowBudget:
    """Limits a window to ``tokens``, including up to ``history_turns`` repeated turns within ``history_tokens``.

    Long conversations are partitioned into sections of about ``section_turns`` turns; each starts a new window.
    """

    tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1_024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("need 0 <= history_turns < section_turns")


def format_windows(
    turns: DataFrame,
    vocabulary: Vocabulary,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build training windows from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    A window's ``text`` has ``n_repeated`` turns from earlier windows, followed by ``n_turns`` new turns
    starting at index ``first_turn`` of the conversation. ``loss_spans`` are code point offsets into that text,
    and ``is_last`` marks the conversation's final window. The system turn is the conversation's first turn,
    if it has that role. A turn too long to fit alongside it gets its own window, whose ``n_tokens``
    exceeds the budget.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    id_columns = [col(name).cast("long") for name in ("conv_id", "turn")]
    df = _assign_sections(
        turns.select(
            *id_columns, *[null_to_empty(name).alias(name) for name in ("role", "text")]
        ),
        budget,
    )
    formatted = template.render(col("role"), col("text"))
    sorted_turns = (
        df.withColumn("tokens", token_count(token_ids(formatted, vocabulary)))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "reason", *_turn_order())
        .select(
            "conv_id",
            "section",
            "in_last",
            "reason",
            "role",
            "tokens",
            formatted.alias("text"),
        )
    )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(iter_rows(batches, "text"), itemgetter("conv_id", "section"))
        splits = (
            split
            for _, section in sections
            for split in _split_into_windows(section, budget)
        )
        return _to_record_batches(
            (_build_window(*split, template) for split in splits), WINDOW_SCHEMA
        )

    return sorted_turns.mapInArrow(build_windows, from_arrow_schema(WINDOW_SCHEMA))


def _turn_order(backwards: bool = False) -> list[Column]:
    return [
        (desc_nulls_first if backwards else asc_nulls_last)(name)
        for name in ("turn", "role", "text")
    ]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's ``section`` (the number of turns before that section) and the ``reason`` it is included.

    A section consists of consecutive blocks. Each section after the first also gets copies of the system turn and
    of the previous section's last turns. ``in_last`` marks turns that belong to the conversation's last section.
    """
    turns, block_counts = _assign_blocks(turns, budget.section_turns)
    block_order_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("stretch"), "part"
    )
    section_window = Window.partitionBy(
        "conv_id", expr(f"before DIV {budget.section_turns}")
    )
    blocks = materialize(
        block_counts.withColumn(
            "before", F.sum("count").over(block_order_window) - col("count")
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy("conv_id")))
        .withColumn("section", F.min("before").over(section_window))
        .withColumn(
            "next",
            nullif(col("section") + F.sum("count").over(section_window), "total"),
        )
        .select(*BLOCK_KEY, "section", "next")
    )
    own_turns = lookup(turns, blocks, BLOCK_KEY).fillna({"section": 0})
    with_next_section = lookup(
        turns, blocks.where("next IS NOT NULL"), BLOCK_KEY, "inner"
    )
    history_turns = top_k_per_group(
        with_next_section,
        ["conv_id", "section"],
        _turn_order(backwards=True),
        budget.history_turns,
    )
    system_turns = first_per_group(
        with_next_section.where("section = 0"), ["conv_id"], _turn_order()
    ).where(col("role") == SYSTEM)
    later_sections = (
        blocks.where("section > 0")
        .select(col("conv_id").alias("owner"), "section")
        .distinct()
    )
    turns_by_reason = {
        OWN: own_turns,
        CARRIED_HISTORY: history_turns.withColumn("section", col("next")),
        CARRIED_SYSTEM: system_turns.drop("section").join(
            later_sections, col("conv_id").eqNullSafe(col("owner"))
        ),
    }
    columns = [
        "conv_id",
        "section",
        "turn",
        "role",
        "text",
        isnull("next").alias("in_last"),
    ]
    tagged_dfs = [
        df.select(*columns, lit(reason).alias("reason"))
        for reason, df in turns_by_reason.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def _assign_blocks(turns: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the turns with ``BLOCK_KEY`` columns, and per-block counts for conversations over ``block_size`` turns.

    A block holds at most ``block_size`` consecutive turns, usually one whole range (``stretch``) of turn numbers.
    A range that is oversized because of null, tied or duplicate turns is sorted across tasks and split into parts.
    """
    turns = turns.withColumns(
        {"stretch": expr(f"turn DIV {block_size}"), "part": lit(0).cast("long")}
    )
    is_long = F.sum("count").over(Window.partitionBy("conv_id")) > block_size
    counts = materialize(
        turns.groupBy(*BLOCK_KEY)
        .count()
        .withColumn("is_long", is_long)
        .where("is_long")
        .drop("is_long")
    )
    skewed_keys = counts.where(col("count") > block_size).select("conv_id", "stretch")
    if skewed_keys.isEmpty():
        return turns, counts
    skewed_turns, regular_turns = (
        lookup(turns, skewed_keys, skewed_keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    # The partition id salts the sort key, so that even many identical rows are sorted by several tasks.
    sorted_turns = skewed_turns.withColumn("origin", spark_partition_id()).orderBy(
        "conv_id", *_turn_order(), "origin"
    )
    split_turns = materialize(
        sorted_turns.withColumn(
            "part", expr(f"monotonically_increasing_id() DIV {block_size}")
        ).drop("origin")
    )
    return regular_turns.unionByName(split_turns), counts.where(
        col("count") <= block_size
    ).unionByName(split_turns.groupBy(*BLOCK_KEY).count())


def _split_into_windows(
    section: Iterable[dict], budget: WindowBudget
) -> Iterator[tuple[list[dict], list[dict], int, bool]]:
    """Yield each window's repeated turns, new turns, turn offset in the section, and whether it ends the conversation.

    Each turn stores a token prefix sum in ``before``, so the size of any span is the difference of two prefix sums.
    """
    system_turns = []
    repeated_turns = []
    new_turns = []
    history = deque(maxlen=budget.history_turns)
    total_tokens = turn_offset = 0
    for index, turn in enumerate(section):
        turn["before"], total_tokens = total_tokens, total_tokens + turn["tokens"]
        if turn["reason"] == OWN:
            if (
                new_turns
                and new_turns != system_turns
                and _sum_tokens(repeated_turns) + total_tokens - new_turns[0]["before"]
                > budget.tokens
            ):
                yield repeated_turns, new_turns, turn_offset, False
                turn_offset = turn_offset + len(new_turns)
                new_turns = []
            if not new_turns:
                history_budget = min(
                    budget.history_tokens,
                    budget.tokens - _sum_tokens(system_turns) - turn["tokens"],
                )
                repeated_turns = system_turns + [
                    previous
                    for previous in history
                    if turn["before"] - previous["before"] <= history_budget
                ]
            new_turns.append(turn)
        is_first_turn = index == 0 and turn["section"] == 0
        if turn["reason"] == CARRIED_SYSTEM or (
            is_first_turn and turn["role"] == SYSTEM
        ):
            system_turns = [turn]
        else:
            history.append(turn)
    yield repeated_turns, new_turns, turn_offset, new_turns[-1]["in_last"]


def _sum_tokens(turns: list[dict]) -> int:
    return sum(turn["tokens"] for turn in turns)


def _build_window(
    repeated_turns: list[dict],
    new_turns: list[dict],
    turn_offset: int,
    is_last: bool,
    template: ChatTemplate,
) -> dict:
    loss_spans, char_offset = [], sum(len(turn["text"]) for turn in repeated_turns)
    for turn in new_turns:
        if turn["role"] == ASSISTANT:
            loss_spans.append(
                tuple(char_offset + bound for bound in template.text_span(turn["text"]))
            )
        char_offset += len(turn["text"])
    return {
        "conv_id": new_turns[0]["conv_id"],
        "first_turn": new_turns[0]["section"] + turn_offset,
        "n_repeated": len(repeated_turns),
        "n_turns": len(new_turns),
        "n_tokens": _sum_tokens(repeated_turns + new_turns),
        "is_last": is_last,
        "text": "".join(turn["text"] for turn in repeated_turns + new_turns),
        "loss_spans": loss_spans,
    }


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one ``DIGEST_SCHEMA`` row per conversation, to verify that no turn was lost or trained on twice.

    ``turns_sha256`` hashes the role, a newline, the text and a newline of each turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask.

    Windows may arrive in any order. A conversation whose windows are complete, contiguous and in order is hashed
    map-side, and only its digest is shuffled. Hashing is order-dependent, so each remaining conversation streams
    through a single task, which holds one slice of its windows at a time.
    """

    def compute_digest(conv_id: int | None, conv_windows: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for window in conv_windows:
            text = window["text"]
            new_turns = [
                f"{role}\n{content}\n"
                for role, content in islice(
                    template.parse(text), window["n_repeated"], None
                )
            ]
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            turns_hash.update("".join(new_turns).encode())
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(new_turns),
                loss_chars=len(loss_text),
                formatted_chars=len(text),
                n_windows=1,
            )
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }

    def digest_complete_conversations(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_slices(batch["text"]):
            for conv_id, group in groupby(
                batch[row_slice].to_pylist(), itemgetter("conv_id")
            ):
                if _is_complete_conversation(conv_windows := list(group)):
                    yield {
                        "conv_id": conv_id,
                        "digest": compute_digest(conv_id, conv_windows),
                    }
                else:
                    yield from (
                        {"conv_id": conv_id, "window": window}
                        for window in conv_windows
                    )

    def compute_partial_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for batch in batches for row in digest_complete_conversations(batch)),
            PARTIAL_DIGEST_SCHEMA,
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            iter_rows(batches, "text"), itemgetter("conv_id", "digest")
        )
        return _to_record_batches(
            (
                digest or compute_digest(conv_id, group)
                for (conv_id, digest), group in conversations
            ),
            DIGEST_SCHEMA,
        )

    return (
        windows.select(*WINDOW_SCHEMA.names)
        .mapInArrow(compute_partial_digests, from_arrow_schema(PARTIAL_DIGEST_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "window.first_turn")
        .select(
            "conv_id", "digest", "window.n_repeated", "window.text", "window.loss_spans"
        )
        .mapInArrow(finalize_digests, from_arrow_schema(DIGEST_SCHEMA))
    )


def _is_complete_conversation(windows: list[dict]) -> bool:
    """Return whether the list contains all windows of a conversation, in order."""
    expected_starts = accumulate((window["n_turns"] for window in windows), initial=0)
    return windows[-1]["is_last"] and all(
        window["first_turn"] == start for window, start in zip(windows, expected_starts)
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
