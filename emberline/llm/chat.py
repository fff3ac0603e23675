"""Convert multi-speaker dialogues into one training example per speaker."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.measures import count
from emberline.llm.batches import to_utf8
from emberline.operators.ordering import Ordering, lag_field, cumulative
from emberline.operators.segments import find_hot_keys

SYSTEM, UNKNOWN = "system", "unknown"
# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_EXAMPLE_SCHEMA = (
    "perspective string, text string, loss_spans array<struct<start:int, end:int>>, "
    "input_ids array<int>, loss_mask array<boolean>"
)
_TOKENS_PER_BATCH = 500_000


def load_chat_tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Load a tiktoken rank file and assign the next free ids to the two ChatML special tokens."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    next_id = max(ranks.values()) + 1
    special_tokens = {TURN_START: next_id, TURN_END: next_id + 1}
    return tiktoken.Encoding(
        "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )


def render_chat_examples(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    max_turns: int = 1_000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each dialogue with each participant in turn as assistant and the rest as named users.

    The result has the id, `part`, `perspective` (the participant), the rendered `text`, its
    `input_ids`, and the training targets as a per-token `loss_mask` and half-open character
    `loss_spans`. The targets are the participant's own messages and their end-of-turn tokens. The
    `system` speaker keeps its role and gets no perspective. Special tokens inside a turn's text are
    encoded as plain text.

    Dialogues longer than `max_turns` are split into parts, numbered from 0, to bound task memory.
    Every part is rendered for every participant, even one with no turns in it, so concatenating a
    participant's parts in order gives the whole dialogue from that perspective.

    Turns are ordered by turn number (nulls last), then by speaker and text hash. Duplicate rows are
    dropped. A null or blank speaker becomes `unknown`, null text is treated as empty, and rows with
    null ids form one dialogue. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("a part must hold at least one turn")
    speaker = col(speaker_col).cast("string")
    cleaned = turns.select(
        col(id_col).alias("id"),
        col(turn_col).isNull().alias("is_unnumbered"),
        col(turn_col).alias("turn"),
        when(speaker.rlike(r"\S"), speaker).otherwise(UNKNOWN).alias("speaker"),
        xxhash64(to_utf8(text_col)).alias("text_hash"),
        to_utf8(text_col),
    )
    parts = _split_dialogues(cleaned, max_turns)
    schema = StructType(
        [*parts.select("id", "part").schema, *StructType.fromDDL(_EXAMPLE_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, num_tokens = [], 0
        for batch in batches:
            for dialogue_id, part, part_turns, participants in zip(*batch.columns):
                for example in _render_perspectives(
                    part_turns.as_py(), participants.as_py(), tokenizer
                ):
                    rows.append((dialogue_id.as_py(), part.as_py(), *example))
                    num_tokens += len(example[-1])
                    if num_tokens >= _TOKENS_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, num_tokens = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return parts.mapInArrow(render_batches, schema).withColumnRenamed("id", id_col)


def _split_dialogues(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group distinct, ordered `turns` by `id` and `part`, with all dialogue speakers in `cast`.

    Most dialogues are shuffled once and deduplicated during the sort. Hot keys, which would
    overload a task, are deduplicated before that shuffle and then numbered in segments.
    """
    turn_order = Ordering(
        keys=["id"], order=["is_unnumbered", "turn", "speaker", "text_hash"]
    )
    row_number = cumulative(count())
    dedup_key = struct("turn", "speaker", "text")

    def group_into_parts(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(
            "id", expr(f"(place - 1) div {max_turns}").alias("part")
        ).agg(
            sort_array(collect_list(struct("place", "speaker", "text"))).alias("turns")
        )

    def split_in_one_shuffle(df: DataFrame) -> DataFrame:
        lagged = turn_order.scan_segments(
            df, segments=None, before=lag_field(dedup_key)
        )
        deduplicated = lagged.where(~dedup_key.eqNullSafe(col("before")))
        parts = group_into_parts(
            turn_order.scan_segments(deduplicated, segments=None, place=row_number)
        )
        speaker_lists = collect_list(array_distinct("turns.speaker")).over(
            Window.partitionBy("id")
        )
        return parts.withColumn("cast", array_distinct(flatten(speaker_lists)))

    is_hot = find_hot_keys(turns, ["id"])
    if is_hot is None:
        return split_in_one_shuffle(turns)
    hot_turns = turns.where(is_hot)
    participants = hot_turns.groupBy(col("id").alias("dialogue")).agg(
        collect_set("speaker").alias("cast")
    )
    hot_parts = (
        group_into_parts(turn_order.scan(hot_turns.distinct(), place=row_number))
        .join(broadcast(participants), col("id").eqNullSafe(col("dialogue")))
        .drop("dialogue")
    )
    return split_in_one_shuffle(turns.where(~is_hot)).unionByName(hot_parts)


def _render_perspectives(
    turns: list[dict], participants: list[str], tokenizer: tiktoken.Encoding
) -> Iterator[tuple]:
    """Yield one example per non-system participant, tokenizing each turn only once."""
    start_ids, end_ids = (
        [tokenizer.encode_single_token(token)] for token in (TURN_START, TURN_END)
    )
    line_break = "\n", tokenizer.encode_ordinary("\n")

    def build_header(role: str) -> tuple[str, list[int]]:
        return f"{TURN_START}{role}\n", start_ids + tokenizer.encode_ordinary(
            f"{role}\n"
        )

    speakers = [turn["speaker"] for turn in turns]
    texts = [turn["text"].decode(errors="replace") for turn in turns]
    bodies = [
        (text + TURN_END, tokenizer.encode_ordinary(text) + end_ids) for text in texts
    ]
    headers = {
        speaker: build_header(_non_assistant_role(speaker)) for speaker in set(speakers)
    }
    assistant_header = build_header("assistant")

    for participant in sorted(set(participants) - {SYSTEM}):
        rendered = []
        offset = 0
        loss_spans = []
        input_ids = []
        loss_mask = []
        for speaker, body in zip(speakers, bodies):
            is_assistant = speaker == participant
            segments = (
                assistant_header if is_assistant else headers[speaker],
                body,
                line_break,
            )
            for (text, tokens), is_target in zip(
                segments, (False, is_assistant, False)
            ):
                if is_target:
                    loss_spans.append((offset, offset + len(text)))
                rendered.append(text)
                offset += len(text)
                input_ids += tokens
                loss_mask += [is_target] * len(tokens)
        yield participant, "".join(rendered), loss_spans, input_ids, loss_mask


def _non_assistant_role(speaker: str) -> str:
    return SYSTEM if speaker == SYSTEM else "user name=" + re.sub(r"\s+", "_", speaker)
