"""Pack conversations into prefix trees for training, so that shared leading turns are processed only once.

Sorting conversations by their turns lists the leaves of the global prefix tree in depth-first order. Range
partitioning performs this sort and spreads a hot prefix evenly across tasks. Each task then splits its partition into
packs (training sequences). Within a pack, a shared turn appears once, position ids start at each conversation's root,
and a turn attends to its own earlier tokens and to the token intervals of its ancestors.

A conversation too long for any model's context window, such as all rows under a placeholder id, is first split into
parts. Each part is treated as a separate conversation, so no row or task has to hold the entire conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fareline.llm.bpe import Tokenizer
from fareline.llm.bpe_batches import BatchEncoder
from fareline.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape_role,
    escape_text,
    parse_turns,
    unescape_text,
)
from fareline.llm.columns import empty_if_null
from fareline.llm.workers import map_to_rows
from fareline.operators.sequences import Sequences
from fareline.workspace import checkpoint, stage

LOSS_ROLE = "assistant"
TURN_ORDER = ("unnumbered", "turn", "role", "text")
PACK_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "segments array<struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:long,part:long,last_segment:int>>"
)


class _TokenizedTurn(NamedTuple):
    """The token ids of a formatted turn and the slice that contributes to the loss."""

    ids: np.ndarray
    learned: slice


class _ConversationKey(NamedTuple):
    """Identifies a conversation or one part of a split conversation."""

    conv_id: int
    part: int | None


def _tokenize_conversations(
    batch: pa.RecordBatch, encoder: BatchEncoder
) -> Iterator[tuple[_ConversationKey, list[_TokenizedTurn]]]:
    """Yield the key and tokenized turns of each conversation in a batch, encoding each distinct text once."""
    conversations = batch["turns"].to_pylist()
    texts = list(
        {
            "\n",
            *(
                text
                for turns in conversations
                for turn in turns
                for text in turn.values()
            ),
        }
    )
    ids = {
        text: tokens.values.to_numpy()
        for text, tokens in zip(texts, encoder.encode(texts))
    }
    start_id = len(encoder.tokenizer.tokens)

    def format_turn(header: str, text: str) -> _TokenizedTurn:
        text_start = 1 + len(ids[header])
        loss_span = slice(
            text_start, text_start + len(ids[text]) * (header == f"{LOSS_ROLE}\n")
        )
        return _TokenizedTurn(
            np.concatenate(
                [[start_id], ids[header], ids[text], [start_id + 1], ids["\n"]]
            ),
            loss_span,
        )

    for key, turns in zip(
        batch.select(_ConversationKey._fields).to_pylist(), conversations
    ):
        yield _ConversationKey(**key), [format_turn(**turn) for turn in turns]


@dataclass
class _TurnNode:
    """A turn in a pack, with its segment index, start offset, first position id and ancestor intervals."""

    turn: _TokenizedTurn
    number: int
    start: int
    position: int = 0
    ancestors: tuple[tuple[int, int], ...] = ()
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def lineage(self) -> tuple[tuple[int, int], ...]:
        """Return the token intervals of this turn and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return *self.ancestors[:-1], (self.ancestors[-1][0], self.end)
        return *self.ancestors, (self.start, self.end)


class _Pack:
    """A prefix forest built depth-first. A conversation can only branch from the previous conversation's path."""

    def __init__(self) -> None:
        self.nodes: list[_TurnNode] = []
        self.path: list[_TurnNode] = []
        self.members: list[tuple[int, int | None, int]] = []

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def count_shared(self, turns: list[_TokenizedTurn]) -> int:
        return sum(
            takewhile(
                bool,
                (
                    np.array_equal(node.turn.ids, turn.ids)
                    for node, turn in zip(self.path, turns)
                ),
            )
        )

    def has_room(self, turns: list[_TokenizedTurn], limit: int) -> bool:
        new_tokens = sum(len(turn.ids) for turn in turns[self.count_shared(turns) :])
        return not self.members or (
            len(self.members) < limit
            and (not new_tokens or self.size + new_tokens <= limit)
        )

    def add(self, key: _ConversationKey, turns: list[_TokenizedTurn]) -> None:
        del self.path[self.count_shared(turns) :]
        for turn in turns[len(self.path) :]:
            node = _TurnNode(turn, len(self.nodes), self.size)
            if self.path:
                parent = self.path[-1]
                node.position, node.ancestors = (
                    parent.position + len(parent.turn.ids),
                    parent.lineage(),
                )
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.conversations += 1
        self.members.append((*key, self.path[-1].number))

    def row(self) -> tuple:
        ids, positions, weights = np.zeros((3, self.size), np.int32)
        for node in self.nodes:
            span = slice(node.start, node.end)
            ids[span], positions[span] = node.turn.ids, node.position + np.arange(
                len(node.turn.ids)
            )
            weights[span][node.turn.learned] = node.conversations
        return (
            ids,
            positions,
            weights,
            [(node.start, node.end, node.ancestors) for node in self.nodes],
            self.members,
        )


def pack_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    pack_tokens: int = 8192,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text`, with up to `pack_tokens` tokens and conversations per pack.

    `input_ids`, `position_ids` and `loss_weights` have one entry per token. The two special tokens use the first ids
    after the vocabulary. The loss weight of an assistant text token is the number of conversations in the pack that
    share it; all other weights are 0. `segments` holds each turn's token interval and `ancestors` (end-exclusive), and
    `conversations` holds each conversation's last segment. Pack boundaries may differ between runs.

    A conversation that exceeds `pack_tokens` gets an oversized pack. If its formatted turns exceed `part_bytes`, it is
    split at turn boundaries into parts of about that size, with increasing `part` numbers (null when not split). All
    turns are preserved, but positions and attention reset in each part.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), then by role and text; duplicate
    rows become repeated turns. Rows with a null `conv_id` are dropped. Texts are never split or truncated. Empty
    input produces no packs. Other columns are ignored.
    """
    if min(pack_tokens, part_bytes) < 1:
        raise ValueError("pack_tokens and part_bytes must be positive")
    broadcast_encoder = turns_df.sparkSession.sparkContext.broadcast(
        BatchEncoder(tokenizer)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pack = _Pack()
        for batch in batches:
            for key, tokenized_turns in _tokenize_conversations(
                batch, broadcast_encoder.value
            ):
                if not pack.has_room(tokenized_turns, pack_tokens):
                    yield pack.row()
                    pack = _Pack()
                pack.add(key, tokenized_turns)
        if pack.members:
            yield pack.row()

    return map_to_rows(
        _sort_by_shared_prefix(_split_oversized_conversations(turns_df, part_bytes)),
        pack_partition,
        PACK_SCHEMA,
    )


def _split_oversized_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a `part` column to the turns. Only oversized conversations go through the distributed sort."""
    turns_df = turns_df.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("conv_id"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *(empty_if_null(column).alias(column) for column in ("role", "text")),
    )
    turn_bytes = (
        octet_length("role") + octet_length("text") + len(f"{TURN_START}\n{TURN_END}\n")
    )
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_df = stage(sizes_df.filter(col("size") > part_bytes).select("conv_id"))
    sequences = Sequences.split(
        turns_df.join(oversized_df, "conv_id", "semi"), ["conv_id"], TURN_ORDER
    )
    part = floor((col("reach") - turn_bytes) / part_bytes)
    split_df = sequences.with_running_sum("reach", turn_bytes).rows.select(
        *turns_df.columns, part.alias("part")
    )
    return split_df.unionByName(
        turns_df.join(oversized_df, "conv_id", "anti"), allowMissingColumns=True
    )


def _sort_by_shared_prefix(turns_df: DataFrame) -> DataFrame:
    """Group escaped turns into conversations and sort them so that those with a shared prefix are adjacent."""

    def escape_turn(turn: Column) -> Column:
        header = concat(escape_role(turn["role"]), lit("\n"))
        return struct(header.alias("header"), escape_text(turn["text"]).alias("text"))

    return (
        turns_df.groupBy(*_ConversationKey._fields)
        .agg(
            transform(sort_array(collect_list(struct(*TURN_ORDER))), escape_turn).alias(
                "turns"
            )
        )
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange("path", *_ConversationKey._fields)
        .sortWithinPartitions("path", *_ConversationKey._fields)
        .drop("path")
    )


def unpack_conversations(packs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct each conversation or conversation part from the tokens that its last turn attends to.

    Returns `conv_id`, `part`, the `formatted` text, its `turns` (role, text), and the `learned_texts` used in the loss.
    """
    vocabulary = np.array(
        [*tokenizer.tokens, TURN_START.encode(), TURN_END.encode()], object
    )
    broadcast_vocabulary = packs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_pack(
        ids: pa.Array, weights: pa.Array, segments: pa.Array, conversations: pa.Array
    ) -> Iterator[tuple]:
        tokens = broadcast_vocabulary.value[ids.to_numpy()]
        loss_mask = weights.to_numpy() > 0
        for conversation in conversations.to_pylist():
            last = segments[conversation["last_segment"]].as_py()
            attended = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in (*last["ancestors"], last)
                ]
            )
            mask_boundaries = np.flatnonzero(
                np.diff(loss_mask[attended], prepend=False)
            )
            runs = [
                b"".join(run).decode()
                for run in np.split(tokens[attended], mask_boundaries)
            ]
            yield conversation["conv_id"], conversation["part"], "".join(runs), runs[
                1::2
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for pack in zip(*batch.columns):
                yield from decode_pack(*(field.values for field in pack))

    input_df = packs_df.select("input_ids", "loss_weights", "segments", "conversations")
    decoded_df = map_to_rows(
        input_df,
        decode_partition,
        "conv_id long, part long, formatted string, learned_texts array<string>",
    )
    return decoded_df.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "learned_texts": transform("learned_texts", unescape_text),
        }
    )


def compute_conversation_digests(
    packs_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute sizes and SHA-256 digests of each packed conversation for reconciliation with the source.

    SHA-256 must be computed sequentially, so the parts of a split conversation are hashed incrementally in order.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    transcript = concat_ws("", lines)
    loss_text = concat_ws("", "learned_texts")
    is_part = isnotnull("part")
    metrics_df = checkpoint(
        unpack_conversations(packs_df, tokenizer).select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha2(transcript, 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
            "part",
            when(is_part, transcript.cast("binary")).alias("transcript"),
            when(is_part, loss_text.cast("binary")).alias("learned"),
        )
    )
    unsplit_df = metrics_df.filter(~is_part).drop("part", "transcript", "learned")
    parts_df = (
        metrics_df.filter(is_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(
        map_to_rows(parts_df, _digest_parts, unsplit_df.schema.toNullable().toDDL())
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"])
            loss_hash.update(part["learned"])
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield conv_id, n_turns, transcript_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
