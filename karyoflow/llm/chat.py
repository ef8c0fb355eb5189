"""Tokenize conversations into input ids and a loss mask for fine-tuning.

Each turn has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. Instead of rendering the template and then
tokenizing it, the role and text are encoded separately and the special token ids are inserted around them.
This ensures that content never encodes to a special token, no token crosses a mask boundary, and the mask
can be derived from segment lengths. Control strings in content are also escaped to keep decoded text unambiguous.
"""

import base64
import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from karyoflow.llm.arrays import counts_to_offsets
from karyoflow.llm.rows import shuffle_partitions
from karyoflow.llm.texts import clean_text
from karyoflow.llm.vocabularies import vocabulary_path
from karyoflow.operators.tasks import extend_schema

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT, TURN_START, TURN_END = CONTROL_STRINGS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

_OPENER = re.compile(r"<(\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(\\*\|)")
# BPE merging is quadratic in word length, so text is tokenized in chunks, split before a space where possible.
_PIECE = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?= ))|.{1,4096}", re.DOTALL)
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Escape control strings by inserting an extra backslash into every ``<|``, ``<\\|`` and so on."""
    return _OPENER.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPED_OPENER.sub(r"<\1", text)


class ChatTemplate:
    """A byte-level BPE tokenizer with special token ids for `CONTROL_STRINGS` and loss masking settings.

    The loss covers the text of turns whose role is in ``trained_roles``, plus their end token if ``train_on_end``.
    """

    def __init__(
        self,
        ranks_path: str | os.PathLike | None = None,
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = False,
    ):
        with open(vocabulary_path(ranks_path, DEFAULT_RANKS), "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        reserved = {
            token: token_id
            for token_id, token in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=reserved,
        )
        self.start_id = reserved[TURN_START]
        self.end_id = reserved[TURN_END]
        self.line_feed_id = ranks[b"\n"]
        self.trained_roles = frozenset(trained_roles)
        self.train_on_end = train_on_end

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Encode a turn as segments of (token ids, whether they are included in the loss)."""
        is_trained = role in self.trained_roles
        return [
            ([self.start_id, *self._encode(quote(role)), self.line_feed_id], False),
            (self._encode(escape(text)), is_trained),
            ([self.end_id], is_trained and self.train_on_end),
            ([self.line_feed_id], False),
        ]

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(self.encoding.encode_ordinary, _PIECE.findall(text))
            )
        )

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into the original (role, text) of each turn."""
        bounds = zip(
            np.flatnonzero(ids == self.start_id) + 1,
            np.flatnonzero(ids == self.end_id),
            strict=True,
        )
        bodies = (
            self.encoding.decode(ids[start:end].tolist()).partition("\n")
            for start, end in bounds
        )
        return [(unquote(role), unescape(text)) for role, _, text in bodies]

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and concatenate the original text selected by the loss mask."""
        bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            unescape(self.encoding.decode(ids[start:end].tolist()))
            for start, end in bounds
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_section: int = 1024,
    tokens_per_row: int = 2**18,
) -> DataFrame:
    """Tokenize turn rows into ``input_ids``, ``loss_mask`` and ``n_turns`` for each conversation.

    A typical conversation produces one row. To avoid truncating a very long one or processing it in a
    single task, it is split into rows ordered by ``section`` and ``part``. A section spans
    ``turns_per_section`` turn numbers, and a part ends with the turn that reaches ``tokens_per_row``.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken
    by role, then text. Duplicate rows are kept as repeated turns. Rows with a null conversation id are
    grouped into one conversation. Empty input produces no rows.
    """

    def tokenize_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for (conversation_id, section), turns in groupby(
            rows, itemgetter("id", "section")
        ):
            encoded_turns = (
                template.segments(turn["role"], turn["text"]) for turn in turns
            )
            for part, batch in enumerate(_batch_turns(encoded_turns, tokens_per_row)):
                metadata = {
                    "id": conversation_id,
                    "section": section,
                    "part": part,
                    "n_turns": len(batch),
                }
                yield metadata | _concat_segments(list(chain.from_iterable(batch)))

    turn_number = col(turn_col).cast("long")
    df = turns_df.select(
        col(conversation_col).alias("id"),
        call_function("div", turn_number, lit(turns_per_section)).alias("section"),
        turn_number.alias("turn"),
        clean_text(role_col).alias("role"),
        clean_text(text_col).alias("text"),
    )
    df = df.repartition(shuffle_partitions(df), "id", "section")
    df = df.sortWithinPartitions("id", "section", "turn", "role", "text")
    output_ddl = "section long, part long, n_turns long, input_ids array<int>, loss_mask array<boolean>"
    return _map_partitions(df, tokenize_partition, output_ddl).withColumnRenamed(
        "id", conversation_col
    )


def audit_chats(
    formatted_df: DataFrame,
    template: ChatTemplate,
    *,
    conversation_col: str = "conv_id",
) -> DataFrame:
    """Decode the output of `format_chats` and compute checksums for reconciliation with the source.

    Returns per conversation: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256`` for the text selected by the loss mask; and ``formatted_chars``.
    Hashing is sequential, so each conversation is streamed row by row through a single task.
    """

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = Counter()
            for part in parts:
                ids = part["input_ids"]
                turns, loss_text = template.turns(ids), template.trained_text(
                    ids, part["loss_mask"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_chars = len(template.encoding.decode(ids.tolist()))
                totals.update(
                    n_turns=len(turns),
                    loss_chars=len(loss_text),
                    formatted_chars=n_chars,
                )
            yield dict(
                totals,
                id=conv_id,
                turns_sha256=turns_hash.hexdigest(),
                loss_sha256=loss_hash.hexdigest(),
            )

    df = formatted_df.select(
        col(conversation_col).alias("id"), "section", "part", "input_ids", "loss_mask"
    )
    df = df.repartition(shuffle_partitions(df), "id")
    df = df.sortWithinPartitions("id", asc_nulls_last("section"), "part")
    output_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partitions(df, audit_partition, output_ddl).withColumnRenamed(
        "id", conversation_col
    )


def _batch_turns(turns: Iterable[list], target_tokens: int) -> Iterator[list[list]]:
    """Batch encoded turns, flushing each batch once it reaches ``target_tokens``."""
    batch, n_tokens = [], 0
    for segments in turns:
        batch.append(segments)
        n_tokens += sum(len(ids) for ids, _ in segments)
        if n_tokens >= target_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _concat_segments(segments: list[tuple[list[int], bool]]) -> dict[str, np.ndarray]:
    """Concatenate segments. The loss mask is a prefix sum of +1 at each trained segment's start and -1 at its end."""
    id_lists, is_trained = zip(*segments, strict=True)
    offsets = counts_to_offsets(np.array(list(map(len, id_lists))))
    is_trained = np.array(is_trained)
    n = offsets[-1]
    deltas = np.bincount(offsets[:-1][is_trained], minlength=n) - np.bincount(
        offsets[1:][is_trained], minlength=n
    )
    return {
        "input_ids": np.fromiter(chain.from_iterable(id_lists), np.int32, n),
        "loss_mask": deltas.cumsum() > 0,
    }


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition, passing rows as dicts and lists as NumPy arrays. ``id`` keeps its type."""
    schema = extend_schema(df, ["id"], output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def convert_column(column: pa.Array) -> Iterable:
        if pa.types.is_list(column.type):
            return (cell.values.to_numpy(zero_copy_only=False) for cell in column)
        return column.to_pylist()

    def iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
        names = batch.column_names
        return (
            dict(zip(names, row, strict=True))
            for row in zip(*map(convert_column, batch.columns), strict=True)
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            func(chain.from_iterable(map(iter_records, batches))), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)
