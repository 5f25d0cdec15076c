"""Render conversations as training text with loss masks, validated by round-trip parsing."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from wreckon.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from wreckon.llm.columns import named, sanitize_text
from wreckon.operators.joins import skew_join
from wreckon.workspace import materialize

BATCH_ROWS = 512
BATCH_CHARS = 4 << 20

_PART_FIELDS = {
    "block": pa.int64(),
    "part": pa.int32(),
    "text": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "escaped_turns": pa.int32(),
}
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_MIN_BLOCK_SENTINEL = -(1 << 63)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_role: str = "assistant",
    block_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` into ``text`` and ``loss_spans``.

    Spans are the code point offsets of the `trained_role` message contents. Most conversations
    produce one row. Longer ones are split at turn boundaries: one ``block`` per `block_turns` turn
    numbers, so tasks can render them in parallel, and a new ``part`` after `part_chars` characters.
    Concatenating the rows in ``block, part`` order gives the full text.

    Input is sorted by turn (nulls first), then role and text. A null role or text is treated as
    empty, duplicate rows become duplicate turns, and rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    block = F.call_function("div", named("turn").cast("long"), F.lit(block_turns))
    blocked_turns = turns.select(
        "conv_id",
        F.coalesce(block, F.lit(_MIN_BLOCK_SENTINEL)).alias("block"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    schema = _schema_with_conv_id(turns, _PART_FIELDS)
    render_partition = partial(
        _render_blocks, template, trained_role, part_chars, schema
    )
    return (
        _flag_first_block(blocked_turns)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .select("conv_id", "block", "opens", "role", "text")
        .mapInArrow(render_partition, from_arrow_schema(schema))
    )


def compute_audit_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute audit digests for each conversation using only its rendered rows.

    ``turns_sha256`` hashes the newline-terminated role and text of the ``n_turns`` parsed turns.
    ``loss_sha256`` hashes the unescaped text in the loss spans, whose length is ``loss_chars``.
    SHA-256 is sequential, so a single task streams each conversation, a few rows at a time.
    """
    schema = _schema_with_conv_id(formatted, _DIGEST_FIELDS)
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .select("conv_id", "text", "loss_spans")
        .mapInArrow(
            partial(_digest_conversations, template, schema), from_arrow_schema(schema)
        )
    )


def _flag_first_block(turns: DataFrame) -> DataFrame:
    """Flag the rows in each conversation's first block.

    The joined lookup table only contains conversations whose first block is not 0.
    """
    keyed = turns.withColumn("key", F.struct("conv_id"))
    first_blocks = (
        keyed.groupBy("key")
        .agg(F.min("block").alias("first_block"))
        .where("first_block != 0")
    )
    joined = skew_join(keyed, materialize(first_blocks), ["key"], "left")
    return joined.withColumn("opens", F.expr("block = coalesce(first_block, 0)"))


def _schema_with_conv_id(df: DataFrame, fields: dict[str, pa.DataType]) -> pa.Schema:
    return pa.schema(
        {"conv_id": to_arrow_type(df.schema["conv_id"].dataType), **fields}
    )


def _render_blocks(
    template: ChatTemplate,
    trained_role: str,
    part_chars: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def render_parts() -> Iterator[tuple]:
        for (conv_id, block, is_first_block), rows in groupby(
            _rows(batches), itemgetter(0, 1, 2)
        ):
            turns = (Turn(role, text) for *_, role, text in rows)
            for part, chunk in enumerate(_chunk_by_chars(part_chars, turns)):
                text, parsed, n_escaped = template.render(
                    chunk, is_first_block and part == 0
                )
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role == trained_role
                ]
                yield conv_id, block, part, text, spans, n_escaped

    return _to_record_batches(render_parts(), schema)


def _digest_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_digests() -> Iterator[tuple]:
        for conv_id, parts in groupby(_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, spans in parts:
                n_chars += len(text)
                for turn, _, _ in template.parse(text):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    return _to_record_batches(compute_digests(), schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), BATCH_ROWS):
            columns = batch.slice(offset, BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_chars(BATCH_CHARS, rows):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _chunk_by_chars(target_chars: int, rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into chunks, flushing each once it reaches `target_chars` characters.

    Each field counts as one extra character, so empty fields still contribute to the size.
    """
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row) + sum(len(value) for value in row if isinstance(value, str))
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
