"""Formatting conversations with typed content parts for training.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor turns each part into text in order; attachments become placeholders,
and their references and the tokens that they will expand to are recorded
beside the text.  Control strings inside texts are escaped reversibly, also
where neighbouring parts form one together, so no text can end its turn or
open another.

Turns are formatted independently of each other, one row each, so a very long
conversation is never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<kind: string, text: string, ref: string, units: double>>"


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


class PartVisitor:
    """Says for each kind of part what stands in the text and how many tokens it expands to."""

    def __init__(self, tokens_per_unit: Mapping[str, float] | None = None):
        # Units are image tiles, seconds of audio and pages of a document.
        self.tokens_per_unit = tokens_per_unit or {"image": 256, "audio": 25, "document": 512}

    def text(self, part: Column) -> Column:
        """The text of a text part, before escaping."""
        return F.coalesce(part["text"], F.lit(""))

    def attachment(self, part: Column) -> Column:
        return F.concat(F.lit("<|"), escape(F.coalesce(part["kind"], F.lit("unknown"))), F.lit("|>"))

    def tokens(self, part: Column) -> Column:
        """Tokens of an attachment; at least one."""
        rate = F.lit(1.0)
        for kind, per_unit in self.tokens_per_unit.items():
            rate = F.when(part["kind"] == kind, float(per_unit)).otherwise(rate)
        return F.greatest(F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate), F.lit(1)).cast("bigint")


def _body(parts: Column, attachments: Column, visitor: PartVisitor) -> Column:
    """All parts as one text; the text parts between two attachments are joined before they are escaped."""
    places = F.transform(attachments, lambda a: a["part"])
    begins = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
    ends = F.concat(places, F.array(F.size(parts)))

    def piece(begin: Column, end: Column) -> Column:
        said = F.array_join(F.transform(F.slice(parts, begin + 1, end - begin), visitor.text), "")
        return F.concat(escape(said), F.when(end < F.size(parts), visitor.attachment(F.get(parts, end))).otherwise(""))

    return F.array_join(F.zip_with(begins, ends, piece), "")


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format each turn and mark the text that an assistant says.

    ``turns`` has conv_id, turn, role and parts (``PARTS``).  The result has
    conv_id, turn, formatted, loss_start and loss_length (code points of
    ``formatted`` under the loss mask; length 0 for other roles), attachments
    (place among the turn's parts, kind, ref, tokens) and expanded_tokens.

    Null roles and texts count as empty, null or empty parts as no content.
    Repeated turns are formatted each; no rows give no rows.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    placed = F.transform(parts, lambda part, i: F.struct(i.alias("part"), part["kind"].alias("kind"), part["ref"].alias("ref"), visitor.tokens(part).alias("tokens")))
    attachments = F.filter(placed, lambda a: ~a["kind"].eqNullSafe(F.lit("text")))
    body = _body(parts, attachments, visitor)
    return turns.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(f"{END}\n")).alias("formatted"),
        F.length(head).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_length"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and text under the loss mask, read back from formatted turns."""
    text = F.col("formatted")
    line = F.instr(text, F.lit("\n"))
    role = F.substring(text, len(START) + 1, line - len(START) - 1)
    # A doubled backslash stands for itself; only a single one before n is a line end.
    role = F.replace(unescape(role), F.lit("\\\\"), F.lit("\0"))
    role = F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
    body = F.substring(text, line + 1, F.length(text) - line - len(END) - 1)
    masked = F.substring(text, F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select(
        "conv_id", "turn", role.alias("role"), unescape(body).alias("text"), unescape(masked).alias("masked"), F.length(text).alias("chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of whole conversations from ``read_turns``: all turns, and the text under the loss mask.

    The turns of a conversation pass its task in order, one at a time; turns
    with equal numbers are ordered by role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, role, text, masked, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now[0]:
                    if now:
                        done.append(now)
                    if len(done) >= 10_000:
                        yield _digests(done)
                        done = []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(masked)
                now[4].update(masked.encode())
                now[5] += chars
        if now:
            yield _digests([*done, now])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "masked", "chars").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def _digests(done: list[list]) -> pa.RecordBatch:
    ids, turns, said, loss_chars, loss, chars = zip(*done)
    return pa.record_batch(
        {
            "conv_id": pa.array(ids, pa.int64()),
            "n_turns": pa.array(turns, pa.int64()),
            "turns_sha256": [d.hexdigest() for d in said],
            "loss_chars": pa.array(loss_chars, pa.int64()),
            "loss_sha256": [d.hexdigest() for d in loss],
            "formatted_chars": pa.array(chars, pa.int64()),
        }
    )


def plain_parts(text: Column) -> Column:
    """A content list with one text part."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))
    return F.array(part)
