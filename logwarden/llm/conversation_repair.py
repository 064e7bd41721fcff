"""Repair conversations whose turns are missing, blank, repeated, cut short or out of turn.

Two passes over the turns, in order: the first reads one letter a turn and finds the cheapest edits, the
second applies them. Texts stream through the tasks; of a conversation that holds very many turns, a task
keeps a letter for each and nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.turn_edits import DUE, NEXT, cheapest

ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with a digest of their text, and a single space for a null role or text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.md5(text).alias("same"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """(whether a conversation begins, row) for rows that are sorted by it."""
    before: object = batches  # equals no id
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            yield row[0] != before, row
            before = row[0]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    kept, held = [], 0
    for row in rows:
        kept.append(row)
        held += len(row[-1] or "")
        if len(kept) >= size or held >= chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in kept], schema)
            kept, held = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in kept], schema)


def _schema(turns: DataFrame, *fields: tuple[str, pa.DataType]) -> pa.Schema:
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[turns.schema["conv_id"].dataType.simpleString()]
    return pa.schema([("conv_id", kind), *fields])


def report(turns: DataFrame) -> DataFrame:
    """For each conv_id the gaps in its turn numbers, its blank, duplicate and truncated turns (the first that
    applies), neighbouring roles that are illegal, and the cost and initials of the cheapest edits.

    ``turns`` has conv_id (an integer or text), turn, role and text. Turns are in the order of turn, nulls
    first, then of role and text. A null conv_id is a conversation of its own; turns without a number leave
    no gap.
    """
    shape = _schema(turns, *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            open_ = None
            for begins, (conversation, turn, initial, fault) in _by_conversation(batches):
                if begins:
                    if open_:
                        yield summary(*open_)
                    open_ = (conversation, numbers := [None, None, 0], counts := {"b": 0, "d": 0, "t": 0, "illegal": 0},
                             letters := bytearray())
                    before = None
                if turn is not None and turn != numbers[1]:
                    numbers[:] = turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1
                if fault:
                    counts[fault] += 1
                counts["illegal"] += before is not None and before + initial not in LEGAL_PAIRS
                before = initial
                letter = initial if initial in ("s", "u", "a") else "o"
                letters += {"b": "x", "d": "x", "t": letter.upper()}.get(fault, letter).encode()
            if open_:
                yield summary(*open_)

        return _batches(rows(), shape)

    def summary(conversation, numbers, counts, letters) -> tuple:
        first, last, distinct = numbers
        gaps = 0 if first is None else last - first + 1 - distinct
        return conversation, gaps, counts["b"], counts["d"], counts["t"], counts["illegal"], *cheapest(letters.decode())

    again = F.row_number().over(Window.partitionBy("conv_id", "role", "same").orderBy("turn")) > 1
    # Only small columns are shuffled: whether a text is blank or cut short is known before.
    marked = _turns(turns).withColumn("alone", F.when(~F.col("text").rlike(r"[^ \x09-\x0D]"), "b")
                                      .when(~F.col("text").rlike(r"[.!?][ \x09-\x0D]*\z"), "t")).drop("text")
    fault = F.when(F.col("alone") == "b", "b").when(again, "d").otherwise(F.col("alone"))
    return (marked.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "same")
            .select("conv_id", "turn", F.substring("role", 1, 1), "fault")
            .mapInArrow(reported, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_REPORT}"))


def repaired(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of the turns that the edits of ``reports`` leave and add."""
    shape = _schema(turns, ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conversation, edits, at, place, state = None, "", 0, 0, 0

            def inserted() -> Iterator[tuple]:
                nonlocal at, place, state
                while edits[at : at + 1] == "I":
                    yield conversation, place, ROLES[DUE[state]], ""
                    state, at, place = NEXT[state][DUE[state]], at + 1, place + 1

            for begins, (new, audit, role, text) in _by_conversation(batches):
                if begins:  # its edits come before its turns
                    yield from inserted()
                    conversation, edits, at, place, state = new, audit, 0, 0, 0
                    continue
                yield from inserted()
                edit, at = edits[at], at + 1
                if edit != "D":
                    initial = DUE[state] if edit == "R" else role[0]
                    yield conversation, place, ROLES[initial] if edit == "R" else role, text
                    state, place = NEXT[state][initial], place + 1
            yield from inserted()

        return _batches(rows(), shape)

    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = reports.select("conv_id", "audit")
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "same")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(edited, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string"))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of its ``role:text`` lines, for turns with a place."""
    shape = _schema(turns, ("sha256", pa.string()))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conversation, digest = None, None
            for begins, (new, line) in _by_conversation(batches):
                if begins:
                    if digest:
                        yield conversation, digest.hexdigest()
                    conversation, digest = new, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if digest:
                yield conversation, digest.hexdigest()

        return _batches(rows(), shape)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", F.concat("role", F.lit(":"), "text"))
            .mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))
