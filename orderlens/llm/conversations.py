"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is nothing, or an optional system turn and then pairs of user and
assistant turns.  The repair is the cheapest list of edits that gives one, found by weighted
interval parsing.  The grammar is in Chomsky normal form: its symbols name the turn expected
before and after a span, an edit of one turn makes a span of length one, and two neighbouring
spans make a longer one.  A cell keeps the least (cost, edits) of each symbol and is closed
under inserting turns.  As a symbol fixes what happens at both of its ends, every way to halve
a span gives the same cell, and one is enough; cells are combined bottom-up by span length.

Long conversations are parsed in blocks that different tasks hold; only one letter per turn
and the edits of whole blocks come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, HashedWords, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
"""Added for each truncated turn that stays."""

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
"""Role initials that may follow the last one; nothing and an assistant turn may end a conversation."""
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
"""Roles that a turn can be given or inserted with."""

BLOCK_BITS = 10
"""Blocks hold up to 2 ** BLOCK_BITS neighbouring turns."""
SHORT = 64
"""Spans of up to half as many turns are looked up if they were parsed before."""
MUST_GO, CUT_OFF, WHOLE = "b", "t", "w"
"""Letters for a turn that has to be deleted, a truncated one and one without fault."""

Cell = dict[tuple[str, str], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans."""
    cell: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, later) in right.items():
            if other == middle:
                found = cost + more, edits + later
                cell[start, end] = min(cell.get((start, end), found), found)
    return cell


def _with_insertions() -> Cell:
    """Cell of a span without turns: nothing, or as many insertions as there are symbols."""
    nothing = {(r, r): (0, "") for r in NEXT}
    one = nothing | {(before, role): (COSTS[INSERT], INSERT) for before, then in NEXT.items() for role in then if role in ROLES}
    return _join(_join(one, one), _join(one, one))


NO_TURN = _with_insertions()


def _one_turn(role: str, fault: str) -> Cell:
    """Cell of one turn with insertions before it."""
    cell: Cell = {(r, r): (COSTS[DELETE], DELETE) for r in NEXT}
    extra = TRUNCATED_COST if fault == CUT_OFF else 0
    for before, then in NEXT.items():
        for after in then if fault != MUST_GO else ():
            if after == role:
                cell[before, after] = COSTS[KEEP] + extra, KEEP
            elif after in ROLES:
                cell[before, after] = COSTS[REROLE] + extra, REROLE
    return _join(NO_TURN, cell)


ONE_TURN = {role + fault: _one_turn(role, fault) for role in "sua?" for fault in (MUST_GO, CUT_OFF, WHOLE)}


def parse(turns: str) -> Cell:
    """Cell of a span of turns, two letters each: role initial and fault."""
    cells = [ONE_TURN[turns[i:i + 2]] for i in range(0, len(turns), 2)]
    while len(cells) > 1:
        odd = cells[len(cells) & ~1:]
        cells = [_join(a, b) for a, b in zip(cells[::2], cells[1::2])] + odd
    return cells[0]


def cheapest(blocks: list[Cell]) -> tuple[int, str]:
    """Least cost and edits of a conversation; of equally cheap edits the first in ASCII order."""
    while len(blocks) > 1:
        odd = blocks[len(blocks) & ~1:]
        blocks = [_join(a, b) for a, b in zip(blocks[::2], blocks[1::2])] + odd
    whole = _join(blocks[0], NO_TURN)
    return min(whole["", end] for end in ENDS)


def outcome(turns: str, edits: str) -> list[str]:
    """What each turn becomes: initials of the turns that stand in its place, a capital for the turn itself.

    Turns inserted at the very end stand behind the last one.
    """
    found, own, last, at = [], "", "", 0
    for edit in edits:
        if edit == DELETE:
            found.append(own)
            own, at = "", at + 2
            continue
        last = turns[at] if edit == KEEP else next(r for r in NEXT[last] if r in ROLES)
        own += last if edit == INSERT else last.upper()
        if edit != INSERT:
            found.append(own)
            own, at = "", at + 2
    found[-1] += own
    return found


def _parse_blocks():
    known = HashedWords(parse, 100_000)

    def run(codes: pa.Array) -> pa.Array:
        cells = (known[c] if len(c) <= SHORT else parse(c) for c in codes.to_pylist())
        return pa.array([[{"start": start, "end": end, "cost": cost, "edits": edits} for (start, end), (cost, edits) in c.items()]
                         for c in cells], pa.list_(pa.struct(
                             [("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))

    return run


def _repair_blocks(conversations: pa.Array) -> pa.Array:
    """Cost and edits of conversations, and for each block what its turns become."""
    out = []
    for blocks in conversations.to_pylist():
        blocks.sort(key=lambda b: b["at"])
        cost, edits = cheapest([{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in b["cells"]} for b in blocks])
        becomes, done, placed = outcome("".join(b["codes"] for b in blocks), edits), 0, []
        for b in blocks:
            n = len(b["codes"]) // 2
            placed.append({"at": b["at"], "becomes": becomes[done:done + n]})
            done += n
        out.append({"cost": cost, "audit": edits, "blocks": placed})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("blocks", pa.list_(
        pa.struct([("at", pa.int64()), ("becomes", pa.list_(pa.string()))])))]))


def _in_order(items: str, value: str) -> Column:
    """Strings of a group's (place, string) structs, joined by place."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda t: t[value]), "")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of conversations (conv_id, turn, role, text).

    The report has one row per conversation: ``gaps`` in the turn numbers, turns by their first
    fault (``blank``, ``duplicate`` of an earlier one, ``truncated``: not ended by one of .!?),
    ``illegal`` neighbours, and the ``cost`` and ``audit`` (initials of the edits) of the repair.
    The repaired turns are (conv_id, place, part, role, text), in the order of place and part.

    Turns are taken by number, null first, and those of one number by role and text.  Null
    roles and texts count as one space.  A null conv_id is a conversation of its own.  Other
    columns are not read; an empty table gives two empty ones.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Ranges of whole rows: a long conversation lies in many partitions, equal turns side by side.
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "turns")
    block = F.shiftright("place", BLOCK_BITS)
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    last = F.regexp_extract("text", r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    faults = rows.join(first, "place", "left").select(
        "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(~F.col("text").rlike(WORD), "blank").when(F.col("first").isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", CUT_OFF).otherwise(WHOLE)
    kinds = ["blank", "duplicate", "truncated"]
    blocks = (faults.withColumn("turn", F.struct("place", F.concat("initial", letter).alias("codes")))
              .groupBy("conv_id", block.alias("block"))
              .agg(F.min("place").alias("at"), _in_order("turn", "codes").alias("codes"),
                   *[F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds]))

    cells = F.arrow_udf(_parse_blocks(), "array<struct<start string, end string, cost long, edits string>>")
    repair = F.arrow_udf(_repair_blocks, "cost long, audit string, blocks array<struct<at long, becomes array<string>>>")
    parsed = blocks.withColumn("block", F.struct("at", "codes", cells("codes").alias("cells")))
    repaired = stored(
        parsed.groupBy("conv_id").agg(F.collect_list("block").alias("parts"), *[F.sum(kind).alias(kind) for kind in kinds],
                                      F.regexp_replace(_in_order("block", "codes"), "(.).", "$1").alias("initials"))
        .withColumn("repair", repair("parts")).drop("parts"), "repairs")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = rows.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    report = (repaired.join(numbers, F.expr("conv_id <=> of"))
              .select("conv_id", "gaps", *kinds, (F.length("initials") - 1 - legal).cast("long").alias("illegal"),
                      "repair.cost", "repair.audit"))

    edited = (repaired.select(F.col("conv_id").alias("of"), F.inline("repair.blocks"))
              .withColumn("block", F.shiftright("at", BLOCK_BITS)))
    becomes = F.split(F.get("becomes", F.col("place") - F.col("at")), "")
    new = F.lower("became")
    role = F.when((new != F.col("became")) & (new == initial), F.col("role")).when(new == "u", ROLES["u"]).otherwise(ROLES["a"])
    turns = (rows.withColumn("own_block", block).join(edited, F.expr("conv_id <=> of and own_block = block"))
             .select("conv_id", "place", "role", "text", F.posexplode(becomes).alias("part", "became")).where("became <> ''")
             .select("conv_id", "place", "part", role.alias("role"),
                     F.when(new != F.col("became"), F.col("text")).otherwise("").alias("text")))
    return report, turns


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, ordered by place and part.

    A digest reads its conversation from start to end, so one task streams through it and
    holds a batch of turns at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _digest_rows(done, batch.schema.field(0).type)
        if digest is not None:
            yield _digest_rows([(open_id, digest.hexdigest())], batch.schema.field(0).type)

    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return lines.mapInArrow(run, lines.select("conv_id").schema.add("sha256", "string"))


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
