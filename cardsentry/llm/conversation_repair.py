"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Damaged ones have blank, repeated or truncated
turns and roles out of order.  Every repair is a path through a lattice of
(turns read, role last written); its edits are

* ``K`` keep a turn: 0,
* ``R`` give it the role user or assistant: 1,
* ``D`` delete it: 2 (the only choice for blank and repeated turns),
* ``I`` insert an empty turn: 5,

and a truncated turn that stays costs 5 more.  The cheapest path is found by a
Dijkstra search from both ends.  Of equally cheap repairs the one whose edits
read least in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (NOTHING, ASSISTANT)
# Role that may follow each state, apart from a first system turn.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_BEFORE = {state: [s for s, n in _NEXT.items() if n == state] for state in (USER, ASSISTANT)}
_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")
# Amid so many sound turns in perfect order, half before and half after, every
# cheapest repair keeps the order: leaving it would cost 1 for each turn, and
# returning to it early costs 8 at most.  Long conversations are cut there.
SOUND_RUN = 24
_CUT_AFTER = 64


def _written(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to take the next turn."""
    yield "D", DELETE_COST, state
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        follows = _NEXT[state]
        if _INITIAL.get(role) == follows or (role == "s" and state == NOTHING):
            yield "K", extra, _INITIAL[role]
        yield "R", RETYPE_COST + extra, follows


@lru_cache(1 << 16)
def cheapest_edits(turns: str, start: int = NOTHING, ends: tuple[int, ...] = FINAL) -> tuple[int, str]:
    """Cost and edits of the cheapest way from state ``start`` to one of ``ends``.

    ``turns`` holds two characters for each turn: the initial of its role and
    its fault.  Edits of one cost that lead to one node never begin with each
    other, since the longer ones would hold more insertions, so the least
    beginning and the least remainder together make the least whole.
    """
    n = len(turns) // 2
    if not n and start in ends:
        return 0, ""
    onward = [{s: list(_written(turns[2 * i], turns[2 * i + 1], s)) for s in range(4)} for i in range(n)]

    def after(i: int, state: int):
        if i < n:
            yield from ((edit, cost, i + 1, to) for edit, cost, to in onward[i][state])
        yield "I", INSERT_COST, i, _NEXT[state]

    def before(i: int, state: int):
        if i:
            yield from ((edit, cost, i - 1, s) for s in range(4) for edit, cost, to in onward[i - 1][s] if to == state)
        yield from (("I", INSERT_COST, i, s) for s in _BEFORE.get(state, ()))

    # Free edits always take a turn, so among equal costs the nodes that have
    # taken fewer (from behind: more) are settled first.
    ahead, behind = {}, {}
    first, last = [(0, 0, "", start)], [(0, 0, "", s) for s in ends]
    best = None
    while first and last and (best is None or first[0][0] + last[0][0] <= best[0]):
        forward = first[0][0] <= last[0][0]
        cost, taken, edits, state = heappop(first if forward else last)
        i = taken if forward else n - taken
        settled, other = (ahead, behind) if forward else (behind, ahead)
        if (i, state) in settled:
            continue
        settled[i, state] = cost, edits
        for edit, price, j, to in (after if forward else before)(i, state):
            if (j, to) in other:
                rest_cost, rest = other[j, to]
                whole = cost + price + rest_cost, edits + edit + rest if forward else rest + edit + edits
                best = min(best or whole, whole)
            if (j, to) not in settled:
                heappush(first if forward else last,
                         (cost + price, j if forward else n - j, edits + edit if forward else edit + edits, to))
    return best


def edited(turns: list[tuple[str, str]], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    left = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = _INITIAL[role[0]] if edit == "K" else _NEXT[state]
        yield (role if edit == "K" else _ROLES[state]), text


class _Repair:
    """One conversation, read turn by turn and repaired stretch by stretch."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.seen, self.turns, self.codes, self.role, self.turn = set(), [], [], None, None
        self.state, self.cost, self.in_order, self.stretch = NOTHING, 0, 0, 0

    def add(self, turn: int | None, role: str, text: str, digest: bytes, fault: str) -> tuple | None:
        """Take the next turn; returns a finished stretch if the conversation can be cut."""
        if fault != BLANK and digest in self.seen:
            fault = DUPLICATE
        self.seen.add(digest)
        initial = role[:1]
        follows = self.role is not None and self.role + initial in ("su", "ua", "au")
        if fault != SOUND:
            self.counts[fault] += 1
        if self.role is not None and not follows:
            self.counts["illegal"] += 1
        if self.turn is not None and turn > self.turn:
            self.counts["gaps"] += turn - self.turn - 1
        self.turn = turn
        self.in_order = (self.in_order + 1 if follows else 1) if fault == SOUND and initial in ("u", "a") else 0
        self.role = initial
        self.turns.append((role, text))
        self.codes.append((initial or "-") + fault)
        if self.in_order >= SOUND_RUN and len(self.turns) >= _CUT_AFTER:
            cut = len(self.turns) - SOUND_RUN // 2
            return self._finish(cut, (_INITIAL[self.turns[cut - 1][0][0]],))
        return None

    def end(self) -> tuple:
        return self._finish(len(self.turns), FINAL)

    def _finish(self, cut: int, ends: tuple[int, ...]) -> tuple:
        cost, edits = cheapest_edits("".join(self.codes[:cut]), self.state, ends)
        repaired = [{"role": role, "text": text} for role, text in edited(self.turns[:cut], edits, self.state)]
        row = (self.conversation, self.stretch, *self.counts.values(), cost, edits, repaired)
        self.counts = dict.fromkeys(self.counts, 0)
        self.turns, self.codes, self.state, self.stretch = self.turns[cut:], self.codes[cut:], ends[0], self.stretch + 1
        return row


_STRETCHES = pa.schema([
    ("conversation", pa.int64()), ("stretch", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_ROWS_OUT = 512


def _fault(text: Column) -> Column:
    """What is wrong with a text by itself: blank, truncated (no end mark) or nothing."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Faults, edits and repaired turns of every conversation.

    Turns are taken in order of ``turn`` (null first), then role and text.  A
    null role or text is a single space.  A turn's first fault counts: blank
    (nothing but white space), duplicate (role and text came before in the
    conversation) or truncated (its last visible character is none of
    ``.!?``).  A role counts by its first letter, so an empty one never fits.

    Returns ``conversation``, ``stretch``, the numbers of ``gaps`` (whole
    numbers missing between its turns), of ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` role changes, the
    ``cost``, the edits as ``audit``, and the turns left as ``repaired`` (an
    array of role and text).  A conversation is one row; a long one comes in
    stretches, numbered from 0, whose sums and sequences are the whole's.  So
    a task holds one stretch and a 16-byte digest of each turn so far.  Turns
    without a conversation id form a conversation; other columns are ignored;
    an empty table gives an empty one.
    """
    space = F.lit(" ")
    plain = turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    ordered = (plain.withColumn("fault", _fault(F.col("text")))
               .withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))
               .repartition("conversation").sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "digest", "fault"))
            for conversation_id, *rest in zip(*columns, strict=True):
                if now is None or now.conversation != conversation_id:
                    if now is not None:
                        out.append(now.end())
                    now = _Repair(conversation_id)
                done = now.add(*rest)
                if done:
                    out.append(done)
                if len(out) >= _ROWS_OUT:
                    yield _batch(out)
                    out = []
        if now is not None:
            yield _batch([*out, now.end()])

    return ordered.select("conversation", "turn", "role", "text", "digest", "fault").mapInArrow(
        repair, "conversation long, stretch long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired array<struct<role: string, text: string>>").withColumnRenamed("conversation", conversation)


def repair_summary(turns: DataFrame, ids: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``ids``: counts, cost, audit and a digest of the repaired turns.

    ``repaired_sha256`` is taken over the turns left, as lines ``role:text``.
    Conversations without turns have zeros, no edits and the digest of an
    empty text.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = repair_conversations(turns, conversation)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = found.select(conversation, *counts, F.struct("stretch", "audit", lines.alias("lines")).alias("part"))
    none = ids.select(F.col(conversation).cast("long").alias(conversation)).distinct()
    together = parts.unionByName(none, allowMissingColumns=True).groupBy(conversation).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.array_sort(F.collect_list("part")).alias("parts"))
    repaired = F.array_join(F.flatten("parts.lines"), "\n")
    return together.select(conversation, *counts, F.array_join("parts.audit", "").alias("audit"),
                           F.sha2(repaired, 256).alias("repaired_sha256"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), _STRETCHES, strict=True)], schema=_STRETCHES)
