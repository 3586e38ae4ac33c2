"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. Turns can be kept, given another role, deleted or inserted;
dynamic programming finds what each state of a conversation costs to finish.
The cheapest repairs form a graph of optimal edits, and the one whose edit
letters come first in the alphabet is the audit. It is found by prefix
doubling: edits are ranked by the one letter that begins with them, then by
2, 4, 8 letters, each rank made of two of the round before, while pointers to
the edit that follows double their reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# What a repaired conversation ends with so far: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant turn, whichever can follow, leads to.
AFTER = np.array([USER, USER, ASSISTANT, USER])
# A turn's code is its role (0 system, 1 user, 2 assistant, 3 other) plus 4 for a cut-off one; BROKEN must be deleted.
BROKEN = 8
NEVER = 1 << 40
# Conversations are solved together up to so many turns, and longer ones in blocks.
TURNS_AT_ONCE = 1 << 14
LETTERS = np.frombuffer(b"DIKR", np.uint8)


def _turn_costs() -> tuple[np.ndarray, np.ndarray]:
    """State after keeping a turn of each code in each state, and what that costs (NEVER if it can't follow)."""
    state, cost = np.zeros((9, 4), np.int64), np.full((9, 4), NEVER)
    for code in range(8):
        role, extra = code % 4, CUT_OFF * (code >= 4)
        for before in range(4):
            after = {0: SYSTEM if before == NOTHING else None, 1: USER if before != USER else None,
                     2: ASSISTANT if before == USER else None}.get(role)
            if after is not None:
                state[code, before], cost[code, before] = after, extra
    return state, cost


KEPT_STATE, KEPT_COST = _turn_costs()
RELABEL_COST = np.array([RELABEL] * 4 + [RELABEL + CUT_OFF] * 4 + [NEVER])


def _finished(costs: list[int]) -> list[int]:
    """Costs per state with insertions allowed first."""
    nothing, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return [min(nothing, INSERT + user), min(system, INSERT + user), user, assistant]


END = _finished([0, NEVER, NEVER, 0])


def costs_to_go(codes: bytes, end: list[int]) -> list[list[int]]:
    """Least cost to finish from every place and state, given the costs `end` behind the last turn."""
    costs = [end]
    kept_state, kept_cost, relabel = KEPT_STATE.tolist(), KEPT_COST.tolist(), RELABEL_COST.tolist()
    for code in reversed(codes):
        later, to, keep, role = costs[-1], kept_state[code], kept_cost[code], relabel[code]
        costs.append(_finished([min(later[s] + DELETE, later[to[s]] + keep[s], later[(2, 2, 3, 2)[s]] + role) for s in range(4)]))
    return costs[::-1]


def least_paths(blocks: list[tuple[bytes, int, list[int], bool]]) -> list[tuple[bytes, int]]:
    """Per block the least audit among the cheapest ones, and the state it ends in.

    A block is a conversation or a stretch of one: its codes, the state before
    it, the costs to finish behind it, and whether it is the last.
    """
    codes = np.frombuffer(b"".join(c + b"\x08" for c, _, _, _ in blocks), np.uint8).astype(np.int64)
    costs = np.array([row for c, _, end, _ in blocks for row in costs_to_go(c, end)])
    ends = np.cumsum([len(c) + 1 for c, _, _, _ in blocks]) - 1
    behind, open_end = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    behind[ends], open_end[ends] = True, [not last for _, _, _, last in blocks]

    # Nodes are places by states; edges are edits in the order of their letters.
    place, state = np.divmod(np.arange(len(codes) * 4), 4)
    code = codes[place]
    onward = np.minimum(place + 1, len(codes) - 1) * 4
    heads = np.stack([onward + state, place * 4 + AFTER[state], onward + KEPT_STATE[code, state], onward + AFTER[state]], axis=1)
    prices = np.stack([np.full(len(place), DELETE), np.full(len(place), INSERT), KEPT_COST[code, state], RELABEL_COST[code]], axis=1)
    flat = costs.ravel()
    optimal = (prices + flat[heads] == flat[:, None]) & (flat < NEVER)[:, None]
    optimal[:, [0, 2, 3]] &= ~behind[place][:, None]
    optimal[:, 1] &= ~open_end[place]

    # Number the optimal edits from 1; 0 stands for the end of an audit.
    tail, letter = np.nonzero(optimal)
    head = heads[tail, letter]
    rank = np.concatenate([[0], letter + 1])
    first = np.zeros(len(place) + 1, np.int64)
    first[1:] = np.cumsum(np.bincount(tail, minlength=len(place)))
    leaving = lambda node: np.where(first[node] < first[node + 1], first[node] + 1, 0)
    # Edits of a node are in the order of their letters and lead to different states, so its first one begins its least path.
    follows = np.concatenate([[0], leaving(head)])
    steps, jumps = (rank > 0).astype(np.int64), [follows]
    while jumps[-1].any():
        jump = jumps[-1]
        _, rank = np.unique(rank * (len(rank) + 5) + rank[jump], return_inverse=True)
        steps, follows = steps + steps[jump], jump[jump]
        jumps.append(follows)

    starts = (np.concatenate([[0], ends[:-1] + 1])) * 4 + np.array([s for _, s, _, _ in blocks])
    n_edits = first[starts + 1] - first[starts]
    choices = np.repeat(first[starts] + 1, n_edits) + np.arange(n_edits.sum()) - np.repeat(np.cumsum(n_edits) - n_edits, n_edits)
    owner = np.repeat(np.arange(len(blocks)), n_edits)
    best = np.lexsort((rank[choices], owner))
    begin = np.zeros(len(blocks), np.int64)
    begin[owner[best][::-1]] = choices[best][::-1]

    # Every place of every audit follows the doubled pointers by the bits of its distance.
    lengths = steps[begin]
    distance = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    edit = np.repeat(begin, lengths)
    for k, jump in enumerate(jumps):
        edit = np.where(distance >> k & 1, jump[edit], edit)
    audit = LETTERS[letter[edit - 1]].tobytes()
    borders = np.concatenate([[0], np.cumsum(lengths)])
    found = []
    for i in range(len(blocks)):
        a, b = int(borders[i]), int(borders[i + 1])
        found.append((audit[a:b], int(head[edit[b - 1] - 1] % 4) if b > a else blocks[i][1]))
    return found


def repairs(conversations: list[bytes]) -> list[tuple[int, bytes]]:
    """Cost and audit of each conversation, given as the codes of its turns."""
    answers: list[tuple[int, bytes]] = []
    short: list[bytes] = []

    def solve() -> None:
        paths = least_paths([(c, NOTHING, END, True) for c in short]) if short else []
        answers.extend((costs_to_go_first(c), audit) for c, (audit, _) in zip(short, paths, strict=True))
        short.clear()

    for codes in conversations:
        if len(codes) <= TURNS_AT_ONCE:
            if sum(map(len, short)) + len(codes) > TURNS_AT_ONCE:
                solve()
            short.append(codes)
            continue
        solve()
        parts = [codes[i:i + TURNS_AT_ONCE] for i in range(0, len(codes), TURNS_AT_ONCE)]
        ends = [END]
        for part in reversed(parts):
            ends.append(costs_to_go(part, ends[-1])[0])
        state, audits = NOTHING, []
        for i, part in enumerate(parts):
            [(audit, state)] = least_paths([(part, state, ends[len(parts) - 1 - i], i + 1 == len(parts))])
            audits.append(audit)
        answers.append((ends[-1][NOTHING], b"".join(audits)))
    solve()
    return answers


def costs_to_go_first(codes: bytes) -> int:
    """Cost of the cheapest repair of a whole conversation."""
    return costs_to_go(codes, END)[0][NOTHING]


SPACES = " \t\n\x0b\x0c\r"
FAULTS = ["blank", "duplicate", "truncated"]
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _faults(turns: DataFrame) -> DataFrame:
    """The turns with `fault`, the number in FAULTS of their first fault, or none."""
    content = F.rtrim("text", F.lit(SPACES))
    copies = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")).orderBy(F.asc_nulls_first("turn"))
    return turns.withColumn("nth", F.row_number().over(copies)).withColumn("fault", F.when(
        content == "", 0).when(F.col("nth") > 1, 1).when(~F.substring(content, -1, 1).isin(".", "!", "?"), 2))


class _Turns:
    """What is known of one conversation after some of its turns, taken in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.before, self.illegal = conv_id, bytearray(), None, 0
        self.faults, self.first, self.last, self.distinct = [0, 0, 0], None, None, 0

    def add(self, turn: int | None, initial: str, fault: int | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if fault is not None:
            self.faults[fault] += 1
        role = {"s": 0, "u": 1, "a": 2}.get(initial, 3)
        self.codes.append(BROKEN if fault in (0, 1) else role + 4 * (fault == 2))

    def counts(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, *self.faults, self.illegal


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SUMMARY rows of conversations whose turns (conv_id, turn, initial, fault) follow each other; no initial is no turn."""

    def solved(done: list[_Turns]) -> pa.RecordBatch:
        rows = [(*c.counts(), cost, audit.decode()) for c, (cost, audit) in zip(done, repairs([bytes(c.codes) for c in done]), strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(zip(*rows, strict=True))],
            names=["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"])

    done: list[_Turns] = []
    held = 0
    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not done or done[-1].conv_id != conv_id:
                if held > 8 * TURNS_AT_ONCE:
                    yield solved(done)
                    done, held = [], 0
                done.append(_Turns(conv_id))
                held += 1
            if initial is not None:
                done[-1].add(turn, initial, fault)
                held += 1
    if done:
        yield solved(done)


class _Repaired:
    """The digest of a repaired conversation, made while its turns pass by."""

    def __init__(self, summary: tuple):
        self.summary, self.edits, self.state = summary, iter(summary[-1]), NOTHING
        self.digest, self.begun = hashlib.sha256(), False

    def _put(self, role: str | None, text: str) -> None:
        """Add a turn; without a role, the one that can follow."""
        if role is None:
            self.state = int(AFTER[self.state])
            role = "user" if self.state == USER else "assistant"
        else:
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        self.digest.update(f"{'\n' if self.begun else ''}{role}:{text}".encode())
        self.begun = True

    def add(self, role: str, text: str) -> None:
        edit = next(self.edits)
        while edit == "I":
            self._put(None, "")
            edit = next(self.edits)
        if edit != "D":
            self._put(role if edit == "K" else None, text)

    def row(self) -> tuple:
        for _ in self.edits:  # only insertions are left
            self._put(None, "")
        return *self.summary, self.digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SUMMARY rows with repaired_sha256, from each conversation's summary followed by its turns."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(zip(*rows, strict=True))],
            names=["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"])

    current, rows = None, []
    for batch in batches:
        for role, text, *summary in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if role is None:
                if current:
                    rows.append(current.row())
                current = _Repaired(tuple(summary))
            else:
                current.add(role, text)
        if rows:
            yield table(rows)
            rows = []
    if current:
        yield table([current.row()])


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation in `turns` (conv_id, turn, role, text).

    Turns are taken in the order of `turn` (nulls first, ties by role and
    text); a null role or text counts as one space. A turn is blank, a
    duplicate of an earlier one, or truncated (it ends without `.`, `!` or
    `?`), whichever comes first. Returns conv_id, gaps (missing turn numbers),
    the count of each fault, illegal (adjacent roles that cannot follow each
    other), cost, audit (one letter per edit: Delete, Insert, Keep, Rerole) and
    repaired_sha256, the digest of the repaired `role:text` lines.
    Conversations of `conv_ids` without turns have zeros and an empty audit. An
    empty table gives no rows.

    A conversation's turns pass through one task, as its digest needs them in
    order, but they are never held there: only a byte per turn is.
    """
    texts = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text"]
    listed = texts
    if conv_ids is not None:  # a row without a role stands for a conversation, not for a turn
        nothing = F.lit(None)
        listed = texts.union(conv_ids.select(F.col("conv_id").cast("long"), nothing, nothing, nothing).distinct())
    marked = _faults(listed.repartition("conv_id")).withColumn("initial", F.substring("role", 1, 1))
    summaries = marked.sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault").mapInArrow(_audits, SUMMARY)

    names = [c for c in summaries.columns if c != "conv_id"]
    empty = [F.lit(None).cast(summaries.schema[c].dataType).alias(c) for c in names]
    both = summaries.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                            F.lit(None).cast("string").alias("text"), F.lit(0).alias("is_turn"), *names).union(
        texts.select("conv_id", "turn", "role", "text", F.lit(1), *empty))
    ordered = both.repartition("conv_id").sortWithinPartitions(order[0], "is_turn", *order[1:])
    return ordered.select("role", "text", "conv_id", *names).mapInArrow(_digests, SUMMARY + ", repaired_sha256 string")
