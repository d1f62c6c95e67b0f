"""Repair of conversations whose turns are damaged, with the least edits.

A conversation should be an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Edits bring it there: *Keep* a turn, *Rerole* it to
user or assistant, *Delete* it, or *Insert* an empty turn. Blank and repeated turns must go.
The edits' initials in order are the conversation's *audit*; of all audits of least cost
the first in alphabetical order is taken.

Long conversations are cut into pieces, so that no task holds a whole one. Within a piece:

1. **Costs.** From the last turn to the first, the least cost from each state (what the
   last turn kept was) to each state in which the piece may end.
2. **Ranks.** Edits of least cost link the states. These nodes are ranked by the
   first letter of their audit, then by the first two, four, eight and so on: the rank of
   twice the length is the pair of a node's rank and that of the node so many letters on.
3. **Paths.** The same doubled pointers read off the audits.

Costs and ranks of the pieces then decide where each piece starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.storage import stored

#: States: nothing kept yet, or the last turn kept is by the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that may follow each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: The state after keeping a turn, by the state before and the turn's initial: s, u, a or another.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
LEGAL = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], dtype=bool)
LETTERS = np.frombuffer(b"\0DIKR", dtype=np.uint8)
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Turns still missing after the last one, by the state that it leaves.
MISSING = [0, 2, 1, 0]
NEVER = 1 << 40
WHITE = " \t\n\x0b\f\r"


class Repair(NamedTuple):
    """``turns``: conv_id, number, edit, role, text. ``summary``: one row per conversation."""

    turns: DataFrame
    summary: DataFrame


def _piece_paths(lengths: np.ndarray, initials: np.ndarray, must_go: np.ndarray, extra: np.ndarray):
    """Costs, ranks and audits between all states of consecutive runs of turns.

    Runs of ``lengths`` turns follow one another in the other arrays. Each result has one row
    per run and 16 columns: 4 times the first state plus the last.
    """
    runs = np.arange(len(lengths))
    ends = np.cumsum(lengths) + runs  # each run has one more place than turns
    size = int(lengths.sum()) + len(lengths)
    cost = np.full((size, 4, 4), NEVER)
    cost[ends] = np.where(np.eye(4, dtype=bool), 0, NEVER)
    letter = np.zeros((size, 4, 4), dtype=np.int64)
    here = np.arange(size * 16).reshape(size, 4, 4)
    target = here.copy()
    for back in range(1, int(lengths.max()) + 1):
        run = runs[lengths >= back]
        at, turn = ends[run] - back, ends[run] - run - back
        after, initial, stay = cost[at + 1], initials[turn], extra[turn][:, None, None] + np.where(must_go[turn], NEVER, 0)[:, None, None]
        kept = KEPT[:, initial].T
        each = np.arange(len(at))[:, None]
        delete = after + DELETE
        keep = np.where(kept[:, :, None] >= 0, after[each, kept], NEVER) + stay
        rerole = after[:, NEXT] + stay + REROLE
        turned = np.minimum(np.minimum(delete, keep), rerole)
        least = np.minimum(np.minimum(turned, turned[:, NEXT] + INSERT), turned[:, NEXT[NEXT]] + 2 * INSERT)
        insert = least[:, NEXT] + INSERT
        edits = [delete == least, insert == least, keep == least, rerole == least]
        cost[at] = np.minimum(least, NEVER)
        letter[at] = np.where(least < NEVER, np.select(edits, [1, 2, 3, 4]), 0)
        following = here[at + 1]
        target[at] = np.where(least < NEVER, np.select(edits, [following, here[at][:, NEXT], following[each, kept], following[:, NEXT]]), here[at])

    letter, jump = letter.ravel(), target.ravel()
    rank, jumps = letter, [jump]
    while True:
        rank = np.unique(rank * (len(rank) + 5) + rank[jump], return_inverse=True)[1]
        further = jump[jump]
        if (further == jump).all():
            break
        jumps.append(jump := further)

    first = here[ends - lengths].reshape(-1, 16)
    audits = np.empty(first.shape, dtype=object)
    width = np.array([int(n).bit_length() for n in lengths])
    for bits in np.unique(width):  # runs of similar length together
        path = first[width == bits].reshape(-1, 1)
        for jump in jumps:
            if path.shape[1] < 3 << int(bits):
                path = np.concatenate([path, jump[path]], axis=1)
        audits[width == bits] = np.array([row.tobytes().rstrip(b"\0").decode() for row in LETTERS[letter[path]]], dtype=object).reshape(-1, 16)
    return cost.reshape(-1, 16)[ends - lengths], rank[first], audits


def _pieces(turns: DataFrame) -> DataFrame:
    """Per conversation and block: 16 costs, ranks and audits, and illegal neighbours."""

    def task(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        ids, initials = block["conv_id"].to_numpy(np.int64), block["initial"].to_numpy(np.int64)
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        lengths = np.diff(np.r_[starts, len(ids)])
        fault = block["fault"].to_numpy()
        costs, ranks, audits = _piece_paths(lengths, initials, np.isin(fault, ("blank", "duplicate")), np.where(fault == "truncated", TRUNCATED, 0))
        wrong = np.r_[False, ~LEGAL[initials[:-1], initials[1:]]]
        wrong[starts] = False
        return pd.DataFrame(
            {
                "conv_id": ids[starts],
                "first": block["place"].to_numpy()[starts],
                "costs": list(costs),
                "ranks": list(ranks),
                "audits": list(audits),
                "illegal": np.add.reduceat(wrong.astype(np.int64), starts),
                "opens": initials[starts],
                "closes": initials[starts + lengths - 1],
            }
        )

    schema = "conv_id long, first long, costs array<long>, ranks array<long>, audits array<string>, illegal long, opens long, closes long"
    return turns.groupBy("block").applyInPandas(task, schema)


def _route(costs: list[np.ndarray], ranks: list[np.ndarray]) -> tuple[int, list[int]]:
    """Least cost of a whole conversation, and the column to take of each piece."""
    cost, rank, exits = [INSERT * n for n in MISSING], MISSING, []
    for piece, order in zip(reversed(costs), reversed(ranks)):
        options = [min((int(piece[4 * s + e]) + cost[e], int(order[4 * s + e]), rank[e], e) for e in range(4)) for s in range(4)]
        places = {key: n for n, key in enumerate(sorted({option[1:3] for option in options}))}
        cost, rank = [option[0] for option in options], [places[option[1:3]] for option in options]
        exits.append([option[3] for option in options])
    state, taken = START, []
    for exit_of in reversed(exits):
        taken.append(4 * state + exit_of[state])
        state = exit_of[state]
    return cost[START], taken


def _routes(pieces: DataFrame) -> DataFrame:
    """Per conversation: ``cost``, ``illegal``, and the column ``taken`` of each piece."""
    part = F.struct("first", "costs", "ranks", "opens", "closes")
    grouped = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("p"), F.sum("illegal").alias("illegal"))
    grouped = grouped.select("conv_id", "illegal", *(F.col(f"p.{name}") for name in ("first", "costs", "ranks", "opens", "closes")))

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            routes = [_route(c, r) for c, r in zip(batch["costs"], batch["ranks"])]
            between = [int((~LEGAL[closes[:-1], opens[1:]]).sum()) for closes, opens in zip(batch["closes"], batch["opens"])]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "cost": [cost for cost, _ in routes],
                    "illegal": batch["illegal"] + between,
                    "first": batch["first"],
                    "taken": [taken for _, taken in routes],
                }
            )

    return grouped.mapInPandas(task, "conv_id long, cost long, illegal long, first array<long>, taken array<int>")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits of each turn; conversations arrive whole and in order."""
    conversation, number, last = None, 0, "a"
    for batch in batches:
        rows = []
        for conv_id, edits, role, text in zip(batch["conv_id"], batch["edits"], batch["role"], batch["text"]):
            if conv_id != conversation:
                conversation, number, last = conv_id, 0, "a"
            for edit in edits:
                if edit == "D":
                    continue
                wanted = "assistant" if last == "u" else "user"
                new = {"K": (role, text), "R": (wanted, text), "I": (wanted, "")}[edit]
                rows.append((conv_id, number, edit, *new))
                number, last = number + 1, new[0][0]
        yield pd.DataFrame(rows, columns=["conv_id", "number", "edit", "role", "text"])


def repair(conversations: DataFrame, block_turns: int = 8192) -> Repair:
    """Repair all conversations of ``conv_id``, ``turn``, ``role`` and ``text``.

    The turns of a conversation are taken by ``turn``, nulls first, then by role and text. A
    null role or text stands for one space. Roles count by their first letter: s, u or a.
    Each turn's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text
    occurred before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Keep is free,
    Rerole costs 1, Delete 2, Insert 5, and a truncated turn that stays 5 more.

    The result's ``turns`` are the repaired ones, numbered from 0, each with the initial
    of its edit. The ``summary`` holds per conversation ``gaps`` (missing turn numbers), the
    number of turns with each fault, ``illegal`` (neighbours other than system-user,
    user-assistant and assistant-user), ``cost`` and ``audit``. Rows with a null ``conv_id``
    belong to no conversation and are left out. Empty tables give empty results; other columns
    are ignored. ``block_turns``, a power of two, is the longest piece handled at once.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    # Sorted over all partitions, so a long conversation lies in several of them.
    ordered = rows.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")

    seen = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    turns = ordered.select("place", "conv_id", "turn", initial.alias("initial"), end.alias("end")).join(seen, "place", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    turns = stored(turns.select("place", "conv_id", "turn", "initial", fault.alias("fault"), F.floor(F.col("place") / block_turns).alias("block")), "conversation-faults")

    pieces = stored(_pieces(turns), "conversation-pieces")
    routes = stored(_routes(pieces), "conversation-routes")
    taken = routes.select("conv_id", F.size("taken").alias("pieces"), F.posexplode(F.arrays_zip("first", "taken"))).select("conv_id", "pieces", "pos", "col.*")
    audit = F.element_at("audits", F.col("taken") + 1)
    missing = F.element_at(F.array(*map(F.lit, MISSING)), F.col("taken") % 4 + 1)
    audit = F.concat(audit, F.when(F.col("pos") == F.col("pieces") - 1, F.repeat(F.lit("I"), missing)).otherwise(""))
    audits = stored(pieces.join(taken, ["conv_id", "first"]).select("conv_id", "first", audit.alias("audit")), "conversation-audits")

    of_turn = F.posexplode(F.regexp_extract_all("audit", F.lit("I*[DKR](?:I+$)?"), F.lit(0)))
    edits = audits.select("first", of_turn).select((F.col("first") + F.col("pos")).alias("place"), F.col("col").alias("edits"))
    edited = ordered.join(edits, "place").repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "edits", "role", "text")
    repaired = edited.mapInPandas(_apply, "conv_id long, number long, edit string, role string, text string")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = turns.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    whole = audits.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("first", "audit")))["audit"], "").alias("audit"))
    summary = counts.join(routes.select("conv_id", "illegal", "cost"), "conv_id").join(whole, "conv_id")
    return Repair(repaired, summary)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired turns: ``role:text``, one to a line.

    A digest takes its bytes in order, so one task reads each conversation, row by row.
    Conversations without a turn have no row.
    """

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != conversation:
                    done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            done = [row for row in done if row[0] is not None]
            yield pd.DataFrame({"conv_id": [c for c, _ in done], "repaired_sha256": [d for _, d in done]})
        if conversation is not None:
            yield pd.DataFrame({"conv_id": [conversation], "repaired_sha256": [digest.hexdigest()]})

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInPandas(task, "conv_id long, repaired_sha256 string")
