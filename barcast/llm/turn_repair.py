"""Repairs conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation may begin with a system turn, and after it user and assistant
alternate, the assistant last. Turns can be kept, given another role, deleted or inserted, each
at a price, and the cheapest list of edits is searched for: depth first with an explicit
stack, cut off by a lower bound on the price of the turns still ahead, by the cheapest
complete list so far and by a table of the cheapest way to each point.

Edits are tried in the order of their initials. So of equally dear lists the first one
found is the alphabetically least, and a later way to the same point must be cheaper.

The search reads one letter per turn and no text. Texts stay in their rows and are joined
to the edits afterwards.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barcast.llm.staging import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # prices; keeping a whole turn is free

# What stands last in the repaired conversation so far, and the initial that must follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = "uuau"
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FORCED = "-"  # code of a turn that has to be deleted


def _bounds(codes: str) -> list[tuple[int, int]]:
    """Lowest price of all turns from each place on, if a user or if an assistant is next.

    A system turn that could be kept isn't considered: see :func:`_ahead`.
    """
    found = [(0, INSERT)]
    for code in reversed(codes):
        user, assistant = found[-1]
        first, second = DELETE + user, DELETE + assistant
        if code != FORCED:
            price = TRUNCATED if code.isupper() else 0
            first = min(first, assistant + price + (REROLE if code.lower() != "u" else 0))
            second = min(second, user + price + (REROLE if code.lower() != "a" else 0))
        found.append((min(first, second + INSERT), min(second, first + INSERT)))
    return found[::-1]


def _ahead(bound: tuple[int, int], state: int) -> int:
    """At the start, a system turn may be kept that would have to be deleted later."""
    return max(0, bound[0] - DELETE) if state == START else bound[state == USER]


def _edits(codes: str, place: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a place, by initial: it, the place and state after it, and its price."""
    wanted = NEXT[state]
    after = AFTER[wanted]
    found = [("I", place, after, INSERT)]
    if place < len(codes):
        code = codes[place]
        found.insert(0, ("D", place + 1, state, DELETE))
        if code != FORCED:
            price, initial = (TRUNCATED if code.isupper() else 0), code.lower()
            if initial == wanted or (initial == "s" and state == START):
                found.append(("K", place + 1, AFTER[initial], price))
            if initial != wanted:
                found.append(("R", place + 1, after, price + REROLE))
    return found


def _first_try(codes: str, bounds: list[tuple[int, int]]) -> int:
    """Price of the list that always takes the edit that looks cheapest."""
    place, state, cost = 0, START, 0
    while place < len(codes) or state in (SYSTEM, USER):
        edits = reversed(_edits(codes, place, state))  # of equals, keep rather than delete
        _, place, state, price = min(edits, key=lambda e: (e[3] + _ahead(bounds[e[1]], e[2]), -e[1]))
        cost += price
    return cost


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Price and initials of the cheapest edits, the alphabetically least of equals.

    ``codes`` has a letter per turn: ``s``, ``u``, ``a`` or ``o`` (other) for its role, in upper
    case if its text is cut off, or ``-`` if it has to go.
    """
    bounds = _bounds(codes)
    # The incumbent: a list is complete only if it is cheaper than ``cost``.
    cost, audit = _first_try(codes, bounds) + 1, ""
    best = [[cost] * 4 for _ in bounds]  # cheapest way so far to each place and state
    path: list[str] = []
    stack = [("", 0, START, 0, 0)]
    while stack:
        edit, place, state, paid, depth = stack.pop()
        if paid + _ahead(bounds[place], state) >= cost or paid >= best[place][state]:
            continue
        best[place][state] = paid
        path[depth:] = edit
        if place == len(codes) and state in (START, ASSISTANT):
            cost, audit = paid, "".join(path)
            continue
        for name, to, then, price in reversed(_edits(codes, place, state)):
            stack.append((name, to, then, paid + price, len(path)))
    return cost, audit


def _script(codes: str, audit: str) -> list[tuple[str, int | None, str | None]]:
    """Each edit with the place of its turn and the role that it gives, if any."""
    found, place, state = [], 0, START
    for edit in audit:
        role = {"u": "user", "a": "assistant"}[NEXT[state]] if edit in "IR" else None
        found.append((edit, None if edit == "I" else place, role))
        if edit != "D":
            state = AFTER[codes[place].lower() if edit == "K" else NEXT[state]]
        place += edit != "I"
    return found


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation, from 0, and its ``fault``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is empty. Turns are in
    order of ``turn``, nulls first, then of role and text. The first fault that applies is
    named: ``blank``, ``duplicate`` (role and text of an earlier turn) or ``truncated`` (not
    ended by ``.``, ``!`` or ``?``). ``illegal`` tells whether the turn may not follow the one before
    it, ``new_turn`` whether its number is new. Rows with a null ``conv_id`` are one conversation.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    inside = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = F.lag("role").over(inside)
    pair = F.concat(F.substring(before, 1, 1), F.substring("role", 1, 1))
    placed = clean.repartition("conv_id").select(
        "*",
        (F.row_number().over(inside) - 1).alias("place"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(inside))).alias("new_turn"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.withColumn("fault", fault)


def _code() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        F.when(F.col("fault").isin("blank", "duplicate"), FORCED)
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )


def repair_plans(marked: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of :func:`marked_turns`.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the first and the last; the number
    of ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns; ``cost`` and ``audit`` of the edits;
    ``edits``, each with its initial ``edit``, the ``place`` of its turn and the new ``role``.
    """

    @F.pandas_udf("cost bigint, audit string, edits array<struct<edit:string,place:int,role:string>>")
    def search(codes: pd.Series) -> pd.DataFrame:
        found = [cheapest_edits(c) for c in codes]
        scripts = [_script(c, audit) for c, (_, audit) in zip(codes, found, strict=True)]
        return pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found], "edits": scripts})

    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    per_conversation = marked.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", _code().alias("code")))).alias("codes"),
    )
    codes = F.array_join(F.transform("codes", lambda c: c["code"]), "")
    return per_conversation.withColumn("found", search(codes)).select("*", "found.*").drop("codes", "found")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``."""
    edits = plans.select("conv_id", F.posexplode(F.filter("edits", lambda e: e["edit"] != "D")).alias("to", "of"))
    old = marked.select(F.col("conv_id").alias("_conv"), "place", F.col("role").alias("_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("of.place") == F.col("place"))
    return edits.join(old, same, "left").select(
        "conv_id",
        F.col("to").alias("place"),
        F.coalesce("of.role", "_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "of.edit",
    )


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of all conversations; no turns give neither."""
    marked = checkpointed(marked_turns(turns))
    plans = checkpointed(repair_plans(marked))
    return plans, repaired_turns(marked, plans)
