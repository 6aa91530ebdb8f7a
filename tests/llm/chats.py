"""Naive reference implementation of conversation repair, used to verify the distributed one."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise

from cohortlab.llm.turn_edits import EditCosts


def find_violations(rows: list[tuple[str, str]]) -> list[str | None]:
    def check_turn(index: int, text: str) -> str | None:
        if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", text)):
            return "blank"
        if rows[index] in rows[:index]:
            return "duplicate"
        return None if non_whitespace[-1] in ".!?" else "truncated"

    return [check_turn(index, text) for index, (_, text) in enumerate(rows)]


def find_min_cost_repair(
    rows: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple:
    """Return ``(cost, audit, repaired rows)`` from a best-first search over all possible edits."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        if (index, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((index, initials[-1:]))
        options = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            options.append(("D", costs.delete, []))
        if index < len(rows) and violations[index] in (None, "truncated"):
            penalty, text = costs.truncated * bool(violations[index]), rows[index][1]
            options.append(("K", penalty, [rows[index]]))
            options += [
                ("R", penalty + costs.rerole, [(r, text)])
                for r in ("user", "assistant")
            ]
        for edit, edit_cost, new_rows in options:
            next_index = index + (edit != "I")
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, next_index, (*repaired, *new_rows)),
            )


def report(table: list[tuple], costs: EditCosts = EditCosts()) -> list[tuple]:
    """Build the expected repair report from ``(conv_id, turn, role, text)`` rows."""
    conversations, results = defaultdict(list), []
    for conv_id, turn, role, text in table:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        rows = [(role, text) for _, _, role, text in sorted(turns)]
        turn_numbers = {turn for is_numbered, turn, _, _ in turns if is_numbered}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violations = Counter(find_violations(rows))
        n_illegal = sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
        )
        cost, audit, repaired = find_min_cost_repair(rows, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        counts = [violations[kind] for kind in ("blank", "duplicate", "truncated")]
        results.append((conv_id, gaps, *counts, n_illegal, cost, audit, digest))
    return results
