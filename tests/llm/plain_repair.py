"""Pure-Python reference for conversation repair, using best-first search over edit sequences."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows, faults):
    queue, best_by_state = [(0, "", 0, ())], {}
    while True:
        cost, audit, position, messages = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, messages
        best_cost, best_audit = best_by_state.setdefault(
            (position, role_initials[-1:]), (cost, audit)
        )
        if cost > best_cost or not audit.startswith(best_audit):
            continue
        transitions = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            (_, role, text), penalty = rows[position], faults[position] == "truncated"
            transitions.append((3, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                transitions.append((penalty, "K", 1, [(role, text)]))
                transitions += [
                    (2 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, step, added in transitions:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + step, (*messages, *added)),
            )


def build_report_row(conv_id, rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = list(detect_faults(rows))
    turns = {turn for turn, _, _ in rows} - {None}
    cost, audit, messages = find_min_cost_repair(rows, faults)
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        int(cost),
        audit,
        sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
    )


def expected_report(turns, conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [build_report_row(*conversation) for conversation in conversations.items()]
