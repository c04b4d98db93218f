"""Parser-free reference implementations of conversation repair: brute force and edit distance."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def brute_force_best_script(turns):
    """Return the minimum (cost, audit) of all edit scripts for a few (initial, fault) pairs."""
    insertions = ["", "u", "a", "ua", "au"]
    candidates = []
    for gaps in product(insertions, repeat=len(turns) + 1):
        for choices in product("DKua", repeat=len(turns)):
            cost = 2 * len(gaps[0])
            audit = "I" * len(gaps[0])
            roles = gaps[0]
            for (initial, fault), choice, gap in zip(turns, choices, gaps[1:]):
                if choice == "D":
                    cost, audit = cost + 3, audit + "D"
                else:
                    cost += {None: 0, "truncated": 1}.get(fault, 999) + 2 * (
                        choice != "K"
                    )
                    audit += "K" if choice == "K" else "R"
                    roles += initial if choice == "K" else choice
                cost = cost + 2 * len(gap)
                audit = audit + "I" * len(gap)
                roles = roles + gap
            if re.fullmatch("(s?(ua)+)?", roles):
                candidates.append((cost, audit))
    return min(candidates)


def find_best_alignment(turns):
    """Return the minimum (cost, audit, roles) by edit distance to every valid role sequence."""
    candidates = []
    for target_roles in ("ua" * (len(turns) + 1), "s" + "ua" * (len(turns) + 1)):
        row = [(0, "")]
        for role in target_roles:
            row.append((row[-1][0] + (999 if role == "s" else 2), row[-1][1] + "I"))
        for initial, fault in turns:
            prev_row, row = row, [(row[0][0] + 3, row[0][1] + "D")]
            for j, role in enumerate(target_roles):
                edit_cost = 999 if role == "s" else 2
                match_cost, edit = (0, "K") if role == initial else (edit_cost, "R")
                match_cost += {None: 0, "truncated": 1}.get(fault, 999)
                transitions = (
                    (prev_row[j + 1], 3, "D"),
                    (row[j], edit_cost, "I"),
                    (prev_row[j], match_cost, edit),
                )
                row.append(
                    min(
                        (cost + op_cost, audit + op)
                        for (cost, audit), op_cost, op in transitions
                    )
                )
        candidates += [
            (*best, target_roles[:j])
            for j, best in enumerate(row)
            if re.fullmatch("(s?(ua)+)?", target_roles[:j])
        ]
    return min(candidates)


def expected_repair_reports(rows):
    """Return the expected `build_repair_report` output for (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, *message in rows:
        role, text = (" " if field is None else field for field in message)
        conversations[conv_id].append((turn is not None, turn, role, text))
    return {
        (conv_id, *report(sorted(turns))) for conv_id, turns in conversations.items()
    }


def report(rows):
    messages = [(role, text) for *_, role, text in rows]
    faults = [_detect_fault(turn, messages[:i]) for i, turn in enumerate(messages)]
    initials = [role[:1] for role, _ in messages]
    cost, audit, roles = find_best_alignment(list(zip(initials, faults)))
    lines = []
    input_messages = iter(messages)
    target_roles = iter(roles)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(input_messages)
        if edit != "D":
            initial = next(target_roles)
            lines.append(f"{role if edit == 'K' else ROLE_NAMES[initial]}:{text}")
    turn_numbers = {turn for is_numbered, turn, *_ in rows if is_numbered}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(initials)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _detect_fault(turn, previous_turns):
    text = turn[1].strip(WHITE_SPACE)
    if not text:
        return "blank"
    if turn in previous_turns:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"
