"""Naive reference implementations of the conversation operators. Rows are ``(conv_id, turn, role, text)``."""

import hashlib
import heapq
import re
from collections import defaultdict

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows) -> dict[int, list[tuple]]:
    """Group rows by conversation ID into ``(turn, role, text)`` tuples sorted by turn, nulls first."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def find_violations(turns) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, violated in checks.items() if violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest valid repair, breaking ties by audit string."""
    violations = find_violations(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (pos, role_initials[-1:]) in visited
        ):
            continue
        visited.add((pos, role_initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [("I", 2, 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            (_, role, text), penalty = turns[pos], violations[pos] == "truncated"
            edits.append(("D", 3, 1, []))
            if violations[pos] in (None, "truncated"):
                edits.append(("K", penalty, 1, [(role, text)]))
                edits += [
                    ("R", 2 + penalty, 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, consumed, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, pos + consumed, (*repaired, *added)),
            )


def build_repair_reports(rows, extra_conv_ids=()) -> list[tuple]:
    reports = []
    for conv_id, turns in (
        dict.fromkeys(extra_conv_ids, []) | group_by_conversation(rows)
    ).items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        violations = find_violations(turns)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in zip(turns, turns[1:])
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
        counts = map(violations.count, ("blank", "duplicate", "truncated"))
        reports.append(
            (conv_id, n_gaps, *counts, n_invalid_transitions, cost, audit, digest)
        )
    return reports


def build_trie_nodes(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build trie nodes from conversations' ``(role, text)`` sequences, computing each metric by brute force."""
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                parents.count(prefix),
                len(set(subtree).difference(parents)),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                    for other in subtree
                    if other
                ),
                sha256(
                    ",".join(
                        str(conv_id)
                        for conv_id in conv_ids
                        if len(paths[conv_id]) == len(prefix)
                    )
                ),
            )
        )
    return nodes
