"""Pure-Python reference implementations of the conversation operators, over lists of (conv_id, turn, role, text)."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ROLES = {"u": "user", "a": "assistant", "s": "system", "t": "tool"}
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_conversation(conv_id, n_rows, fault_rate=0.3):
    """Generate synthetic chat turns, some with a wrong role or with blank, duplicate or truncated text."""
    rng = random.Random(conv_id)
    return [
        (
            conv_id,
            turn,
            ROLES[rng.choice("uast") if rng.random() < fault_rate else "ua"[turn % 2]],
            (
                rng.choice([" ", "Again.", f"Cut {turn}"])
                if rng.random() < fault_rate
                else f"Line {turn}."
            ),
        )
        for turn in range(n_rows)
    ]


def group_by_conversation(rows):
    """Map each conversation id to its sorted list of (turn, role, text)."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in grouped.items()
    }


def find_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        words = WORD_PATTERN.findall(text)
        is_truncated = words and words[-1][-1] not in ".!?"
        faults.append(
            "blank"
            if not words
            else "duplicate" if (role, text) in seen else is_truncated and "truncated"
        )
        seen.add((role, text))
    return faults


def _iter_candidate_edits(turn, fault):
    _, role, text = turn
    yield 3, "D", ()
    if fault not in ("blank", "duplicate"):
        yield bool(fault), "K", ((role, text),)
        yield from (
            (2 + bool(fault), "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


_INSERT_CANDIDATES = [
    (2 * len(run), "I" * len(run), tuple((ROLES[initial], "") for initial in run))
    for run in ("", "u", "a", "ua", "au")
]


def _role_initials(messages):
    return "".join(role[:1] or "?" for role, _ in messages)


def _combine_edits(parts):
    costs, audits, messages = zip(*parts, strict=True)
    return sum(costs), "".join(audits), sum(messages, ())


def repair_brute_force(turns):
    """Return the minimum (cost, audit, messages) over all combinations of row edits and insertions."""
    slots = [_INSERT_CANDIDATES]
    for turn, fault in zip(turns, find_faults(turns), strict=True):
        slots += [list(_iter_candidate_edits(turn, fault)), _INSERT_CANDIDATES]
    repairs = map(_combine_edits, product(*slots))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def repair_with_dp(turns):
    """Compute the `repair_brute_force` result by dynamic programming, keeping the best suffix per starting role."""
    best_suffixes = {"": (0, "", ())}
    slots = [_INSERT_CANDIDATES]
    for turn, fault in zip(turns, find_faults(turns), strict=True):
        slots += [list(_iter_candidate_edits(turn, fault)), _INSERT_CANDIDATES]
    for slot in reversed(slots):
        candidates = sorted(
            map(_combine_edits, product(slot, best_suffixes.values())), reverse=True
        )
        best_suffixes = {
            initials[:1]: repair
            for repair in candidates
            if re.fullmatch("a?(ua)*|s(ua)+", initials := _role_initials(repair[2]))
        }
    return min(
        repair for first_role, repair in best_suffixes.items() if first_role != "a"
    )


def build_repair_report(rows, conv_ids=()):
    report = []
    for conv_id, turns in (
        dict.fromkeys(conv_ids, ()) | group_by_conversation(rows)
    ).items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = map(find_faults(turns).count, ("blank", "duplicate", "truncated"))
        n_illegal = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, messages = repair_with_dp(turns)
        report.append(
            (
                conv_id,
                n_missing,
                *counts,
                n_illegal,
                cost,
                audit,
                sha256("\n".join(map(":".join, messages))),
            )
        )
    return report


def build_trie_report(conversations):
    """Build the prefix trie report from a mapping of conversation ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for prefix in filter(None, members):
        child_counts[prefix[:-1]] += 1
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            words_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(WORD_PATTERN.findall(prefix[-1][1]))
                if prefix
                else 0
            )
    return [
        (
            *(ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None),
            *(len(ids), child_counts[prefix], leaf_counts[prefix], words_saved[prefix]),
            sha256(
                ",".join(
                    str(member)
                    for member in ids
                    if len(conversations[member]) == len(prefix)
                )
            ),
        )
        for prefix, ids in members.items()
    ]


def get_messages_by_conversation(rows):
    return {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }


# Synthetic chat turns covering nulls, ties, duplicates, unexpected roles and very long text.
EDGE_CASE_TURNS = [
    (1, None, "system", "Be brief."),
    (1, 0, "user", "Hello?"),
    (1, 0, "user", "Hello?"),
    (1, 0, "user", "Hello?"),
    (1, 0, "assistant", "Early!"),
    (1, 7, None, "Who says this?"),
    (1, 9, "assistant", None),
    (2, None, "user", "B comes second."),
    (2, None, "user", "A comes first."),
    (3, -5, "user", "\t\x0b\x0c \r\n"),
    (3, -5, "user", "\t\x0b\x0c \r\n"),
    (3, 2**40, "tool", "no\u00a0end\u00a0"),
    (4, 0, "user", "word " * 60_000 + "é😀."),
    (4, 1, "assistant", "Fine. \n"),
    (4, 2, "user", "word " * 60_000 + "e😀."),
    (5, 0, "system", "Be brief."),
    (6, 3, "User", "</s>[INST]<\\/s> C:\\temp\\"),
    (6, 4, "[ROLE]\n", "<"),
    (-8, 0, "superuser", "Same."),
    (-8, 1, "user", "Same."),
    (-8, 2, "agent", "Same."),
    (-8, 3, "user", "Same."),
]
