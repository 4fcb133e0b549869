"""Pure-Python reference for conversation repair, using best-first search over edit scripts."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_message_faults(messages):
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(messages, faults, rerole=2, delete=3, insert=2, truncated=1):
    """Return the cost, audit string and repaired messages of the minimum-cost repair."""
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_PREFIX_PATTERN.fullmatch(role_initials)
            or (position, role_initials) in visited
        ):
            continue
        visited.add((position, role_initials))
        if position == len(messages) and WELL_FORMED_PATTERN.fullmatch(role_initials):
            return cost, audit, repaired
        transitions = [(insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            transitions.append((delete, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                penalty, text = (
                    truncated * bool(faults[position]),
                    messages[position][1],
                )
                transitions.append((penalty, "K", 1, [messages[position]]))
                transitions += [
                    (rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    repaired + emitted,
                ),
            )


def build_expected_report(rows, **costs):
    """Yield the expected report rows for ``(conv_id, turn, role, text)`` input rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, records in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(records)]
        turns = {turn for has_turn, turn, _, _ in records if has_turn}
        faults = list(find_message_faults(messages))
        cost, audit, repaired = find_min_cost_repair(messages, faults, **costs)
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
        yield (
            conv_id,
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            audit,
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
