"""Find the minimum-cost edits that make a conversation segment well-formed, using branch and bound.

A segment is a sequence of steps. Each step has candidate moves, which are weighted transitions between
dialogue states. A step is either a single row, whose moves are its possible edits, or an already solved
child segment, whose moves are its best routes. The same search handles both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# A state is the initial of the last retained role, or one of these two sentinels.
START, END = "^", "$"

# The expected next role in each state. A system message is allowed instead only at the start.
_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
# The roles that must be appended if the conversation ends in each state.
_REQUIRED_CLOSING_ROLES = {START: "", "s": "ua", "u": "a", "a": ""}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free; retaining a truncated row adds the `truncated` penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class Move(NamedTuple):
    """A state transition that emits `n_turns` repaired turns. For a row-level move, `roles` holds their role initials."""

    audit: str
    entry: str
    exit: str
    cost: int
    n_turns: int
    roles: str = ""


class Route(NamedTuple):
    """A partial or complete path with one move per step. Routes are ordered by cost, then by audit string."""

    cost: int = 0
    audit: str = ""
    moves: tuple[Move, ...] = ()

    def then(self, move: Move) -> "Route":
        return self._make(
            (self.cost + move.cost, self.audit + move.audit, (*self.moves, move))
        )


# A step's moves grouped by entry state, with each list sorted by audit string.
MovesByState = dict[str, list[Move]]


def generate_row_moves(
    role_initial: str, is_truncated: bool, is_last: bool, costs: EditCosts
) -> list[Move]:
    """Return the candidate moves for a row, including a preceding insert where it can help.

    Moves for the last row also insert any required closing turns and always exit at `END`.
    """

    def candidate_edits(state: str) -> Iterator[tuple[str, str]]:
        expected_role = _NEXT_ROLE[state]
        yield from (
            ("D", ""),
            ("R", expected_role),
            ("IR", expected_role + _NEXT_ROLE[expected_role]),
        )
        if role_initial == expected_role or (state, role_initial) == (START, "s"):
            yield "K", role_initial
        elif role_initial == _NEXT_ROLE[expected_role]:
            yield "IK", expected_role + role_initial

    truncation_penalty = costs.truncated if is_truncated else 0
    cost_by_edit = {
        "D": costs.delete,
        "I": costs.insert,
        "K": truncation_penalty,
        "R": costs.rerole + truncation_penalty,
    }
    moves = []
    for entry in _NEXT_ROLE:
        for audit, roles in candidate_edits(entry):
            state = roles[-1:] or entry
            if is_last:
                audit, roles, state = (
                    audit + "I" * len(_REQUIRED_CLOSING_ROLES[state]),
                    roles + _REQUIRED_CLOSING_ROLES[state],
                    END,
                )
            moves.append(
                Move(
                    audit,
                    entry,
                    state,
                    sum(map(cost_by_edit.get, audit)),
                    len(roles),
                    roles,
                )
            )
    return moves


def find_best_routes(steps: Sequence[Sequence[Move]], is_first: bool) -> list[Route]:
    """Return the best route for each feasible pair of entry and exit states, sorted by audit string.

    A complete conversation has exactly one, from `START` to `END`.
    """
    routes = []
    for goal in {move.exit for move in steps[-1]}:
        feasible_moves = find_feasible_moves(steps, goal)
        entry_states = [
            state for state in feasible_moves[0] if state == START or not is_first
        ]
        lower_bounds = (
            compute_suffix_lower_bounds(feasible_moves) if entry_states else []
        )
        routes += [
            branch_and_bound(feasible_moves, lower_bounds, entry)[0]
            for entry in entry_states
        ]
    return sorted(routes, key=lambda route: (route.audit, route.moves))


def branch_and_bound(
    feasible_moves: Sequence[MovesByState], lower_bounds: Sequence[int], entry: str
) -> tuple[Route, int]:
    """Return the optimal route by cost, then audit string, and the number of nodes expanded.

    A prefix is pruned if its cost plus the lower bound on the remaining steps cannot beat the incumbent,
    or if a better prefix has reached the same step and state. Branches are explored in audit order, so a
    later prefix must be strictly cheaper to replace an earlier one. This keeps the search polynomial
    regardless of how many routes tie.
    """
    incumbent = _find_greedy_route(feasible_moves, entry)
    best_prefixes: list[dict[str, Route]] = [{} for _ in feasible_moves]
    stack, n_expanded = [(Route(), entry)], 0
    while stack:
        prefix, state = stack.pop()
        depth = len(prefix.moves)
        if (prefix.cost + lower_bounds[depth], prefix.audit) >= (
            incumbent.cost,
            incumbent.audit,
        ):
            continue
        if depth == len(feasible_moves):
            incumbent = prefix
        elif state not in best_prefixes[depth] or prefix < best_prefixes[depth][state]:
            best_prefixes[depth][state] = prefix
            stack += [
                (prefix.then(move), move.exit)
                for move in reversed(feasible_moves[depth][state])
            ]
            n_expanded += 1
    return incumbent, n_expanded


def compute_suffix_lower_bounds(feasible_moves: Sequence[MovesByState]) -> list[int]:
    """Return a lower bound on the remaining cost from each step, followed by 0 for the end.

    The remaining steps are split into single steps and adjacent pairs, each relaxed to start in its
    cheapest state. Pairs capture the cost of two adjacent rows that cannot both be kept unchanged.
    """
    min_costs = [
        {state: min(move.cost for move in moves) for state, moves in step.items()}
        for step in feasible_moves
    ]
    lower_bounds = [0] * (len(feasible_moves) + 1)
    for i in reversed(range(len(feasible_moves))):
        lower_bounds[i] = min(min_costs[i].values()) + lower_bounds[i + 1]
        if i + 1 < len(feasible_moves):
            pair_cost = min(
                move.cost + min_costs[i + 1][move.exit]
                for moves in feasible_moves[i].values()
                for move in moves
            )
            lower_bounds[i] = max(lower_bounds[i], pair_cost + lower_bounds[i + 2])
    return lower_bounds


def find_feasible_moves(
    steps: Sequence[Sequence[Move]], goal: str
) -> list[MovesByState]:
    """Return each step's moves from which the remaining steps can still end in `goal`."""
    reversed_steps, feasible_states = [], {goal}
    for moves in reversed(steps):
        step: MovesByState = {}
        for move in sorted(move for move in moves if move.exit in feasible_states):
            step.setdefault(move.entry, []).append(move)
        reversed_steps.append(step)
        feasible_states = step.keys()
    return reversed_steps[::-1]


def _find_greedy_route(feasible_moves: Sequence[MovesByState], state: str) -> Route:
    route = Route()
    for step in feasible_moves:
        move = min(step[state], key=lambda move: move.cost)
        route, state = route.then(move), move.exit
    return route
