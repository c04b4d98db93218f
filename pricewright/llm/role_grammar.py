"""Minimum-cost edits that turn a sequence of roles into a well-formed conversation.

    Conversation -> (empty) | Dialogue
    Dialogue     -> Exchange | system Exchange | Dialogue Exchange
    Exchange     -> user assistant

A generalised LR (GLR) parser explores all edit sequences at once on a graph-structured stack.
Stacks with the same top state accept the same continuations, so only the cheapest is kept. Ties go
to the lexicographically smallest audit string, which holds the initial of each edit.

The input has one symbol per turn: `s`, `u`, `a` or `OTHER` for its role, in upper case if the turn
is truncated, or `UNUSABLE` if it must be deleted.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

OTHER, UNUSABLE = "o", "x"
START, ACCEPTED = "start", "accepted"
_END_SYMBOL = "$"

# The grammar's LR table. A state is named for the symbols on top of its stack.
_GOTO_TABLE = {
    START: {
        "s": "s",
        "u": "u",
        "Exchange": "Exchange",
        "Dialogue": "Dialogue",
        _END_SYMBOL: ACCEPTED,
    },
    "s": {"u": "u", "Exchange": "s Exchange"},
    "u": {"a": "u a"},
    "Dialogue": {"u": "u", "Exchange": "Dialogue Exchange", _END_SYMBOL: ACCEPTED},
}
_REDUCE_TABLE = {
    "u a": ("Exchange", 2),
    "Exchange": ("Dialogue", 1),
    "s Exchange": ("Dialogue", 2),
    "Dialogue Exchange": ("Dialogue", 2),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must cost more than keeping a turn")


class Node(NamedTuple):
    """The top node of a parser stack."""

    state: str
    below: "Node | None" = None


class Move(NamedTuple):
    """Edits that lead to `node`, with their `audit` string and resulting `roles` (`-` if deleted)."""

    node: Node
    cost: int
    audit: str
    roles: str


class SectionTransition(NamedTuple):
    """The best path through a conversation section from an entry state to an exit state.

    `audit` is the rank of its audit string within the section, which is enough for tie-breaking.
    """

    entry: str
    exit: str
    cost: int
    audit: int
    n_edits: int
    n_turns: int

    @property
    def node(self) -> Node:
        return _build_stack(self.exit)


class _Path(NamedTuple):
    """A path to a stack top. `rank` orders active paths by audit string without building it."""

    node: Node
    cost: int = 0
    rank: int = 0
    trail: tuple = ()

    def moves(self) -> list:
        reversed_moves, trail = [], self.trail
        while trail:
            move, trail = trail
            reversed_moves.append(move)
        return reversed_moves[::-1]


class RoleParser:
    """Error-correcting parser whose time and memory are linear in the number of turns."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = cache(lambda node, symbol: list(self._edits(node, symbol)))

    def repair(
        self, symbols: str, entry_state: str = START, exit_state: str = ACCEPTED
    ) -> list[Move]:
        """Return one move per symbol, plus an end-of-input move if `exit_state` is `ACCEPTED`."""
        paths = _advance_paths(
            _initial_paths(entry_state),
            symbols + _END_SYMBOL * (exit_state == ACCEPTED),
            self._moves,
        )
        return paths[exit_state].moves()

    def crossings(self, symbols: str) -> list[SectionTransition]:
        """Return a section's best transitions from every entry state, including accepting ones."""
        transitions = []
        for entry_state in _GOTO_TABLE:
            paths = _advance_paths(_initial_paths(entry_state), symbols, self._moves)
            for exit_state, path in (
                paths | _advance_paths(paths, _END_SYMBOL, self._moves)
            ).items():
                transitions.append(
                    (
                        entry_state,
                        exit_state,
                        path.cost,
                        "".join(move.audit for move in path.moves()),
                    )
                )
        audits = sorted({audit for *_, audit in transitions})
        return [
            SectionTransition(
                *fields, audits.index(audit), len(audit), len(audit) - audit.count("D")
            )
            for *fields, audit in transitions
        ]

    def _edits(self, node: Node, symbol: str) -> Iterator[Move]:
        """Yield every move that consumes `symbol` after zero or more insertions."""
        costs, original_role = self._costs, symbol.lower()
        penalty = costs.truncated * symbol.isupper()
        for prefix in self._insertions(Move(node, 0, "", ""), {node.state}):
            if symbol == _END_SYMBOL:
                yield from (
                    prefix._replace(node=top)
                    for top in _shift_and_reduce(prefix.node, _END_SYMBOL)
                )
                continue
            yield _extend_move(prefix, prefix.node, costs.delete, "D", "-")
            for role in (
                () if symbol == UNUSABLE else dict.fromkeys(original_role + "ua")
            ):
                cost, edit = (
                    (penalty, "K")
                    if role == original_role
                    else (penalty + costs.rerole, "R")
                )
                for top in _shift_and_reduce(prefix.node, role):
                    yield _extend_move(prefix, top, cost, edit, role)

    def _insertions(self, move: Move, visited: set[str]) -> Iterator[Move]:
        """Yield `move` and its extensions with empty turns. Cycles only add cost and are skipped."""
        yield move
        for role in "ua":
            for top in _shift_and_reduce(move.node, role):
                if top.state not in visited:
                    extended = _extend_move(move, top, self._costs.insert, "I", role)
                    yield from self._insertions(extended, visited | {top.state})


def find_best_route(
    sections: Iterable[Sequence[SectionTransition]],
) -> list[SectionTransition]:
    """Return the transition that a full-conversation parse takes through each consecutive section."""

    def get_outgoing(
        node: Node, transitions: Sequence[SectionTransition]
    ) -> list[SectionTransition]:
        return [
            transition for transition in transitions if transition.entry == node.state
        ]

    return _advance_paths(_initial_paths(START), sections, get_outgoing)[
        ACCEPTED
    ].moves()


def _advance_paths(
    paths: dict[str, _Path], inputs: Iterable, get_moves: Callable
) -> dict[str, _Path]:
    """Extend all paths over each input, keeping the best path per state by (cost, audit)."""
    for item in inputs:
        best_by_state = {}
        for path in paths.values():
            for move in get_moves(path.node, item):
                candidate = (
                    path.cost + move.cost,
                    (path.rank, move.audit),
                    (move, path.trail),
                )
                state = move.node.state
                if (
                    state not in best_by_state
                    or candidate[:2] < best_by_state[state][:2]
                ):
                    best_by_state[state] = candidate
        audits = sorted(audit for _, audit, _ in best_by_state.values())
        paths = {
            state: _Path(trail[0].node, cost, audits.index(audit), trail)
            for state, (cost, audit, trail) in best_by_state.items()
        }
    return paths


def _shift_and_reduce(node: Node, symbol: str) -> list[Node]:
    """Return the stack top after shifting `symbol` and reducing, or `[]` if it is invalid here."""
    if symbol not in _GOTO_TABLE[node.state]:
        return []
    node = Node(_GOTO_TABLE[node.state][symbol], node)
    if node.state not in _REDUCE_TABLE:
        return [node]
    nonterminal, rhs_length = _REDUCE_TABLE[node.state]
    for _ in range(rhs_length):
        node = node.below
    return _shift_and_reduce(node, nonterminal)


def _extend_move(move: Move, node: Node, cost: int, edit: str, role: str) -> Move:
    return Move(node, move.cost + cost, move.audit + edit, move.roles + role)


def _build_stack(state: str) -> Node:
    return Node(START) if state == START else Node(state, Node(START))


def _initial_paths(state: str) -> dict[str, _Path]:
    return {state: _Path(_build_stack(state))}
