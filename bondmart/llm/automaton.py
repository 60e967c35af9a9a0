"""One deterministic automaton for many regular expressions over bytes.

The expressions are turned into one nondeterministic automaton, made deterministic by
subset construction and minimised by splitting classes of states until they agree. The
result is a transition array for each state, so a scan takes one step for each byte,
however many expressions there are.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser as parser

ANY = frozenset(range(256))


class _Automaton:
    """Nondeterministic: ``moves`` on byte sets and ``free`` moves, both by state."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parts, at: int) -> int:
        """Append parsed ``parts`` behind state ``at``; returns the state behind them."""
        for op, value in parts:
            if op is kind.SUBPATTERN:
                at = self.add(value[-1], at)
            elif op is kind.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, at)].append(end)
                at = end
            elif op is kind.MAX_REPEAT:
                at = self.repeat(*value, at)
            else:
                end = self.state()
                self.moves[at].append((_bytes(op, value), end))
                at = end
        return at

    def repeat(self, least: int, most: int, parts, at: int) -> int:
        for _ in range(least):
            at = self.add(parts, at)
        if most is kind.MAXREPEAT:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(parts, loop)].append(loop)
            return loop
        end = self.state()
        self.free[at].append(end)
        for _ in range(most - least):
            at = self.add(parts, at)
            self.free[at].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        found, new = set(states), list(states)
        while new:
            for state in self.free[new.pop()]:
                if state not in found:
                    found.add(state)
                    new.append(state)
        return frozenset(found)


def _bytes(op, value) -> frozenset[int]:
    if op is kind.LITERAL:
        return frozenset([value])
    if op is kind.RANGE:
        return frozenset(range(value[0], value[1] + 1))
    if op is kind.IN:
        return frozenset().union(*(_bytes(*part) for part in value))
    raise ValueError(f"not supported in a scanned expression: {op}")


def compile_scanner(expressions: list[str]) -> tuple[list[list[int]], list[frozenset[int]]]:
    """The transition array of each state and the expressions that end there; state 0 begins.

    The automaton reports every place where an expression has matched some text before it.
    Literals, sets, groups, alternatives and greedy repeats over ASCII are understood.
    """
    nfa = _Automaton()
    begin, ends = nfa.state(), {}
    for number, expression in enumerate(expressions):
        ends[nfa.add(parser.parse(expression), begin)] = number
    start = nfa.closure([begin])

    alike: dict[tuple[bool, ...], int] = {}
    sets = list({s for moves in nfa.moves for s, _ in moves})
    letter = [alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)]
    sample = {c: b for b, c in enumerate(letter)}

    numbers, order, table = {start: 0}, [start], []
    for states in order:
        row = []
        for c in range(len(alike)):
            to = {end for s in states for byte_set, end in nfa.moves[s] if sample[c] in byte_set}
            following = nfa.closure(to) | start
            if following not in numbers:
                numbers[following] = len(order)
                order.append(following)
            row.append(numbers[following])
        table.append(row)

    found = [frozenset(ends[s] for s in states if s in ends) for states in order]
    group = _numbered(found)
    while True:
        finer = _numbered([(group[s], *(group[t] for t in row)) for s, row in enumerate(table)])
        if max(finer) == max(group):
            break
        group = finer
    size = max(group) + 1
    first = {g: s for s, g in reversed(list(enumerate(group)))}
    arrays = [[group[table[first[g]][letter[b]]] for b in range(256)] for g in range(size)]
    return arrays, [found[first[g]] for g in range(size)]


def _numbered(keys: list) -> list[int]:
    """Equal keys get equal numbers, in order of appearance, so the first state stays first."""
    numbers: dict = {}
    return [numbers.setdefault(key, len(numbers)) for key in keys]
