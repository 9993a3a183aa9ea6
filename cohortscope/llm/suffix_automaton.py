"""A generalised suffix automaton that recognises every substring of a set of token sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

ROOT = 0
NO_STATE = -1


class SuffixAutomaton:
    """A suffix automaton stored in flat arrays so that it is cheap to serialise to tasks.

    There are at most two states per token. Each state represents the substrings that share the same
    end positions. `length` is the length of its longest substring, and `link` is its suffix link:
    the state of the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.length = array("i", [0])
        self.link = array("i", [NO_STATE])
        transitions: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(transitions, state, token)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._tokens = array(
            "i", (token for edges in transitions for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[token] for edges in transitions for token in sorted(edges))
        )

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, match_length = ROOT, 0
        for token in tokens:
            while (target := self._move(state, token)) == NO_STATE and state != ROOT:
                state = self.link[state]
                match_length = self.length[state]
            if target != NO_STATE:
                state, match_length = target, match_length + 1
            yield state, match_length

    def nearest(self, marked: Iterable[int]) -> array:
        """Return each state's nearest marked suffix-link ancestor, including the state itself."""
        ancestors = array("i", [NO_STATE]) * len(self.link)
        for state in marked:
            ancestors[state] = state
        for state in sorted(range(1, len(ancestors)), key=self.length.__getitem__):
            if ancestors[state] == NO_STATE:
                ancestors[state] = ancestors[self.link[state]]
        return ancestors

    def states_of_length(self, length: int) -> list[int]:
        """Return the states containing a substring of this length; each contains exactly one."""
        candidates = (
            state for state, longest in enumerate(self.length) if longest >= length
        )
        return [state for state in candidates if self.length[self.link[state]] < length]

    def _move(self, state: int, token: int) -> int:
        end = self._first_move[state + 1]
        index = bisect_left(self._tokens, token, self._first_move[state], end)
        return (
            self._targets[index]
            if index < end and self._tokens[index] == token
            else NO_STATE
        )

    def _extend(self, transitions: list[dict[int, int]], state: int, token: int) -> int:
        if token in transitions[state]:
            return self._exact_target(transitions, state, token)
        new_state = self._add_state(transitions, {}, self.length[state] + 1, ROOT)
        while state != NO_STATE and token not in transitions[state]:
            transitions[state][token] = new_state
            state = self.link[state]
        if state != NO_STATE:
            self.link[new_state] = self._exact_target(transitions, state, token)
        return new_state

    def _exact_target(
        self, transitions: list[dict[int, int]], state: int, token: int
    ) -> int:
        """Return the transition's target, cloning it if its length exceeds `length[state] + 1`."""
        target = transitions[state][token]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(
            transitions, dict(transitions[target]), length, self.link[target]
        )
        self.link[target] = clone
        while state != NO_STATE and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: list[dict[int, int]], edges: dict, length: int, link: int
    ) -> int:
        transitions.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(transitions) - 1
