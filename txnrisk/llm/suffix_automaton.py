"""A generalised suffix automaton for matching substrings of multiple sequences."""

from array import array
from collections.abc import Iterable, Iterator, Sequence

# There are at most three transitions per token, so the hash table never fills up.
SLOTS_PER_TOKEN = 5


class SuffixAutomaton:
    """Suffix automaton in which each state represents substrings with the same end positions.

    ``longest`` is the length of a state's longest substring, and ``link`` is its suffix link.
    State 0 is the empty string. There are at most two states per token, and tokens are
    non-negative integers. All data is stored in flat arrays, at about 70 bytes per token.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.link = array("i", [-1])
        self.longest = array("i", [0])
        # Transitions are 1-indexed, looked up by open addressing and form a linked list per state.
        self._keys = array("q", [-1])
        self._targets = array("i", [0])
        self._last_move = array("i", [0])
        self._move_before = array("i", [0])
        self._table = array("i", [0]) * (SLOTS_PER_TOKEN * sum(map(len, sequences)) | 1)
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def move(self, state: int, token: int) -> int:
        """Return the next state for ``token``, or 0 if there is no transition."""
        return self._targets[self._table[self._slot(state, token)]]

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        targets = self._targets
        table = self._table
        find_slot = self._slot
        state = length = 0
        for token in tokens:
            while not (target := targets[table[find_slot(state, token)]]) and state:
                state = self.link[state]
                length = self.longest[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a match ending in ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _slot(self, state: int, token: int) -> int:
        """Find the transition's slot, or the first empty one, by backward linear probing."""
        key, table = state << 32 | token, self._table
        slot = hash((state, token)) % len(table)
        while table[slot] and self._keys[table[slot]] != key:
            slot -= 1
        return slot

    def _extend(self, state: int, token: int) -> int:
        if self.move(state, token):
            return self._exact_move(state, token)
        new_state = self._add_state(self.longest[state] + 1, 0)
        while state >= 0 and not self.move(state, token):
            self._add_move(state, token, new_state)
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_move(state, token)
        return new_state

    def _exact_move(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer strings."""
        target = self.move(state, token)
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(self.longest[state] + 1, self.link[target])
        transition = self._last_move[target]
        while transition:
            self._add_move(
                clone, self._keys[transition] % 2**32, self._targets[transition]
            )
            transition = self._move_before[transition]
        self.link[target] = clone
        while state >= 0 and self.move(state, token) == target:
            self._targets[self._table[self._slot(state, token)]] = clone
            state = self.link[state]
        return clone

    def _add_state(self, max_length: int, suffix_link: int) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self._last_move.append(0)
        return len(self.link) - 1

    def _add_move(self, state: int, token: int, target: int) -> None:
        self._table[self._slot(state, token)] = len(self._keys)
        self._move_before.append(self._last_move[state])
        self._last_move[state] = len(self._keys)
        self._keys.append(state << 32 | token)
        self._targets.append(target)
