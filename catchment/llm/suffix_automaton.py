"""Word-level suffix automaton over a set of passages; see Blumer et al. (1985)."""

from collections.abc import Iterable, Sequence

# Words are never empty, so an empty separator prevents matches from crossing passage boundaries.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton:
    """Accepts exactly the contiguous word sequences that occur in a passage, using at most two states per word."""

    def __init__(self, passages: Iterable[Sequence[bytes]]):
        self._edges = [{}]
        self._links = [-1]
        self._lengths = [0]
        last_state, interned_words = 0, {}
        for passage in passages:
            for word in (*passage, _PASSAGE_SEPARATOR):
                last_state = self._extend(
                    last_state, interned_words.setdefault(word, word)
                )

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that occurs in a passage."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state, length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            if word in edges[state]:
                state, length = edges[state][word], length + 1
            match_lengths.append(length)
        return match_lengths

    def _extend(self, last_state: int, word: bytes) -> int:
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state = last_state
        new_state = self._new_state({}, 0, lengths[last_state] + 1)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = target = edges[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = self._new_state(
                    edges[target].copy(), links[target], lengths[state] + 1
                )
                links[new_state] = links[target] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
        return new_state

    def _new_state(self, edges: dict, link: int, length: int) -> int:
        self._edges.append(edges)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._edges) - 1
