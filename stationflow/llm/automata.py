"""Finite-state automata for finding word pairs at edit distance 1 within a single task.

The words' minimal acceptor is composed with a single-edit transducer and then with itself. Each
accepting path encodes a word pair. Words with a common suffix share states, so continuations after
an edit are computed once for all of them. No recursion is used, so word length is unlimited.
"""

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

# A composed state is (input acceptor state, transducer state, output acceptor state).
# The transducer state is ``UNEDITED``, the character that was just deleted, or ``EDITED``.
State = tuple[int, str | None, int]
Arc = tuple[str, str, State]
UNEDITED, EDITED = None, ""


class Acceptor(NamedTuple):
    """A deterministic automaton. Each state has arcs keyed by character and a final-state flag."""

    arcs: list[dict[str, int]]
    is_final: list[bool]
    start: int


def minimal_acceptor(words: Iterable[str]) -> Acceptor:
    """Build the minimal automaton that accepts exactly the given words (Daciuk et al. 2000)."""
    register: dict[tuple, int] = {}
    prev_word, pending_arcs, pending_finals = "", [[]], [False]

    def register_last_state() -> int:
        return register.setdefault(
            (pending_finals.pop(), *pending_arcs.pop()), len(register)
        )

    def minimize_suffix(depth: int) -> None:
        for char in reversed(prev_word[depth:]):
            state = register_last_state()
            pending_arcs[-1].append((char, state))

    for word in sorted(words):
        prefix_len = len(commonprefix([prev_word, word]))
        minimize_suffix(prefix_len)
        pending_arcs += [[] for _ in word[prefix_len:]]
        pending_finals += [False] * (len(word) - prefix_len)
        prev_word, pending_finals[-1] = word, True
    minimize_suffix(0)
    start = register_last_state()
    return Acceptor(
        [dict(arcs) for _, *arcs in register], [key[0] for key in register], start
    )


def one_edit_pairs(
    acceptor: Acceptor, first_char_only: bool = False
) -> Iterator[tuple[str, str]]:
    """Yield each pair of accepted words at edit distance 1 exactly once.

    The longer word comes first, with ties broken lexicographically. If ``first_char_only`` is set,
    yield only pairs that differ in their first character.
    """
    start = (acceptor.start, UNEDITED, acceptor.start)
    trimmed_arcs = _trimmed_composition(acceptor, start, first_char_only)
    input_chars = []
    output_chars = []
    stack = [(0, arc) for arc in trimmed_arcs[start]]
    while stack:
        depth, (input_char, output_char, state) = stack.pop()
        input_chars[depth:], output_chars[depth:] = [input_char], [output_char]
        if _accepts(acceptor, state):
            yield "".join(input_chars), "".join(output_chars)
        stack += [(depth + 1, arc) for arc in trimmed_arcs[state]]


def _trimmed_composition(
    acceptor: Acceptor, start: State, first_char_only: bool
) -> dict[State, list[Arc]]:
    """Map each reachable state to its outgoing arcs that can lead to an accepting state."""
    trimmed_arcs, stack = {}, [(start, None)]
    while stack:
        state, arcs = stack.pop()
        if arcs is not None:
            trimmed_arcs[state] = [
                arc
                for arc in arcs
                if trimmed_arcs[arc[2]] or _accepts(acceptor, arc[2])
            ]
        elif state not in trimmed_arcs:
            arcs = list(_composed_arcs(acceptor, state, first_char_only))
            stack += [(state, arcs), *((arc[2], None) for arc in arcs)]
    return trimmed_arcs


def _composed_arcs(
    acceptor: Acceptor, state: State, first_char_only: bool
) -> Iterator[Arc]:
    """Yield the transducer arcs whose input and output labels both match acceptor arcs.

    To give each pair exactly one path, the transducer skips insertions (they mirror deletions),
    substitutes only a greater character, and deletes only the last of a run of equal characters.
    """
    input_state, edit_state, output_state = state
    input_arcs = acceptor.arcs[input_state]
    output_arcs = acceptor.arcs[output_state]
    if edit_state is not UNEDITED:
        for char in input_arcs.keys() & output_arcs.keys():
            if char != edit_state:
                yield char, char, (input_arcs[char], EDITED, output_arcs[char])
        return
    for char, next_input_state in input_arcs.items():
        if not first_char_only:
            yield char, char, (next_input_state, UNEDITED, next_input_state)
        yield char, "", (next_input_state, char, output_state)
        for replacement, next_output_state in output_arcs.items():
            if char < replacement:
                yield char, replacement, (next_input_state, EDITED, next_output_state)


def _accepts(acceptor: Acceptor, state: State) -> bool:
    input_state, edit_state, output_state = state
    return (
        edit_state is not UNEDITED
        and acceptor.is_final[input_state]
        and acceptor.is_final[output_state]
    )
