"""Licence template matching with word-level automata.

Templates use the markup of the SPDX matching guidelines:

* ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
* ``<<var;name="...";match="...">>`` is a replaceable region. If ``match`` lists literal
  alternatives, as in ``the|this``, one of them must match. ``.{1,80}`` matches any words totalling
  up to 80 characters, and ``.{0,80}`` may also be empty. Any other pattern matches any words
  totalling up to ``_DEFAULT_WILDCARD_CHARS`` characters.

All other text is mandatory and must match word for word. Case, punctuation and whitespace are
ignored, so comment markers and line breaks do not affect matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

_DEFAULT_WILDCARD_CHARS = 500

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b((?:[^\">]|\"[^\"]*\")*)>>")
_PATTERN = re.compile(r'\bmatch="([^"]*)"')
_ALTERNATIVES = re.compile(r"\(?([\w ,'/|-]+)\)?")
_BOUNDED = re.compile(r"\.\{(\d+),(\d+)\}")

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()

# An NFA thread: (state, characters consumed so far if the state is a wildcard).
_Thread = tuple[int, int]


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric or non-ASCII bytes, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """An NFA simulated by tracking all active states at once (Thompson, 1968).

    Each step is a literal word, a wildcard's character limit, or a list of epsilon transitions to
    later steps. The state after the last step is the accepting state.
    """

    def __init__(self, markup: str) -> None:
        self.mandatory: set[bytes] = set()
        self._steps: list[bytes | int | list[int]] = []
        self._compile(markup)
        if not self.mandatory:
            raise ValueError(f"template without mandatory wording: {markup!r}")

        self._accepting = len(self._steps)
        self._reachable = {self._accepting: {self._accepting}}
        for state, step in reversed(list(enumerate(self._steps))):
            closures = (
                [self._reachable[target] for target in step]
                if isinstance(step, list)
                else [{state}]
            )
            self._reachable[state] = set().union(*closures)
        self._openers = {self._steps[state] for state in self._reachable[0]}
        self._opens_anywhere = any(isinstance(step, int) for step in self._openers)

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each non-overlapping, leftmost-longest match."""
        position = 0
        while match := self._first_match(words, position):
            yield match
            position = match[1]

    def _first_match(
        self, words: Sequence[bytes], position: int
    ) -> tuple[int, int] | None:
        best_match = None
        threads: dict[_Thread, int] = {}
        for index in range(position, len(words)):
            if best_match is None and (
                self._opens_anywhere or words[index] in self._openers
            ):
                for state in self._reachable[0]:
                    threads.setdefault((state, 0), index)
            if threads:
                threads = self._advance(threads, words[index])
                start = threads.pop((self._accepting, 0), None)
                if start is not None and (best_match is None or start <= best_match[0]):
                    best_match = (start, index + 1)
            elif best_match:
                break
        return best_match

    def _advance(self, threads: dict[_Thread, int], word: bytes) -> dict[_Thread, int]:
        """Consume ``word`` and return the next threads, mapped to their start positions.

        When two threads converge, the earlier start is kept.
        """
        next_threads: dict[_Thread, int] = {}
        for (state, consumed_chars), start in threads.items():
            step = self._steps[state]
            if isinstance(step, int):
                consumed_chars += len(word.decode())
                if consumed_chars > step:
                    continue
                next_threads.setdefault((state, consumed_chars + 1), start)
            elif step != word:
                continue
            for next_state in self._reachable[state + 1]:
                next_threads.setdefault((next_state, 0), start)
        return next_threads

    def _compile(self, markup: str) -> None:
        optional_stack: list[list[int]] = []
        parts = _MARKUP.split(markup)
        for literal, tag, attributes in zip(
            parts[::3], [*parts[1::3], None], [*parts[2::3], ""]
        ):
            words = tokenize_words(literal.encode())
            self._steps.extend(words)
            self.mandatory.update(() if optional_stack else words)
            if tag == "var":
                pattern_match = _PATTERN.search(attributes)
                self._add_region(pattern_match[1] if pattern_match else ".+")
            elif tag == "beginOptional":
                optional_stack.append(self._add_fork(len(self._steps) + 1))
            elif tag == "endOptional" and optional_stack:
                optional_stack.pop().append(len(self._steps))
            elif tag == "endOptional" or optional_stack:
                raise ValueError(f"unbalanced optional region in template: {markup!r}")

    def _add_fork(self, *targets: int) -> list[int]:
        fork = list(targets)
        self._steps.append(fork)
        return fork

    def _add_region(self, pattern: str) -> None:
        if alternatives := _ALTERNATIVES.fullmatch(pattern):
            branch_starts, exit_jumps = self._add_fork(), []
            for alternative in alternatives[1].split("|"):
                branch_starts.append(len(self._steps))
                self._steps.extend(tokenize_words(alternative.encode()))
                exit_jumps.append(self._add_fork())
            for jump in exit_jumps:
                jump.append(len(self._steps))
            return
        bounds = _BOUNDED.fullmatch(pattern)
        if pattern != ".+" and not (bounds and int(bounds[1])):
            self._add_fork(len(self._steps) + 1, len(self._steps) + 2)
        self._steps.append(int(bounds[2]) if bounds else _DEFAULT_WILDCARD_CHARS)
