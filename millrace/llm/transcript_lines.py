"""Per-line feature extraction for plain-text chat transcripts."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

_NAME = r"(?P<name>[^\W\d_][\w.-]{0,23}(?: [\w.-]{1,23})?)"
_TIMESTAMP = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"

# Common formats for a speaker marker at the start of a line.
_MARKERS = {
    style: re.compile(_TIMESTAMP + pattern.format(_NAME) + r"(?:[ \t]|\r?$)")
    for style, pattern in {
        "colon": r"{}:",
        "heading": r"#+ {}(?::|(?=\r?$))",
        "bold": r"\*\*{}(?::\*\*|\*\*:?)",
        "square": r"\[{}\]:?",
        "angle": r"<\|?{}\|?>",
    }.items()
}
_OPENING_FENCE = re.compile(r"\s*```+[^`]*")
_CLOSING_FENCE = re.compile(r"\s*```+\s*")


class Line(NamedTuple):
    """A line and its features. ``content`` is the offset after any candidate speaker marker."""

    text: str
    content: int
    features: list[tuple[str, str]]


def read_lines(transcript: str) -> list[Line]:
    """Split on LF and extract line features. The model decides which candidate markers are real."""
    texts = transcript.split("\n")
    markers = [_parse_speaker_marker(text) for text in texts]
    style_counts = Counter(style for style, _, _ in markers if style)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    name_counts = Counter(name for _, name, _ in markers)
    fenced_flags = _flag_fenced_lines(
        texts, [content_start for _, _, content_start in markers]
    )

    lines, speaker_ranks = [], {}
    last_speaker, previous_line_type = None, "nothing"
    for text, (style, name, content_start), is_fenced in zip(
        texts, markers, fenced_flags
    ):
        body = text[content_start:].strip()
        if is_fenced:
            prefix_type = "code"
        elif style:
            prefix_type = "usual marker" if style == dominant_style else "other marker"
        else:
            prefix_type = (
                "blank" if not body else "indent" if text[0] in " \t>" else "text"
            )
        features = [
            ("opening", f"{prefix_type} after {previous_line_type}"),
            ("length", str(len(body).bit_length() // 2)),
            ("ending", body[-1] if body.endswith((".", "?", "!", ":")) else "other"),
        ]
        if style and not is_fenced:
            recency = (
                "just"
                if name == last_speaker
                else "earlier" if name in speaker_ranks else "never"
            )
            speaker_rank = speaker_ranks.setdefault(name, min(len(speaker_ranks), 3))
            features += [
                ("name", name),
                (
                    "speaker",
                    f"{speaker_rank}, heard {recency}, recurs {name_counts[name] > 1}",
                ),
            ]
            last_speaker = name
        lines.append(Line(text, content_start, features))
        previous_line_type = "text" if body else "marker" if style else "blank"
    return lines


def _flag_fenced_lines(texts: list[str], content_starts: list[int]) -> list[bool]:
    """Flag the lines after an opening code fence, up to and including its closing fence.

    An unclosed fence, as in a truncated response, flags no lines.
    """
    fenced_flags = [False] * len(texts)
    fence_start = None
    for index, (text, content_start) in enumerate(zip(texts, content_starts)):
        if fence_start is not None and _CLOSING_FENCE.fullmatch(text):
            fenced_flags[fence_start + 1 : index + 1] = [True] * (index - fence_start)
            fence_start = None
        elif _OPENING_FENCE.fullmatch(text, content_start):
            fence_start = index
    return fenced_flags


def _parse_speaker_marker(text: str) -> tuple[str | None, str | None, int]:
    """Return the style, lowercased name and end offset of a candidate speaker marker."""
    for style, pattern in _MARKERS.items():
        if match := pattern.match(text):
            return style, match["name"].lower(), match.end()
    return None, None, 0
