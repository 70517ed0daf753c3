"""Detect license notices and SPDX tags in texts, and score how permissive each text's terms are.

One Aho-Corasick automaton finds all notice phrases and tags in a single pass over a text's words. The expression
after a tag is parsed with the shunting-yard algorithm. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbflow.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts

# Maps each notice phrase to its license family.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# Permissiveness score per license family, from 0 (no reuse) to 1 (unconditional reuse).
PERMISSIVENESS = {
    **dict.fromkeys(("cc0", "unlicense", "0bsd"), 1.0),
    **dict.fromkeys(("mit", "bsd", "isc", "zlib", "apache", "cc-by"), 0.9),
    **dict.fromkeys(("mpl", "epl", "lgpl"), 0.7),
    **dict.fromkeys(("gpl", "gfdl", "cc-by-sa"), 0.5),
    "agpl": 0.4,
    **dict.fromkeys(("cc-by-nd", "cc-by-nc"), 0.1),
    "reserved": 0.0,
}
# Default score for a text whose license is missing or unrecognized.
UNKNOWN_PERMISSIVENESS = 0.25
# A license exception only adds permissions, so it raises the score by this fraction of the gap to 1.
EXCEPTION_BONUS = 0.25

UNKNOWN = "unknown"

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR = re.compile(rb"[ \t]*:?")
_TOKEN = re.compile(rb"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?|[^ \t]")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

_NOTICE_TYPE = pa.struct(
    [("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]
)
_LICENSES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("notices", pa.list_(_NOTICE_TYPE)),
        ("expressions", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def with_licenses(
    docs_df: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    permissiveness: Mapping[str, float] = PERMISSIVENESS,
) -> DataFrame:
    """Add a `licenses` struct column describing the license terms detected in `text`.

    The struct contains `n_words`; the matched `notices`, each with its starting `word` index, `phrase` and `label`;
    the well-formed SPDX `expressions`; the sorted `labels` of all detected families; and `score`, the minimum
    permissiveness across notices and expressions. Words are runs of letters, digits and non-ASCII characters.
    Phrases match regardless of case and punctuation, and may overlap. Malformed expressions and unlisted licenses
    get the label `unknown`.

    Null or empty text has no words and no matches. Every row, including duplicates, is scanned in full and returned;
    empty input gives empty output. An existing `licenses` column is replaced, and all other columns are preserved.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        normalized = _normalize_text(phrase.encode())
        automaton.add_word(normalized, (normalized.count(" ") - 1, phrase, label))
    automaton.make_automaton()
    licenses_col = map_texts(
        col("text"),
        lambda texts: [
            _scan_licenses(text, automaton, permissiveness) for text in texts
        ],
        _LICENSES_TYPE,
    )
    return docs_df.withColumn("licenses", licenses_col)


def to_postfix(tokens: Iterable[str]) -> tuple[list[str], list[str]]:
    """Parse the SPDX expression at the start of `tokens` and return its tokens in infix and postfix order.

    Operators are case-insensitive, with precedence WITH > AND > OR. Parsing stops at the first token that cannot
    continue the expression, such as a comment terminator. Raises `ValueError` if the expression is incomplete.
    """
    infix, postfix, stack = [], [], []
    expects_operand, depth = True, 0
    for token in tokens:
        operator = token.upper()
        if expects_operand and token == "(" and stack[-1:] != ["WITH"]:
            stack.append(token)
            depth += 1
        elif (
            expects_operand
            and token[0].isalnum()
            and token.isascii()
            and operator not in _PRECEDENCE
        ):
            postfix.append(token)
            expects_operand = False
        elif not expects_operand and operator in _PRECEDENCE:
            if operator == "WITH" and (infix[-1] == ")" or stack[-1:] == ["WITH"]):
                raise ValueError("an exception applies to a single licence")
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[operator]:
                postfix.append(stack.pop())
            stack.append(token := operator)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (top := stack.pop()) != "(":
                postfix.append(top)
            depth -= 1
        else:
            break
        infix.append(token)
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return infix, postfix + stack[::-1]


def evaluate(
    postfix: list[str], permissiveness: Mapping[str, float] = PERMISSIVENESS
) -> tuple[float, set[str]]:
    """Return the permissiveness score and license families of a postfix expression.

    OR takes the higher score because the user may choose; AND takes the lower because both licenses apply.
    """
    stack, labels = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token == "WITH":
            stack[-1] += EXCEPTION_BONUS * (1 - stack[-1])
        elif token in _PRECEDENCE:
            stack[-2:] = [min(stack[-2:]) if token == "AND" else max(stack[-2:])]
        elif next_token != "WITH":
            labels.add(label := _get_license_family(token, permissiveness))
            stack.append(permissiveness.get(label, UNKNOWN_PERMISSIVENESS))
    return stack[0], labels


def _get_license_family(identifier: str, families: Iterable[str]) -> str:
    """Return the longest family name that is a prefix of an identifier such as `CC-BY-NC-4.0`."""
    name = identifier.lower().rstrip("+") + "-"
    return max(
        (family for family in families if name.startswith(f"{family}-")),
        key=len,
        default=UNKNOWN,
    )


def _normalize_text(text: bytes) -> str:
    """Return the normalized words, separated and padded by single spaces and decoded as one character per byte."""
    return b" ".join([b"", *text.translate(ALPHANUMERIC).split(), b""]).decode(
        "latin-1"
    )


def _find_matches(
    normalized: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield the start word index, exclusive end word index, phrase and label of each match."""
    prev_end = n_words = 0
    for end, (length, phrase, label) in automaton.iter(normalized):
        n_words += normalized.count(" ", prev_end, end)
        prev_end = end
        yield n_words - length, n_words, phrase, label


def _scan_licenses(
    text: bytes, automaton: ahocorasick.Automaton, permissiveness: Mapping[str, float]
) -> tuple:
    normalized = _normalize_text(text)
    word_ends = None
    notices = []
    expressions = []
    labels = set()
    scores = []
    expression_end = 0
    for start, end, phrase, label in _find_matches(normalized, automaton):
        if label is not None:
            notices.append((start, phrase, label))
            labels.add(label)
            # Don't score a notice inside an SPDX expression separately, as the expression may offer a choice (OR).
            if start >= expression_end:
                scores.append(permissiveness.get(label, UNKNOWN_PERMISSIVENESS))
            continue
        if word_ends is None:
            word_ends = TokenizedTexts([text], ALPHANUMERIC).ends - 1
        tokens = _TOKEN.finditer(
            text, _TAG_SEPARATOR.match(text, word_ends[end - 1]).end()
        )
        try:
            infix, postfix = to_postfix(token[0].decode("latin-1") for token in tokens)
        except ValueError:
            score, families = UNKNOWN_PERMISSIVENESS, {UNKNOWN}
        else:
            expressions.append(" ".join(infix).replace("( ", "(").replace(" )", ")"))
            expression_end = (
                end + _normalize_text(expressions[-1].encode()).count(" ") - 1
            )
            score, families = evaluate(postfix, permissiveness)
        scores.append(score)
        labels |= families
    return (
        normalized.count(" ") - 1,
        sorted(notices),
        expressions,
        sorted(labels),
        min(scores, default=UNKNOWN_PERMISSIVENESS),
    )
