"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modelled as a noisy channel. Each suspect span is expanded into a lattice of
candidate decodings, and Viterbi decoding picks the path with the lowest total cost in bits: the
channel cost plus the cost of the text under a character language model. People tend to obfuscate
the words that filters look for, so the model can be biased towards a watchlist.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberline.llm.batches import map_text_batches
from emberline.llm.ppm import ContextTree, train_context_trees

# Maps digits, symbols and Cyrillic homoglyphs to the letters they commonly replace.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "*": "aeiou",
        "€": "e",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
    },
}
SEPARATORS = " .-_*/~"

# Channel costs, in bits.
SUBSTITUTION = 2.0
REPETITION = 2.0
SPACING = 1.0
STRAY_SYMBOL = 4.0
# Normal words contain hyphens too, so removing a separator costs more unless a span is spaced out.
LONE_SEPARATOR_COST = 10.0
# Bits subtracted from a decoding's cost for each watched word it contains.
WATCHED_WORD_BONUS = 16.0

_LETTERS = "a-zß-ɏ"
_LOOKALIKE_CHARS = "".join(LOOKALIKES)
_INSIDE = f"[{_LETTERS}{_LOOKALIKE_CHARS}]"
_OUTSIDE = f"[^{_LETTERS}{_LOOKALIKE_CHARS}]"
_JOINER = "[._-]"
_GAP = f"[{re.escape(SEPARATORS)}]{{1,3}}"
_OBFUSCATION_MARKERS = "|".join(
    [
        f"[{_LOOKALIKE_CHARS}][{_LETTERS}]",
        f"[{_LETTERS}][0-9@$]",
        f"[{_LETTERS}]{_JOINER}[{_LETTERS}]",
        *(3 * letter for letter in ascii_lowercase + "àáâäèéêëìíîïòóôöùúûü"),
        f"(?:{'|'.join(2 * letter for letter in ascii_lowercase)}){{3}}",
    ]
)
_OBFUSCATED_WORD = (
    f"(?:{_INSIDE}{_JOINER}?)*(?:{_OBFUSCATION_MARKERS})(?:{_JOINER}?{_INSIDE})*"
)
_SINGLE_CHAR_SEQUENCE = f"{_INSIDE}(?:{_GAP}{_INSIDE}){{2,}}(?:{_JOINER}{_INSIDE}+)*"
_SPACED_OUT_WORD = f"(?:^|{_OUTSIDE}){_SINGLE_CHAR_SEQUENCE}(?:{_OUTSIDE}|[!*]|$)"
_SUSPECT_SPAN = f"{_SPACED_OUT_WORD}|{_OBFUSCATED_WORD}"
# Soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "[\u00ad\u200b-\u200d\u2060\ufeff]"
_REPEATED_CHARS = re.compile(r"(.)\1\1|(?:(.)\2){3}")
_PUNCTUATION = re.compile(rf"(?:{_OUTSIDE}|[!|+*]|\${{3,}})*")
_HEX_NUMBER = re.compile("(?=.*[0-9])[0-9a-f]{16,}")
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_BOUNDARIES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


class DecodingCandidate(NamedTuple):
    text: str
    channel_bits: float


def split_suspect_spans(texts: list[bytes]) -> list[list[str]]:
    """Lowercase each text and split it into alternating plain and suspect spans, plain first.

    A span is suspect if it has Latin letters mixed with look-alikes or split by a separator, the
    same letter three times in a row, three consecutive double letters, or three or more single
    characters with separators between them. All other text is taken literally. Texts are first
    NFKC-normalized (e.g. full-width letters become plain) and stripped of invisible characters.
    """
    normalized = (
        unicodedata.normalize("NFKC", text.decode(errors="replace")) for text in texts
    )
    lowercased = pa.array(
        [text.lower().replace("\0", " ") for text in normalized], pa.string()
    )
    cleaned = pc.replace_substring_regex(lowercased, _INVISIBLE_CHARS, "")
    delimited = pc.replace_substring_regex(cleaned, _SUSPECT_SPAN, "\0\\0\0")
    return [text.split("\0") for text in delimited.to_pylist()]


def build_lattice(span: str) -> Iterator[list[DecodingCandidate]]:
    """Yield the candidate decodings for each run of identical characters, literal candidate first.

    Double letters are preserved if the span is suspect only because of its separators.
    """
    is_spaced_out = 3 * sum(map(span.count, SEPARATORS)) > len(span)
    separator_cost = SPACING if is_spaced_out else LONE_SEPARATOR_COST
    can_collapse = _REPEATED_CHARS.search(span) or not LOOKALIKES.keys().isdisjoint(
        span
    )
    for char, run in groupby(span):
        run_length = len(list(run))
        candidates = [
            DecodingCandidate(char * run_length, STRAY_SYMBOL * (char in LOOKALIKES))
        ]
        for length in range(1, min(run_length, 2) + 1):
            repeat_cost = REPETITION * (length < run_length)
            if repeat_cost and can_collapse and char.isalpha():
                candidates.append(DecodingCandidate(char * length, repeat_cost))
            for letter in LOOKALIKES.get(char, ""):
                candidates.append(
                    DecodingCandidate(letter * length, SUBSTITUTION + repeat_cost)
                )
        if char in SEPARATORS:
            candidates.append(DecodingCandidate("", separator_cost))
        yield candidates


@dataclass(frozen=True)
class Deobfuscator:
    """Decoder backed by a language model over lowercase letters and word boundaries.

    If `characters` is None, no spans are decoded. Decoding favours the `watched` words, but only
    within suspect spans that can be decoded to one.
    """

    characters: ContextTree | None
    watched: frozenset[str] = frozenset()

    def restore(self, texts: list[bytes]) -> list[str]:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        restored = []
        restore_span = cache(self._restore_span)
        for spans in split_suspect_spans(texts):
            spans[1::2] = map(restore_span, spans[1::2])
            restored.append("".join(spans))
        return restored

    def decode(self, span: str) -> str:
        """Return the span's lowest-cost decoding, using model contexts as Viterbi states."""
        paths = {b" ": (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for context, (bits, backpointer) in paths.items():
                for text, channel_bits in candidates:
                    next_context, text_bits = self.advance(context, text)
                    total_bits = bits + channel_bits + text_bits
                    if (
                        next_context not in next_paths
                        or total_bits < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_bits, (text, backpointer)
            paths = next_paths
        best = min(
            paths, key=lambda context: paths[context][0] + self.advance(context, " ")[1]
        )
        segments, backpointer = [], paths[best][1]
        while backpointer:
            text, backpointer = backpointer
            segments.append(text)
        return "".join(reversed(segments))

    def advance(self, context: bytes, text: str) -> tuple[bytes, float]:
        """Return the context after consuming `text`, and the cost of `text` in bits.

        A run of non-letters counts as one word boundary. The context extends back to the start of
        the current word while that word is still a prefix of a watched word.
        """
        bits, order = 0.0, self.characters.order
        for symbol in text.encode().translate(_TO_BOUNDARIES):
            ngram = context + symbol.to_bytes()
            if not ngram.endswith(b"  "):
                word = ngram[ngram.rfind(b" ", 0, -1) :]
                bits += self.characters.code_length(ngram) - self._savings.get(
                    word, 0.0
                )
                context = (
                    word
                    if word in self._savings and len(word) > order
                    else ngram[-order:]
                )
        return context, bits

    @cached_property
    def _savings(self) -> dict[bytes, float]:
        """Map each prefix of a space-padded watched word to its bonus (zero unless complete)."""
        words = [f" {word} ".encode() for word in self.watched]
        prefixes = {word[:end]: 0.0 for word in words for end in range(2, len(word))}
        return prefixes | dict.fromkeys(words, WATCHED_WORD_BONUS)

    def _restore_span(self, span: str) -> str:
        # Trailing punctuation and symbols, as in `word!!` and `word$$$`, do not replace letters.
        end = len(span) - _PUNCTUATION.match(span[::-1]).end()
        word = span[:end]
        is_plain = (
            word.isascii() and word.isalpha() and not _REPEATED_CHARS.search(word)
        )
        if self.characters is None or is_plain or _HEX_NUMBER.fullmatch(word):
            return span
        return self.decode(word) + span[end:]


def train_deobfuscator(
    docs: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    text_col: str = "text",
) -> Deobfuscator:
    """Train the character model on all texts, excluding spans that may be obfuscated."""
    if order < 1:
        raise ValueError("the character model needs at least one byte of context")

    def extract_plain_text(texts: list[bytes]) -> list[bytes]:
        return [
            " ".join(s[::2]).encode().translate(_TO_BOUNDARIES)
            for s in split_suspect_spans(texts)
        ]

    examples = docs.select(lit("plain"), text_col).toDF("label", "text")
    return Deobfuscator(
        train_context_trees(examples, order, max_grams, extract_plain_text).get("plain")
    )


def restore_text(
    docs: DataFrame, deobfuscator: Deobfuscator, text_col: str = "text"
) -> DataFrame:
    """Add a lowercase, deobfuscated `restored_text` column. Null text becomes an empty string."""
    return map_text_batches(
        docs,
        text_col,
        lambda texts: [deobfuscator.restore(texts)],
        "restored_text string",
    )
