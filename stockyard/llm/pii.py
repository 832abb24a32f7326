"""Detect and redact personally identifiable information (PII) and secrets.

A regular expression finds candidate spans, a validator confirms them, and context words raise or lower their scores.
Spans from base recognizers are always reported. Others must meet a score threshold and not overlap a higher-priority
span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from stockyard.llm import checksums
from stockyard.llm.batches import map_texts

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
_LETTERS = regex.compile(r"\p{L}+")

# (*SKIP) does not change the matches here. It avoids retrying a long non-matching run at every position.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4 = regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}")
_DIGIT_RUN = regex.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD = regex.compile(
    r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_IBAN = regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_IPV6 = regex.compile(
    r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b"
)
_NATIONAL_PHONE = regex.compile(
    r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b"
)
_SSN = regex.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_NINE_DIGITS = regex.compile(r"\b[0-9]{9}\b")
# \K starts the match at the secret value, so that redaction preserves the key or prefix before it.
_ASSIGNED_SECRET = regex.compile(
    r"""[:=](?<=(?i:token|secret|key|password|passwd|pwd)["']? ?.) ?["']?\K[\w+/=!#$%*@~-]{8,}"""
)
_BEARER_TOKEN = regex.compile(r"Bearer \K[\w+/=~-]{16,}")
_URL_PASSWORD = regex.compile(r"://[^\s:/@]*+:\K[^\s/@]++(?=@)")
_JWT = regex.compile(r"eyJ[A-Za-z0-9_-]+(*SKIP)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_PRIVATE_KEY = regex.compile(
    r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----"
)

# Context words in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = "email mail contact kontakt courriel correo"
_IP_CONTEXT_WORDS = "ip ipv address host client login adresse dirección"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel call mobile fax telefon handy téléphone portable teléfono móvil"
)
_BANK_CONTEXT_WORDS = (
    "iban bank account routing aba transfer konto banque compte banco cuenta"
)
_SSN_CONTEXT_WORDS = "ssn social security"
_SECRET_CONTEXT_WORDS = "token secret password passwd pwd api access auth authorization credentials passwort jeton contraseña"
# Context words suggesting that a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy test version order invoice serial tracking isbn sku".split()
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    start: int
    end: int
    kind: str
    score: float
    is_base: bool


@dataclass(frozen=True)
class Recognizer:
    """A pattern and validator for one kind of PII.

    `context` lists words that raise the score. Texts that contain none of the characters in `needs` are skipped.

    With `overlapping`, the pattern is tried at every position, and a rejected match is retried without its
    trailing space-separated groups. This detects an identifier that is adjacent to another number.
    """

    kind: str
    pattern: regex.Pattern
    confirm: Callable[[str], bool]
    score: float
    context: str
    needs: str = "0123456789"
    is_base: bool = False
    overlapping: bool = False

    def find(self, text: str) -> Iterator[Span]:
        if not any(char in text for char in self.needs):
            return
        for match in self.pattern.finditer(text, overlapped=self.overlapping):
            candidate = match[0]
            while candidate and not self.confirm(candidate):
                candidate = candidate.rpartition(" ")[0] if self.overlapping else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield Span(
                    start,
                    end,
                    self.kind,
                    self._score_in_context(text, start, end),
                    self.is_base,
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
        words = set(_LETTERS.findall(context_text.lower()))
        context_sign = bool(words.intersection(self.context.split())) - bool(
            words & _NEGATIVE_CONTEXT_WORDS
        )
        return round(min(max(self.score + context_sign * _CONTEXT_WEIGHT, 0.0), 1.0), 6)


RECOGNIZERS = (
    Recognizer(
        "email", _EMAIL, bool, 0.9, _EMAIL_CONTEXT_WORDS, needs="@", is_base=True
    ),
    Recognizer("ip", _IPV4, checksums.is_ipv4, 0.7, _IP_CONTEXT_WORDS, is_base=True),
    Recognizer(
        "card",
        _DIGIT_RUN,
        checksums.is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        is_base=True,
    ),
    Recognizer(
        "phone",
        _INTERNATIONAL_PHONE,
        checksums.is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        needs="+",
        is_base=True,
    ),
    Recognizer("ip", _IPV6, checksums.is_ipv6, 0.6, _IP_CONTEXT_WORDS, needs=":"),
    Recognizer(
        "card",
        _CARD,
        checksums.is_card_number,
        0.5,
        _CARD_CONTEXT_WORDS,
        overlapping=True,
    ),
    Recognizer(
        "phone", _NATIONAL_PHONE, checksums.is_phone_number, 0.4, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban", _IBAN, checksums.is_iban, 0.8, _BANK_CONTEXT_WORDS, overlapping=True
    ),
    Recognizer(
        "routing", _NINE_DIGITS, checksums.is_routing_number, 0.3, _BANK_CONTEXT_WORDS
    ),
    Recognizer(
        "ssn", _SSN, checksums.is_social_security_number, 0.5, _SSN_CONTEXT_WORDS
    ),
    Recognizer(
        "secret",
        _ASSIGNED_SECRET,
        checksums.looks_random,
        0.5,
        _SECRET_CONTEXT_WORDS,
        needs=":=",
    ),
    Recognizer(
        "secret", _BEARER_TOKEN, checksums.looks_random, 0.6, _SECRET_CONTEXT_WORDS
    ),
    Recognizer("secret", _URL_PASSWORD, bool, 0.8, _SECRET_CONTEXT_WORDS, needs="@"),
    Recognizer(
        "secret", _JWT, checksums.is_web_token, 0.9, _SECRET_CONTEXT_WORDS, needs="J"
    ),
    Recognizer("secret", _PRIVATE_KEY, bool, 0.9, _SECRET_CONTEXT_WORDS, needs="-"),
)
PII_KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `pii_spans`, an array of (`start`, `end`, `kind`, `score`, `is_base`) structs sorted by those fields.

    Null and empty texts have no spans. Overlaps between non-base spans are resolved by highest score, then earliest
    start, then longest span. All rows are kept, including duplicates, and an existing `pii_spans` column is
    overwritten. Empty input returns no rows.
    """

    def detect_batch(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [
                *map(
                    tuple,
                    _detect_spans(
                        text.decode(errors="replace"), min_score, recognizers
                    ),
                )
            ]
            for text in texts
        ]

    return_type = "array<struct<start: int, end: int, kind: string, score: double, is_base: boolean>>"
    return docs.withColumn(
        "pii_spans", map_texts(col("text"), detect_batch, return_type)
    )


def redact(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL].

    Overlapping spans are merged and use the first span's placeholder. Null texts remain null.
    """

    def redact_text(encoded: bytes) -> str:
        text = encoded.decode(errors="replace")
        parts = []
        position = 0
        for span in _detect_spans(text, min_score, recognizers):
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        return "".join([*parts, text[position:]])

    redacted = map_texts(col("text"), lambda texts: map(redact_text, texts), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`, sorted by kind in `PII_KINDS` order and then by start."""
    kinds = lit([*PII_KINDS])
    ranked = transform(
        spans, lambda span: struct(array_position(kinds, span.kind), span.alias("span"))
    )
    return concat_ws(
        ",",
        transform(
            sort_array(ranked).span, lambda s: concat_ws(":", s.kind, s.start, s.end)
        ),
    )


def _detect_spans(
    text: str, min_score: float, recognizers: Sequence[Recognizer]
) -> list[Span]:
    candidates = [span for recognizer in recognizers for span in recognizer.find(text)]
    spans, covered = [], bytearray(len(text))
    for span in sorted(
        candidates,
        key=lambda span: (not span.is_base, -span.score, span.start, -span.end),
    ):
        if span.is_base or (
            span.score >= min_score and not any(covered[span.start : span.end])
        ):
            spans.append(span)
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans)
