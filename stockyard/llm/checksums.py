"""Validators that filter out false positives among candidate identifiers. Separators are ignored."""

from __future__ import annotations

import base64
import ipaddress
import math
from collections import Counter

_MIN_SECRET_ENTROPY_BITS = 28


def extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def is_card_number(text: str) -> bool:
    """Check that the text has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_iban(text: str) -> bool:
    """Check that the text has 15 to 34 characters and passes the ISO 13616 mod-97 check."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a nine-digit US bank routing number (weights 3, 7, 1, modulo 10)."""
    return (
        sum(
            int(digit) * weight
            for digit, weight in zip(text, (3, 7, 1) * 3, strict=True)
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Check that no SSN component is all zeros and that the area number is in the assignable range."""
    digits = extract_digits(text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def looks_random(text: str) -> bool:
    """Check that the text has both letters and digits and at least `_MIN_SECRET_ENTROPY_BITS` of total entropy.

    Rejects plain words and placeholders such as XXXX0000.
    """
    entropy = sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    )
    return (
        entropy >= _MIN_SECRET_ENTROPY_BITS
        and any(map(str.isdigit, text))
        and any(map(str.isalpha, text))
    )


def is_web_token(text: str) -> bool:
    """Check that the first segment decodes to a JWT header containing "alg", as required by RFC 7515."""
    header = text.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")
