"""Pure-Python reference pseudonymizer using a character scan and a list-based Feistel network."""

from __future__ import annotations

import hashlib
import re
import string
from datetime import date, datetime, timedelta

END_BOUNDARY = r"(?![A-Za-z0-9]|[.-]\d)"
FIRST_DAY = date(1900, 1, 1)

# Only the formats and countries used in the tests are covered.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": ("%Y-%m-%d", "{0:%Y-%m-%d}"),
    r"\d\d/\d\d/\d{4}": ("%m/%d/%Y", "{0:%m/%d/%Y}"),
    r"\d\d\.\d\d\.\d{4}": ("%d.%m.%Y", "{0:%d.%m.%Y}"),
    r"[A-Z][a-z]+ \d\d?, \d{4}": ("%B %d, %Y", "{0:%B} {0.day}, {0.year}"),
}
NATIONAL_DIGITS = {"33": 9, "44": 10, "45": 8, "351": 9}
IBAN_LENGTHS = {"BE": 16, "DE": 22, "ES": 24, "FR": 27, "GB": 22}


def luhn_check_digit(payload):
    doubled = (
        int(digit) << (pos + 1) % 2 for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(term, 10)) for term in doubled) % 10)


def make_iban(country, account):
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def apply_layout(layout, characters):
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in layout)


class ReferencePseudonymizer:
    """Replace PII in text with deterministic, keyed pseudonyms.

    The method for each PII type takes the text before and after the scan position and returns
    ``(original, replacement)``, or None if there is no match.
    """

    def __init__(self, key):
        self.hashed_key = hashlib.sha256(key.encode()).hexdigest()

    def __call__(self, text):
        kinds = "email secret access_key iban date ssn ip_address card phone".split()
        pos, output, detected = 0, [], []
        while pos < len(text):
            context = text[max(pos - 2, 0) : pos].rjust(2), text[pos:]
            attempts = ((kind, getattr(self, kind)(*context)) for kind in kinds)
            kind, (old, new) = next(
                (pair for pair in attempts if pair[1]), (None, [text[pos]] * 2)
            )
            pos += len(old)
            output.append(new)
            detected += [kind] * bool(kind)
        return "".join(output), len(detected), detected

    def digits(self, digits, radices, tweak):
        def digest(*parts):
            text = "|".join(map(str, (self.hashed_key, *parts)))
            return hashlib.sha256(text.encode()).hexdigest()

        state = list(digits)
        for round_num in range(1, 11):
            seed = digest(tweak, len(state), round_num, state[(round_num + 1) % 2 :: 2])
            for pos in range(round_num % 2, len(state), 2):
                state[pos] = (state[pos] + int(digest(seed, pos)[:15], 16)) % radices[
                    pos
                ]
        return state

    def characters(self, text, tweak):
        charsets = string.digits, string.ascii_uppercase, string.ascii_lowercase
        alphabets = [
            next((chars for chars in charsets if char in chars), char) for char in text
        ]
        encrypted = self.digits(
            map(str.index, alphabets, text), list(map(len, alphabets)), tweak
        )
        return "".join(alphabet[digit] for alphabet, digit in zip(alphabets, encrypted))

    def email(self, before, after):
        if match := re.match(r"(\w[-\w.%+]*)@((?:[-A-Za-z\d]+\.)+[A-Za-z]{2,})", after):
            return match[0], f"{self.characters(match[1], match[2].lower())}@{match[2]}"

    def secret(self, before, after):
        key_pattern = r"(?:password|token|secret|(?:api|secret)_key)\"? *[=:] *"
        match = re.match(
            rf"({key_pattern})(\"[^\"\n]*\"|\S*[^\W_])", after, re.IGNORECASE
        )
        is_prose = re.match(r"(?i)(secret|token): *[a-z][a-z'-]*[^\w\s]*(\s|\Z)", after)
        if match and not (is_prose and re.match(r"[^\w-]", before[1])):
            prefix, value, suffix = re.fullmatch(
                r"([\W_]*)(.*[^\W_])(.*)", match[2]
            ).groups()
            return (
                match[0],
                match[1] + prefix + self.characters(value, "secret") + suffix,
            )

    def access_key(self, before, after):
        match = re.match(r"(A[KS]IA)([A-Z\d]{16})(?![A-Za-z\d])", after)
        if match and not before[1].isalnum():
            return match[0], match[1] + self.characters(match[2], "access key")

    def iban(self, before, after):
        if before[1].isalnum() or after[:2] not in IBAN_LENGTHS:
            return None
        if match := re.match(rf"( ?[A-Z\d]){{{IBAN_LENGTHS[after[:2]]}}}", after):
            old, compact = match[0], match[0].replace(" ", "")
            if make_iban(compact[:2], compact[4:]) == compact:
                return old, apply_layout(
                    old, make_iban(compact[:2], self.characters(compact[4:], "iban"))
                )

    def date(self, before, after):
        for pattern, (input_format, output_format) in DATE_FORMATS.items():
            if not before[1].isalnum() and (
                match := re.match(rf"{pattern}(?!\d)", after)
            ):
                try:
                    day = (
                        datetime.strptime(match[0], input_format).date() - FIRST_DAY
                    ).days
                except ValueError:
                    return None
                if 0 <= day < 17 * 4297:
                    low, high = self.digits([day % 17, day // 17], [17, 4297], "date")
                    return match[0], output_format.format(
                        FIRST_DAY + timedelta(low + 17 * high)
                    )

    def ssn(self, before, after):
        if match := self.number(r"(\d{3})-(\d\d)-(\d{4})", before, after):
            valid_areas = [area for area in range(1, 900) if area != 666]
            area, group, serial = map(int, match.groups())
            if area in valid_areas and group and serial:
                indices = [valid_areas.index(area), group - 1, serial - 1]
                area, group, serial = self.digits(
                    indices, [len(valid_areas), 99, 9999], "ssn"
                )
                return (
                    match[0],
                    f"{valid_areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}",
                )

    def ip_address(self, before, after):
        match = re.match(r"\d{1,3}(\.\d{1,3}){3}(?![A-Za-z\d]|\.\d)", after)
        if match and not re.search(r"([A-Za-z\d]|\d\.)\Z", before):
            octets = list(map(int, match[0].split(".")))
            if max(octets) < 256:
                return match[0], ".".join(
                    map(str, self.digits(octets, [256] * 4, "ip address"))
                )

    def card(self, before, after):
        match = self.number(r"\d{13,19}|\d{4}([ -]\d{4}){3}", before, after)
        skip_first_group = (
            re.match(r"\d{4}([ -]\d{4}){4}", after) and not "21" <= after < "7"
        )
        if match and not skip_first_group:
            digits = re.sub(r"\D", "", match[0])
            if luhn_check_digit(digits[:-1]) == digits[-1]:
                payload = digits[0] + self.characters(digits[1:-1], "card")
                return match[0], apply_layout(
                    match[0], payload + luhn_check_digit(payload)
                )

    def phone(self, before, after):
        patterns = {
            "": r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            "1": r"\+1( \d{3}){3}\d",
        }
        for code, min_digits in NATIONAL_DIGITS.items():
            patterns[code] = rf"\+{code}([ .()-]{{0,2}}\d){{{min_digits},12}}?"
        for code, pattern in patterns.items():
            if match := self.number(pattern, before, after):
                national = re.sub(r"\D", "", match[0]).removeprefix(code)
                return match[0], apply_layout(
                    match[0], code + self.characters(national, "phone")
                )

    def number(self, pattern, before, after):
        if not re.search(r"([A-Za-z\d]|\d[.-])\Z", before):
            return re.match(f"(?:{pattern}){END_BOUNDARY}", after)
