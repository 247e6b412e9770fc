"""Made-up addresses and numbers as people write them past simple filters, to train a tagger on."""

from __future__ import annotations

import re
import zlib

import numpy as np

AT_SIGNS = (" at ", " AT ", "(at)", " (at) ", "[at]", " [at] ", "{at}", " @ ")
DOTS = (" dot ", " DOT ", "(dot)", " (dot) ", "[dot]", " [dot] ", "[.]", "(.)", " . ")
CARD_GAPS = (".", "/", "_", "  ", " - ", " / ", ":")
PHONE_GAPS = ("/", ".", "-", " ", "_", " / ")
LETTERS = "abcdefghijklmnopqrstuvwxyz"

SPELLED_AT = re.compile(r"\s*[(\[{]\s?at\s?[)\]}]\s*|\s+(?:at|@)\s+", re.IGNORECASE)
SPELLED_DOT = re.compile(r"\s*[(\[{]\s?(?:dot|\.)\s?[)\]}]\s*|\s+(?:dot|\.)\s+", re.IGNORECASE)


def plainly(value: str) -> str:
    """The value with signs for signs that were spelled out or put in brackets."""
    return SPELLED_DOT.sub(".", SPELLED_AT.sub("@", value))


class Disguises:
    """Draws values of the kinds 0 (e-mail address), 1 (IP address), 2 (card) and 3 (phone number)."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def pick(self, choices):
        return choices[self.random.integers(len(choices))]

    def digits(self, count: int) -> str:
        return "".join(map(str, self.random.integers(0, 10, count)))

    def name(self, least: int, most: int) -> str:
        return "".join(LETTERS[i] for i in self.random.integers(0, 26, self.random.integers(least, most + 1)))

    def email(self) -> str:
        user = self.name(2, 9) + self.pick(("", "", self.digits(2), "." + self.name(2, 8), "_" + self.name(2, 8), "." + self.digits(2)))
        parts = [self.name(2, 9) + self.pick(("", "", self.digits(1))) for _ in range(self.random.integers(1, 3))] + [self.name(2, 4)]
        at = self.pick(AT_SIGNS)
        # Next to a bracketed at sign, a domain often keeps its dots.
        return user + at + self.pick((*DOTS, ".", ".") if at.strip()[0] in "([{" else DOTS).join(parts)

    def ip(self) -> str:
        return self.pick(DOTS).join(map(str, self.random.integers(0, 256, 4)))

    def card(self) -> str:
        groups = self.pick(((4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5)))
        return self.pick(CARD_GAPS).join(map(self.digits, groups))

    def phone(self) -> str:
        gap, area, rest = self.pick(PHONE_GAPS), self.digits(3), (self.digits(3), self.digits(4))
        country = str(self.random.integers(1, 99))
        return self.pick((f"({area}) {rest[0]}-{rest[1]}", gap.join(("00" + country, area, *rest)),
                          self.pick("/_").join(("+" + country, area, *rest)), self.pick("-./").join((area, *rest))))

    def decoy(self) -> str:
        """Something that looks similar and is no personal data."""
        number = self.random.integers
        date = f"{number(1900, 2100)}-{number(1, 13):02}-{number(1, 29):02}"
        return self.pick((
            date, f"{date} {number(24):02}:{number(60):02}:{number(60):02}", f"{number(1, 29)}.{number(1, 13)}.{number(1900, 2100)}",
            f"{number(10)}.{number(20)}.{number(30)}", self.digits(number(1, 12)), self.digits(16), f"{number(99)}.{self.digits(2)}",
            f"{number(1, 999)},{self.digits(3)},{self.digits(3)}", " ".join(self.digits(number(1, 4)) for _ in range(6)),
            f"978-{number(10)}-{self.digits(2)}-{self.digits(6)}-{number(10)}", self.name(2, 8) + self.digits(number(1, 5)),
            f"{self.name(2, 8)} dot {self.name(2, 8)}", f"at the dot {self.name(2, 8)}", f"(at) {self.name(2, 8)}",
            f"{self.name(2, 8)} at {self.name(2, 8)} {number(1, 99)}", f"{self.name(2, 8)} @ {number(1, 99)}", f"@{self.name(2, 9)}"))

    def value(self, kind: int) -> str:
        return (self.email, self.ip, self.card, self.phone)[kind]()


def disguised_text(text: str, spans: list[tuple[int, int, int]], added: int = 2) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with disguised values in it, and where (start, end, kind) it now holds personal data.

    Half of the given spans, which don't overlap, are replaced by disguised values. After each of
    `added` blanks come a value and a decoy in either order. The same text always gives the same result.
    """
    draw = Disguises(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    blanks = [at for at in (text.find(" ", int(place)) for place in draw.random.integers(0, len(text) + 1, added)) if at >= 0]
    edits = sorted([*spans, *((at, at, -1) for at in blanks)])
    parts, found, at, size = [], [], 0, 0

    def write(piece: str, kind: int = -1) -> None:
        nonlocal size
        if kind >= 0:
            found.append((size, size + len(piece), kind))
        parts.append(piece)
        size += len(piece)

    for start, end, kind in edits:
        if start < at:
            continue
        write(text[at:start])
        at = end
        if kind < 0:
            new = int(draw.random.integers(4))
            pieces = [(draw.value(new), new), (draw.decoy(), -1)]
            for piece in pieces if draw.random.random() < 0.5 else reversed(pieces):
                write(draw.pick((" ", " ", "\n", ": ", ", ", " (")))
                write(*piece)
        elif draw.random.random() < 0.5:
            new = int(draw.random.integers(4))
            write(draw.value(new), new)
        else:
            write(text[start:end], kind)
    write(text[at:])
    return "".join(parts), found
