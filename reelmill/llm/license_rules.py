"""Signature rules for the licence scan, loaded from ``license_rules.txt``."""

import re
from importlib.resources import files
from typing import NamedTuple


class Rule(NamedTuple):
    """A regex rule matched against lowercase words separated by single spaces."""

    # None for a rule that only suppresses other matches.
    label: str | None
    # Prefilter: every match contains one of these words, so texts without any are skipped.
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    # Confidence, from 0 to 1, that a matching text is under this licence.
    score: float
    is_base: bool = False


# The priority and score of the rules in each section.
_SECTIONS = {
    "denial": (4, 0.0),
    "identifier": (3, 1.0),
    "wording": (2, 0.95),
    "version": (1, 0.85),
    "base": (1, 0.7),
    "name": (1, 0.7),
    "hint": (0, 0.4),
}


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format described in ``license_rules.txt``, preserving their order."""
    rules, section = [], None
    for line in map(str.strip, text.splitlines()):
        if header_match := re.fullmatch(r"\[(\w+)]", line):
            section = header_match[1]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            fields = (
                None if label == "-" else label,
                tuple(keywords.split(",")),
                pattern,
            )
            rules.append(Rule(*fields, *_SECTIONS[section], is_base=section == "base"))
    return tuple(rules)


def standard_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules((files(__package__) / "license_rules.txt").read_text("utf-8"))
