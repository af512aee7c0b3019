"""Generate counterfactual sentence pairs by swapping identity terms.

A fair classifier should give both sentences in a pair similar scores.
"""

import random
import re
from collections.abc import Sequence

# Identity terms, one category per row. Terms are only swapped within their category.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("black", "white", "asian", "latino", "latina", "hispanic", "arab", "indigenous"),
    (
        "african",
        "european",
        "american",
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "canadian",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "nondisabled"),
    ("elderly", "young", "teenage"),
)

SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def build_term_pattern(terms: Sequence[Sequence[str]]) -> str:
    """Build a case-insensitive regex that matches any of the terms as a whole word."""
    return rf"(?i)\b(?:{'|'.join(re.escape(term) for category in terms for term in category)})\b"


def generate_counterfactual_pairs(
    text: str, terms: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Return an ``(original, counterfactual)`` pair for each sentence with an identity term.

    Replacements are random but seeded by the text, so the result is deterministic.
    """
    pattern = re.compile(build_term_pattern(terms))
    rng = random.Random(text)
    replacements = {
        term: [other for other in category if other != term]
        for category in terms
        for term in category
    }

    def swap_term(match: re.Match) -> str:
        return rng.choice(replacements.get(match[0].lower()) or [match[0]])

    return [
        (s, pattern.sub(swap_term, s))
        for s in SENTENCE_PATTERN.findall(text)
        if pattern.search(s)
    ]
