"""Convert texts to templates that replace numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix_hash, lookup_indices, ranges, is_run_start
from tillhouse.llm.texts import fold_case, hash_words, split_at_punctuation, text_bytes

WORD, NUMBER, NAME, UNIT, NEVER_NAME = range(5)

# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a trailing "s".
UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre mm cm m km
    inch inches foot feet ft yard mile mph kph acre hectare
    milligram gram kilogram mg g kg ounce oz pound lb ton tonne
    milliliter liter millilitre litre ml l cup pint quart gallon
    second minute hour day week month year sec min hr
    cent dollar euro yen rupee peso usd eur percent degree watt volt calorie
""".split()

# Common sentence-initial words, which are never treated as names even when capitalised.
SENTENCE_OPENERS = """
    a an the this that these those each every all some there here
    i you he she it we they my your his her its our their
    what which who whom whose when where why how
    if and but or so then after before while since because
    in on at by for from of to with as
    is are was were do does did can will would
    find calculate compute solve give given let suppose
""".split()

KIND_OF_WORD = {
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **{unit + suffix: UNIT for unit in UNITS for suffix in ("", "s")},
    **dict.fromkeys(SENTENCE_OPENERS, NEVER_NAME),
}


class Tokens(NamedTuple):
    """Concatenated tokens for a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``symbol`` is the hash of a word or of a placeholder's type. ``slot`` is the hash of the value
    that a placeholder replaces, or 0 for a word.
    """

    symbol: np.ndarray
    slot: np.ndarray
    offsets: np.ndarray


def _hash_word_list(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return hash_words(data, split_at_punctuation(data, offsets))


KNOWN_WORD_HASHES = _hash_word_list(list(KIND_OF_WORD))
KNOWN_WORD_KINDS = np.array([*KIND_OF_WORD.values(), WORD], np.uint8)


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the case-folded literal tokens and the template tokens with placeholders.

    A number starts with a digit or is spelled out, a unit is listed in ``UNITS``, and a name is any
    other capitalised word not in ``SENTENCE_OPENERS``. Consecutive placeholders of the same type
    are merged, so "1,250.5" and "Mary Ann" each fill one slot.
    """
    data, offsets = text_bytes(texts)
    folded = fold_case(data)
    words = split_at_punctuation(data, offsets)
    hashes = hash_words(folded, words)
    case_changed = np.append(data != folded, False)
    first_byte = data[words.starts]
    is_capitalised = case_changed[words.starts] | (
        case_changed[words.starts + 1] & (first_byte > 0x7F)
    )

    kind = KNOWN_WORD_KINDS[lookup_indices(hashes, KNOWN_WORD_HASHES)]
    kind[(kind == WORD) & is_capitalised] = NAME
    kind[kind == NEVER_NAME] = WORD
    kind[(first_byte >= ord("0")) & (first_byte <= ord("9"))] = NUMBER

    is_token_start = np.append(is_run_start(kind) | (kind == WORD), True)
    is_token_start[words.offsets] = True
    bounds = np.flatnonzero(is_token_start)
    token_starts = bounds[:-1]
    value_hashes = np.add.reduceat(
        mix_hash(hashes + ranges(0, np.diff(bounds)).view(np.uint64)), token_starts
    )
    is_slot = kind[token_starts] != WORD
    template = Tokens(
        np.where(is_slot, mix_hash(kind[token_starts]), hashes[token_starts]),
        np.where(is_slot, value_hashes | 1, 0).view(np.int64),
        np.searchsorted(token_starts, words.offsets),
    )
    return Tokens(hashes, np.zeros(len(hashes), np.int64), words.offsets), template
