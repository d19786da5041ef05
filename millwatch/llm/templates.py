"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from millwatch.llm.words import (
    normalise_words,
    hash_strings,
    text_sizes,
    window_hashes,
    dictionary_encode_words,
)

FIXED, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of length, mass, volume, time, currency and a few others. A plural "s" may follow.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph kmh
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr h day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin watt volt joule calorie
""".split()

_UNIT_FORMS = [*UNITS, *(f"{unit}s" for unit in UNITS)]
_NUMBER_PATTERN = rf"^\pN+(?:st|nd|rd|th|{'|'.join(_UNIT_FORMS)})?$"
_CAPITALISED_PATTERN = r"^\PL*\p{Lu}\p{Ll}"


class Windows(NamedTuple):
    """Window hashes and their start offsets in the flattened word array of all texts."""

    keys: np.ndarray
    starts: np.ndarray


class CanonicalWords:
    """Words of a batch of texts, normalised for case and punctuation and tagged by kind.

    The kind depends only on the word, so a question has the same template wherever it is quoted.
    """

    def __init__(self, texts: pa.Array):
        words, codes = dictionary_encode_words(texts)
        normalised = normalise_words(words)
        kind_masks = {
            NUMBER: pc.or_(
                pc.match_substring_regex(normalised, _NUMBER_PATTERN),
                pc.is_in(normalised, pa.array(NUMBER_WORDS)),
            ),
            UNIT: pc.is_in(normalised, pa.array(_UNIT_FORMS)),
            NAME: pc.match_substring_regex(words, _CAPITALISED_PATTERN),
        }
        kinds = np.select(
            [np.asarray(mask) for mask in kind_masks.values()], list(kind_masks), FIXED
        )
        hashes = hash_strings(normalised)
        codes = codes.where((text_sizes(normalised) > 0)[codes.values])
        self.kinds = kinds.astype(np.int8)[codes.values]
        self.words = Ragged(hashes[codes.values], codes.offsets)
        template_hashes = np.where(kinds == FIXED, hashes, mix64(kinds))
        self._template = Ragged(template_hashes[codes.values], codes.offsets)

    def windows(self, width: int) -> tuple[Windows, Windows]:
        """Return all verbatim windows, and template windows for those containing a placeholder.

        Verbatim windows match copies that differ in case. A window without placeholders is
        identical to its template.
        """
        verbatim = window_hashes(self.words, width)
        starts = concat_ranges(self.words.offsets[:-1], verbatim.lengths)
        cum_placeholders = lengths_to_offsets(self.kinds != FIXED)
        has_placeholder = cum_placeholders[starts + width] > cum_placeholders[starts]
        templates = window_hashes(self._template, width).values
        return Windows(verbatim.values, starts), Windows(
            templates[has_placeholder], starts[has_placeholder]
        )
