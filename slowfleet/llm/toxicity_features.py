"""Extract dense text features for toxicity scoring.

Word-level features are computed once per distinct word in each chunk of a few megabytes, then
aggregated per document.
"""

import re
import string
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slowfleet.llm.batches import byte_sizes, sizes_to_offsets, chunk_slices
from slowfleet.scaling.python_tasks import register_pickle_by_value

# Common English insults and profanity. Other toxic terms, in any language, are learned from the labels.
INSULTS = """asshole bastard bitch bullshit cretin dickhead disgusting dumb dumbass fuck fucker fucking idiot idiotic
    imbecile jackass jerk loser moron pathetic prick scum scumbag shit slut stupid whore worthless""".split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur tu toi vous votre du dich dir dein euch tú usted ustedes".split()
# Undo filter evasion: map leetspeak characters back to letters and remove inserted separators.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL\pL|\pL[._-]\pL[._-]\pL|aaa|eee|iii|ooo|uuu"
)
REPEATED_CHARS = re.compile(r"(.)\1\1+")
OUTER_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”‘’„…"

STEM_LETTERS = 5
STEM_MARK = " "
STRONG_TERM_THRESHOLD = 0.5
NEARBY_WORDS = 4
BYTES_PER_STEP = 2 * 1024 * 1024

FEATURES = [
    "insult_density",
    "word_lexicon_density",
    "stem_lexicon_density",
    "lexicon_density",
    "strong_term_density",
    "strong_terms",
    "strongest_term",
    "second_person_density",
    "addressed_terms",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_terms",
]


def distinct_terms(text: Column) -> Column:
    """Return the distinct normalized words and stems of a non-null text. Stems end with `STEM_MARK`."""
    return _apply_word_udf(text, _Words.terms, "array<string>")


def features(text: Column, lexicon: Mapping[str, float]) -> Column:
    """Compute `FEATURES` for a non-null text, all 0 if it has no words. `lexicon` maps terms to weights in [0, 1]."""
    terms = pa.array(list(lexicon), pa.string())
    weights = np.array([*lexicon.values(), 0.0])
    return _apply_word_udf(
        text, partial(_Words.features, terms=terms, weights=weights), "array<double>"
    )


def _apply_word_udf(
    text: Column, func: Callable[["_Words"], pa.Array], return_type: str
) -> Column:
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(_Words(texts[chunk]))
                for chunk in chunk_slices(byte_sizes(texts), BYTES_PER_STEP)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


class _Words:
    """Dictionary-encoded words of a batch. For each occurrence, `owner` indexes `texts`, `code` indexes `spellings`."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        word_lists = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        self.owner = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        self.code = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

        trimmed = pc.utf8_trim(pc.utf8_lower(self.spellings), OUTER_PUNCTUATION)
        self.disguised = pc.match_substring_regex(trimmed, OBFUSCATION_PATTERN)
        deobfuscated = [
            REPEATED_CHARS.sub(r"\1", word.translate(DEOBFUSCATION_TABLE))
            for word in trimmed.filter(self.disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            trimmed, self.disguised, pa.array(deobfuscated, trimmed.type)
        )
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, STEM_LETTERS), "", STEM_MARK
        )

    def terms(self) -> pa.Array:
        vocabulary = pa.concat_arrays([self.plain, self.stems]).dictionary_encode()
        word_ids, stem_ids = np.split(vocabulary.indices.to_numpy(), 2)
        has_stem = pc.utf8_length(self.plain).to_numpy()[self.code] >= STEM_LETTERS
        text_indices = np.concatenate([self.owner, self.owner[has_stem]])
        pairs = np.sort(
            text_indices << 32
            | np.concatenate([word_ids[self.code], stem_ids[self.code[has_stem]]])
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(self.texts)))
        return pa.ListArray.from_arrays(
            offsets, vocabulary.dictionary.take(pairs & 0xFFFFFFFF)
        )

    def features(self, terms: pa.Array, weights: np.ndarray) -> pa.Array:
        word_weight, stem_weight = (
            weights[pc.index_in(forms, terms).fill_null(-1).to_numpy()]
            for forms in (self.plain, self.stems)
        )
        is_insult = np.asarray(
            pc.is_in(
                self.plain, pa.array([*INSULTS, *(f"{word}s" for word in INSULTS)])
            )
        )
        weight = np.maximum(np.maximum(word_weight, stem_weight), is_insult)
        is_strong = weight >= STRONG_TERM_THRESHOLD
        is_second_person = np.asarray(pc.is_in(self.plain, pa.array(SECOND_PERSON)))
        lengths = pc.utf8_length(self.spellings).to_numpy()
        word_counts = np.bincount(self.owner, minlength=len(self.texts))
        per_word = 1 / np.maximum(word_counts, 1)
        per_character = 1 / np.maximum(self._total(lengths), 1)
        values = {
            "insult_density": self._total(is_insult) * per_word,
            "word_lexicon_density": self._total(word_weight) * per_word,
            "stem_lexicon_density": self._total(stem_weight) * per_word,
            "lexicon_density": self._total(weight**2) * per_word,
            "strong_term_density": self._total(is_strong) * per_word,
            "strong_terms": self._total(is_strong),
            "strongest_term": self._greatest(weight),
            "second_person_density": self._total(is_second_person) * per_word,
            "addressed_terms": self._near(is_strong, is_second_person),
            "capital_rate": self._total(self._count(r"\p{Lu}")) * per_character,
            "shouted_word_rate": self._total(
                np.asarray(pc.utf8_is_upper(self.spellings)) & (lengths > 2)
            )
            * per_word,
            "punctuation_rate": self._total(self._count(r"[[:punct:]]"))
            * per_character,
            "exclamation_rate": self._total(self._count(r"[!?]")) * per_word,
            "obfuscation_rate": self._total(np.asarray(self.disguised)) * per_word,
            "obfuscated_terms": self._total(np.asarray(self.disguised) & is_strong),
        }
        matrix = np.column_stack([values[name] for name in FEATURES])
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(FEATURES)), matrix.ravel()
        )

    def _count(self, pattern: str) -> np.ndarray:
        return pc.count_substring_regex(self.spellings, pattern).to_numpy()

    def _total(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, word_values.take(self.code), len(self.texts))

    def _greatest(self, word_values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self.texts))
        np.maximum.at(max_values, self.owner, word_values.take(self.code))
        return max_values

    def _near(self, target_mask: np.ndarray, context_mask: np.ndarray) -> np.ndarray:
        """Count each text's `target_mask` words that are within `NEARBY_WORDS` of a `context_mask` word."""
        positions = np.flatnonzero(target_mask.take(self.code))
        windows = np.clip(
            positions[:, None] + np.arange(-NEARBY_WORDS, NEARBY_WORDS + 1),
            0,
            len(self.code) - 1,
        )
        matches = context_mask[self.code[windows]] & (
            self.owner[windows] == self.owner[positions, None]
        )
        return np.bincount(self.owner[positions], matches.any(axis=1), len(self.texts))


register_pickle_by_value(__name__)
