"""The dense features of a text from which its toxicity is judged, computed inside a task."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_NAMES = (
    "strongest_term",
    "strongest_word",
    "strong_terms",
    "lexicon_density",
    "strong_term_density",
    "insults",
    "insult_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_term_density",
    "words",
)

# Common English insults and profanity, which count before any label has been seen.
INSULTS = (
    "asshole bastard bitch cretin dickhead disgusting dumb dumbass fuck fucker fucking idiot idiotic idiots "
    "imbecile jerk loser losers moron moronic morons pathetic prick scum scumbag shit stupid worthless"
).split()

# Words that address the reader in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur tu toi ton tes vous votre vos "
    "du dich dir dein deine euch euer tú usted ustedes vosotros tus contigo"
).split()

# Digits and signs that are typed in place of letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL|\pL\$$|\pL\$\$$|^(\pL[.\-_*]){2,}\pL$"
)
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_EDGE_PUNCTUATION = (
    "".join(sign for sign in string.punctuation if sign not in "@$") + "¡¿«»‘’“”„…"
)
_STEM_LENGTH = 4
_STRONG_WEIGHT_THRESHOLD = 0.5


class TermWeights(NamedTuple):
    """Terms and their weights from 0 to 1: a row per term, and a column per version of the lexicon."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, tokens: pa.Array, versions: np.ndarray) -> np.ndarray:
        """Return each token's weight in the given version; an unknown token weighs 0."""
        index = (
            pc.index_in(tokens, self.terms.cast(tokens.type)).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(index >= 0)
        weights = np.zeros(len(tokens))
        weights[known] = self.weights[index[known], versions[known]]
        return weights


class Lexicon(NamedTuple):
    """The learned terms: whole words, and stems, which also catch forms that no example has."""

    words: TermWeights
    stems: TermWeights


class WordBlock:
    """The words of a block of texts, laid end to end; ``row`` is the index of each word's text.

    ``plain`` has them in lower case, without surrounding punctuation, and with spellings such as
    ``1d10t``, ``i.d.i.o.t`` and ``idiooot`` undone. Those words are marked as ``disguised``.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.utf8_split_whitespace(texts.fill_null(""))
        trimmed = pc.utf8_trim(pc.list_flatten(split), characters=_EDGE_PUNCTUATION)
        is_word = pc.not_equal(trimmed, "")
        self.row = pc.list_parent_indices(split).filter(is_word).to_numpy()
        self.written = trimmed.filter(is_word)

        lower = pc.utf8_lower(self.written)
        disguised = pc.match_substring_regex(
            lower, f"{_OBFUSCATION_PATTERN}|{_REPEATED_LETTER_PATTERN}"
        )
        undone = pa.array(
            map(_deobfuscate, lower.filter(disguised).to_pylist()), lower.type
        )
        self.disguised = _to_numpy_mask(disguised)
        self.plain = pc.replace_with_mask(lower, disguised, undone)
        self.stems = pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH)


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return a row of :data:`FEATURES` per text, each judged by its own version of the lexicon."""
    texts = texts.fill_null("")
    words = WordBlock(texts)

    def total(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.row, values, len(texts))

    def greatest(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        present = np.flatnonzero(values)
        np.maximum.at(result, words.row[present], values[present])
        return result

    n_words = total(None)
    per_word, per_character = (
        1 / np.maximum(size, 1) for size in (n_words, pc.utf8_length(texts).to_numpy())
    )
    word_weight = lexicon.words.weigh(words.plain, versions[words.row])
    weight = np.maximum(
        word_weight, lexicon.stems.weigh(words.stems, versions[words.row])
    )
    is_insult, is_second_person = (
        _is_in(words.plain, terms) for terms in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    is_shouted = _to_numpy_mask(
        pc.and_(
            pc.utf8_is_upper(words.written),
            pc.greater(pc.binary_length(words.written), 2),
        )
    )
    strong_terms = total(weight >= _STRONG_WEIGHT_THRESHOLD)
    insults = total(is_insult)
    features = {
        "strongest_term": greatest(weight),
        "strongest_word": greatest(word_weight),
        "strong_terms": strong_terms,
        "lexicon_density": total(weight) * per_word,
        "strong_term_density": strong_terms * per_word,
        "insults": insults,
        "insult_density": insults * per_word,
        "second_person_rate": total(is_second_person) * per_word,
        "second_person_proximity": greatest(
            _weight_by_pronoun_distance(
                np.maximum(weight, is_insult), is_second_person, words.row
            )
        ),
        "capital_rate": pc.count_substring_regex(texts, r"\p{Lu}").to_numpy()
        * per_character,
        "shouted_word_rate": total(is_shouted) * per_word,
        "exclamation_rate": pc.count_substring_regex(texts, "[!?]").to_numpy()
        * per_word,
        "punctuation_rate": pc.count_substring_regex(texts, "[[:punct:]]").to_numpy()
        * per_character,
        "obfuscation_rate": total(words.disguised) * per_word,
        "obfuscated_term_density": total(
            np.maximum(weight, is_insult) * words.disguised
        )
        * per_word,
        "words": n_words,
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _weight_by_pronoun_distance(
    weight: np.ndarray, is_second_person: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its distance from the nearest second-person word of the same text."""
    aimed = np.zeros(len(row))
    terms = np.flatnonzero(weight)
    targets = np.flatnonzero(is_second_person)
    if len(targets):
        following = np.searchsorted(targets, terms)
        for nearest in targets.take([following - 1, following], mode="clip"):
            closeness = (row[nearest] == row[terms]) / np.maximum(
                abs(nearest - terms), 1
            )
            aimed[terms] = np.maximum(aimed[terms], weight[terms] * closeness)
    return aimed


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))


def _is_in(tokens: pa.Array, terms: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(tokens, pa.array(terms, tokens.type)))


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
