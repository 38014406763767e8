"""Dense toxicity features: lexicon hits, second-person pronoun proximity and writing style."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farecraft.llm.arrays import to_list_array, value_counts
from farecraft.llm.words import TokenizedTexts, split_on_whitespace

MILD, STRONG = 1, 2
STEM_LENGTHS = range(4, 9)
NEAR_WORDS = 5

FEATURES = (
    "strong_density",
    "hit_density",
    "strong_hits",
    "strong_word_density",
    "strong_stem_density",
    "mild_density",
    "distinct_hits",
    "second_person_rate",
    "hits_near_second_person",
    "second_person_closeness",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()

_TERMS_PER_WORD = 1 + len(STEM_LENGTHS)
_EDGE_PUNCTUATION = string.punctuation + "«»“”‘’„¿¡…"
# Map leetspeak characters to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_ELONGATED = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATED = rf"\pL[0-9@$!*#%._]+\pL|^[0-9]\pL{{3}}|\pL{{3}}[0-9]$|{_ELONGATED}"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}+")


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (``stem*``) with one tier per lexicon variant. Tier 0 means not listed."""

    terms: pa.Array
    tiers: np.ndarray

    def lookup(self, terms: pa.Array) -> np.ndarray:
        """Return one row of tiers per term, with zeros for terms not in the lexicon."""
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        return np.pad(self.tiers, ((0, 1), (0, 0)))[indices]


def _normalize_word(word: str) -> str:
    return _REPEATED_CHARS.sub(
        r"\1", _NOT_LETTERS.sub("", word.translate(_LEETSPEAK_TABLE))
    )


def _deobfuscate_words(trimmed_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated."""
    words = pc.utf8_lower(trimmed_words)
    obfuscated = pc.match_substring_regex(words, _OBFUSCATED)
    normalized = pa.array(
        map(_normalize_word, words.filter(obfuscated).to_pylist()), words.type
    )
    return (
        pc.replace_substring(
            pc.replace_with_mask(words, obfuscated, normalized), "'", ""
        ),
        obfuscated,
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Concatenate the words and their stems of each length, with nulls for words too short."""
    lengths = pc.utf8_length(words)
    terms = {1: words} | {
        n: pc.utf8_replace_slice(words, n, 2**31 - 1, "*") for n in STEM_LENGTHS
    }
    return pa.concat_arrays(
        [
            pc.if_else(pc.greater_equal(lengths, n), values, None)
            for n, values in terms.items()
        ]
    )


def term_counts(texts: pa.Array) -> list[pa.Array]:
    """Return each text's word and stem frequencies as a list of (``term``, ``uses``) structs."""
    tokens = split_on_whitespace(texts)
    words, _ = _deobfuscate_words(pc.utf8_trim(tokens.vocabulary, _EDGE_PUNCTUATION))
    terms = _extract_terms(words).dictionary_encode()
    vocab_term_ids = (
        terms.indices.fill_null(-1).to_numpy().reshape(_TERMS_PER_WORD, len(words))
    )
    term_ids = vocab_term_ids[:, tokens.ids]
    text_term_keys, counts = value_counts(
        (tokens.owners << 32 | term_ids)[term_ids >= 0]
    )
    columns = terms.dictionary.take(text_term_keys & 0xFFFFFFFF), pa.array(counts)
    sizes = np.bincount(text_term_keys >> 32, minlength=len(texts))
    return [to_list_array(sizes, pa.StructArray.from_arrays(columns, ["term", "uses"]))]


def _pronoun_proximity(
    tokens: TokenizedTexts, is_hit: np.ndarray, is_pronoun: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-text counts of hits near a second-person pronoun and inverse minimum distances."""
    hits = np.flatnonzero(is_hit)
    pronouns = np.flatnonzero(is_pronoun & ~is_hit)
    distances = np.full(len(hits), np.inf)
    if len(pronouns):
        next_idx = np.searchsorted(pronouns, hits)
        for nearest in pronouns.take(next_idx - 1, mode="clip"), pronouns.take(
            next_idx, mode="clip"
        ):
            same_text = tokens.owners[nearest] == tokens.owners[hits]
            np.minimum(
                distances, np.abs(nearest - hits), out=distances, where=same_text
            )
    closeness = np.zeros(len(tokens.counts))
    np.maximum.at(closeness, tokens.owners[hits], 1 / distances)
    return (
        np.bincount(tokens.owners[hits], distances <= NEAR_WORDS, len(closeness)),
        closeness,
    )


def dense_features(
    lexicon: Lexicon, texts: pa.Array, variants: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using its lexicon variant from ``variants``."""
    tokens = split_on_whitespace(texts)
    trimmed_words = pc.utf8_trim(tokens.vocabulary, _EDGE_PUNCTUATION)
    words, obfuscated = _deobfuscate_words(trimmed_words)
    token_variants = variants[tokens.owners]
    word_lookup, *stem_lookups = np.split(
        lexicon.lookup(_extract_terms(words)), _TERMS_PER_WORD
    )
    word_tier = word_lookup[tokens.ids, token_variants]
    stem_tier = np.max(stem_lookups, axis=0)[tokens.ids, token_variants]
    is_pronoun = tokens.spread(pc.is_in(words, pa.array(SECOND_PERSON)))
    tier = np.maximum(word_tier, stem_tier) * ~is_pronoun
    is_hit = tier > 0
    is_obfuscated_token = tokens.spread(obfuscated)

    distinct_hits, _ = value_counts(tokens.owners[is_hit] << 32 | tokens.ids[is_hit])
    hits_near_pronoun, closeness = _pronoun_proximity(tokens, is_hit, is_pronoun)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(trimmed_words), pc.greater(pc.utf8_length(trimmed_words), 1)
    )
    punct_counts = pc.subtract(
        pc.utf8_length(tokens.vocabulary), pc.utf8_length(trimmed_words)
    )
    features = {
        "strong_density": tokens.mean(tier == STRONG),
        "hit_density": tokens.mean(is_hit),
        "strong_hits": tokens.total(tier == STRONG),
        "strong_word_density": tokens.mean(word_tier == STRONG),
        "strong_stem_density": tokens.mean(stem_tier == STRONG),
        "mild_density": tokens.mean(tier == MILD),
        "distinct_hits": np.bincount(distinct_hits >> 32, minlength=len(texts)),
        "second_person_rate": tokens.mean(is_pronoun),
        "hits_near_second_person": hits_near_pronoun,
        "second_person_closeness": closeness,
        "capitals_rate": tokens.mean(tokens.spread(is_all_caps)),
        "exclamation_rate": tokens.mean(
            tokens.spread(pc.count_substring(tokens.vocabulary, "!"))
        ),
        "punctuation_rate": tokens.mean(tokens.spread(punct_counts)),
        "obfuscation_rate": tokens.mean(is_obfuscated_token),
        "obfuscated_hit_rate": tokens.mean(is_obfuscated_token & is_hit),
    }
    return np.column_stack([features[name] for name in FEATURES])
