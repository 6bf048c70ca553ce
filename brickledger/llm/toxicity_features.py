"""Dense features of abusive writing, and the lexicon that is learned for them."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from brickledger.llm.arrays import (
    as_numpy,
    distinct,
    list_array,
    lengths_to_parent_indices,
    segment_sums,
)
from brickledger.llm.tasks import (
    prepare_workers,
    make_sliced_udf,
    iter_slices,
    sanitize_text,
)
from brickledger.llm.training import NUM_FOLDS, compute_positive_rate
from brickledger.llm.words import Words, tokenize

# Common insults in English, German, French and Spanish; the labels supply a corpus's own.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass filthy freak fuck fucking idiot "
    "idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly "
    "worthless "
    "abschaum arschloch depp dumm dummkopf trottel vollidiot widerlich "
    "abruti connard crétin débile imbécile minable ordure salaud "
    "asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil"
).split()
# Second-person pronouns of the same languages, but for German "du", which is a French article.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur "
    "dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()
# Signs that stand in for letters in disguised words.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "._-")

CONTEXT_WINDOW_WORDS = 5
# Words that begin with the same few letters also count as one term, which covers inflections.
STEM_LENGTH = 5
MAX_TERMS = 20_000
# Learned terms are counted at each of these strengths, so that the trees decide whom to trust.
STRENGTH_THRESHOLDS = (0.2, 0.45, 0.75)

FEATURE_NAMES = (
    "log_words",
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("insult", "weak_term", "medium_term", "strong_term")
        for measure in ("density", "variety")
    ),
    "second_person_rate",
    "addressed_insult_rate",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_SEPARATORS = ",;:()[]{}\"'/"
_EDGE_PUNCTUATION = "!#%&*+-.<=>?\\^_`|~¡¿«»“”‘’…"
_OBFUSCATED_PATTERN = r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL|^(\pL[._-]){2,}\pL$"
_MAX_OBFUSCATED_LENGTH = 30
_WILSON_Z = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Terms that mark toxic texts, with strengths from 0 (no sign) to 1 (a certain one).

    ``strengths`` has a column per fold, learned without that fold, and a last one learned from
    all rows. A training text is described by its fold's column, so it cannot vouch for itself.
    """

    terms: pa.StringArray
    strengths: np.ndarray


def learn_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """The ``max_terms`` terms whose texts are most surely toxic more often than texts at large.

    A term's strength is how far the Wilson lower bound of its toxic share lies above the base rate.
    """
    prepare_workers(sample.sparkSession)
    base_rate = min(compute_positive_rate(sample), 0.99)
    cells = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]
    clean, toxic = (
        expr(" + ".join(some)) for some in (cells[:NUM_FOLDS], cells[NUM_FOLDS:])
    )
    terms = (
        sample.select("text", "fold", "label")
        .mapInArrow(
            lambda batches: _count_terms(batches, cells),
            ", ".join(["term string", *(f"{cell} long" for cell in cells)]),
        )
        .groupBy("term")
        .agg(*[F.sum(cell).alias(cell) for cell in cells])
        .filter(toxic > 1)
        .orderBy(_wilson_lower_bound(toxic, clean + toxic).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = np.column_stack([as_numpy(terms[cell]) for cell in cells]).reshape(
        -1, 2, NUM_FOLDS
    )
    others = counts.sum(axis=2, keepdims=True) - np.pad(
        counts, [(0, 0), (0, 0), (0, 1)]
    )
    bounds = _wilson_lower_bound(others[:, 1], np.maximum(others.sum(axis=1), 1))
    return Lexicon(
        terms["term"].combine_chunks(), (bounds - base_rate) / (1 - base_rate)
    )


def _wilson_lower_bound(hits, trials):
    """A lower confidence bound of the rate of hits, for columns and arrays alike."""
    spread = (hits * (trials - hits) / trials + _WILSON_Z**2 / 4) ** 0.5
    return (hits + _WILSON_Z**2 / 2 - _WILSON_Z * spread) / (trials + _WILSON_Z**2)


def toxicity_features(
    docs: DataFrame, lexicon: Lexicon, fold: Column | None = None
) -> Column:
    """The ``FEATURES`` of each text as an array. Training rows give their ``fold``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    describe = make_sliced_udf(
        docs.sparkSession,
        lambda *columns: _compute_features(shared.value, *columns),
        "array<double>",
    )
    return describe(sanitize_text(), lit(NUM_FOLDS) if fold is None else fold)


def _normalize_terms(words: Words) -> tuple[Words, np.ndarray]:
    """The words in lower case, bare and undisguised; and which spellings were disguised."""
    bare = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)
    bare = pc.utf8_rtrim(bare, _EDGE_PUNCTUATION + "$")
    disguised = pc.and_(
        pc.match_substring_regex(bare, _OBFUSCATED_PATTERN),
        pc.less_equal(pc.binary_length(bare), _MAX_OBFUSCATED_LENGTH),
    )
    plain = [
        word.translate(LEETSPEAK_TRANSLATION)
        for word in bare.filter(disguised).to_pylist()
    ]
    plain = [re.sub(r"(.)\1{2,}", r"\1", word) for word in plain]
    terms = pc.replace_with_mask(
        bare, disguised, pa.array(plain, pa.string())
    ).dictionary_encode()
    codes = as_numpy(terms.indices)[words.codes]
    return Words(terms.dictionary, codes, words.counts), as_numpy(disguised)


def _stem_terms(terms: Words) -> Words:
    beginnings = pc.utf8_slice_codeunits(terms.vocabulary, 0, STEM_LENGTH)
    stems = pc.binary_join_element_wise(beginnings, "*", "").dictionary_encode()
    return Words(stems.dictionary, as_numpy(stems.indices)[terms.codes], terms.counts)


def _count_terms(
    batches: Iterator[pa.RecordBatch], cells: list[str]
) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label and fold a term occurs, slice by slice."""
    for rows in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        terms, _ = _normalize_terms(tokenize(rows["text"], _SEPARATORS))
        text_cells = as_numpy(rows["label"]).astype(np.int64) * NUM_FOLDS + as_numpy(
            rows["fold"]
        )
        for form in (terms, _stem_terms(terms)):
            owners, codes = np.divmod(
                distinct(lengths_to_parent_indices(form.counts) << 32 | form.codes),
                1 << 32,
            )
            counts = np.zeros((len(cells), len(form.vocabulary)), np.int64)
            np.add.at(counts, (text_cells[owners], codes), 1)
            yield pa.record_batch([form.vocabulary, *counts], ["term", *cells])


def _compute_features(
    lexicon: Lexicon, texts: pa.Array, folds: pa.Array
) -> pa.ListArray:
    words = tokenize(texts, _SEPARATORS)
    terms, disguised = _normalize_terms(words)
    owners = lengths_to_parent_indices(words.counts)

    def among(listed: list[str]) -> np.ndarray:
        return as_numpy(pc.is_in(terms.vocabulary, pa.array(listed)))[terms.codes]

    def rate(marked: np.ndarray) -> np.ndarray:
        return segment_sums(marked, words.counts) / np.maximum(words.counts, 1)

    def variety(marked: np.ndarray) -> np.ndarray:
        found = distinct(owners[marked] << 32 | terms.codes[marked])
        return np.bincount(found >> 32, minlength=len(texts))

    strengths = np.zeros(len(owners))
    for form in (terms, _stem_terms(terms)):
        entries = as_numpy(pc.index_in(form.vocabulary, lexicon.terms).fill_null(-1))[
            form.codes
        ]
        known = np.flatnonzero(entries >= 0)
        listed = lexicon.strengths[entries[known], as_numpy(folds)[owners[known]]]
        strengths[known] = np.maximum(strengths[known], listed)
    insults = among(INSULTS)
    addressed = among(SECOND_PERSON_PRONOUNS)
    weak, medium, strong = (
        insults | (strengths >= least) for least in STRENGTH_THRESHOLDS
    )
    columns = [
        np.log1p(words.counts),
        *(
            measure(hits)
            for hits in (insults, weak, medium, strong)
            for measure in (rate, variety)
        ),
        rate(addressed),
        rate(medium & _is_near_marked_word(addressed, owners)),
        rate(words.matching(r"\p{Lu}{2}")[words.codes]),
        rate(words.matching(r"[!?]")[words.codes]),
        rate(disguised[words.codes]),
    ]
    return list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )


def _is_near_marked_word(marked: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The words within ``NEARBY_WORDS`` of a marked word of the same text."""
    places = np.flatnonzero(marked)
    near = np.zeros_like(marked)
    for step in range(-CONTEXT_WINDOW_WORDS, CONTEXT_WINDOW_WORDS + 1):
        neighbours = np.clip(places + step, 0, len(marked) - 1)
        near[neighbours[owners[neighbours] == owners[places]]] = True
    return near
