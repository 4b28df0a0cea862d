"""Toxicity scoring: boosted trees over a few dense features, with isotonic calibration.

The features are the density of lexicon words, how often they occur near a second-person pronoun, and the
rates of capitals, punctuation and obfuscated words. There is no built-in list of offensive words: the lexicon
is learned from the words and prefixes associated with toxic labels, in any language.

A lexicon overfits its own training texts, so the examples are split into folds, and both the training
features and the calibration margins are computed out of fold.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from roadzones.functions.batches import column, to_list_array
from roadzones.llm import arrays
from roadzones.llm.boosting import BoostedTrees, Isotonic
from roadzones.llm.jobs import materialise_step, use_small_batches
from roadzones.llm.shingles import shingle_sets
from roadzones.llm.stored_models import StoredModel

MAX_EXAMPLES = 40_000
MAX_TERMS = 20_000
REJECT_THRESHOLD = 0.5

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're youre u ur "
    "du dich dir dein deine deinen deiner euch euer "
    "tu te toi ton ta tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()

# Digits and symbols used in place of letters, and the letters they map to.
LEETSPEAK_SUBSTITUTIONS = (b"013457@$", b"oieastas")

_NUM_FOLDS = 5
_STEM_LENGTHS = range(3, 9)
_CONTEXT_WINDOW_WORDS = 5
_TOP_K_TERMS = 3
_MINHASH_SHINGLE_WORDS = 5

# Thresholds on a term's evidence (log-likelihood ratio). Each lexicon density counts the terms at or above one.
_EVIDENCE_TIERS = (3, 8, 20, 60)
_N_FEATURES = 2 * len(_EVIDENCE_TIERS) + _TOP_K_TERMS + 10

_TRIM_CHARS = string.punctuation.replace("@", "").replace("$", "") + "«»“”„‘’¡¿…"
_OBFUSCATION_PATTERN = r"^[^0-9]*\pL[0-9@$*]{1,2}\pL[^0-9]*$|(\pL[.*_-]){3}"


class _TokenizedTexts:
    """A batch of texts split into words, dictionary-encoded so that each distinct spelling is processed once."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")
        word_lists = pc.ascii_split_whitespace(self.texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.offsets = arrays.counts_to_offsets(word_lists.value_lengths().to_numpy())
        self.spellings = encoded.dictionary
        self.spelling = encoded.indices.to_numpy()

        data, offsets = arrays.to_byte_buffers(
            pc.utf8_trim(pc.utf8_lower(self.spellings), _TRIM_CHARS)
        )
        letters = np.frombuffer(
            data.tobytes().translate(bytes.maketrans(*LEETSPEAK_SUBSTITUTIONS)),
            np.uint8,
        )
        is_separator = _character_mask(letters, ".*_-")
        offsets = offsets - np.searchsorted(np.flatnonzero(is_separator), offsets)
        self.plain = arrays.pack_binary(letters[~is_separator], offsets).cast(
            pa.string()
        )

    def terms(self) -> list[pa.Array]:
        """Return each normalised spelling as a full word, terminated by a space, and as its prefixes."""
        full_words = pc.binary_join_element_wise(self.plain, "", " ")
        return [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]

    def positions(self, spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(spelling_mask)[self.spelling])


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(
            bytes(chr(value) in characters for value in range(256))
        ),
        bool,
    )


def _count_per_row(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``. Each row of ``evidence`` is one estimate of how strongly each term indicates toxicity."""

    terms: pa.Array
    evidence: np.ndarray

    def features(
        self, texts: pa.Array, evidence_row: np.ndarray | int = -1
    ) -> np.ndarray:
        """Return a dense feature vector for each text, using the weights that ``evidence_row`` selects for it."""
        words, (data, byte_offsets) = _TokenizedTexts(texts), arrays.to_byte_buffers(
            texts
        )
        offsets = words.offsets
        n_words = np.diff(offsets).clip(1)
        n_bytes = np.diff(byte_offsets).clip(1)

        term_lookup = np.array(
            [
                pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
                for terms in words.terms()
            ]
        )
        hits = words.positions(term_lookup.max(axis=0) >= 0)
        text_idx = np.searchsorted(offsets, hits, "right") - 1
        terms = term_lookup[:, words.spelling[hits]]
        evidence = (
            self.evidence[np.broadcast_to(evidence_row, len(texts))[text_idx], terms]
            * (terms >= 0)
        ).max(axis=0)
        tier_counts = [
            _count_per_row(hits[evidence >= threshold], offsets)
            for threshold in _EVIDENCE_TIERS
        ]

        order = np.lexsort((-evidence, text_idx))
        rank = np.arange(len(hits)) - np.searchsorted(text_idx, text_idx)
        top_evidence = np.zeros((_TOP_K_TERMS + 1, len(texts)))
        top_evidence[rank.clip(max=_TOP_K_TERMS), text_idx] = evidence[order]

        pronouns = words.positions(
            pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS))
        )
        start = (hits - _CONTEXT_WINDOW_WORDS).clip(offsets[text_idx])
        end = (hits + _CONTEXT_WINDOW_WORDS + 1).clip(max=offsets[text_idx + 1])
        n_targeted = _count_per_row(
            hits[
                (np.searchsorted(pronouns, end) > np.searchsorted(pronouns, start))
                & (evidence > 0)
            ],
            offsets,
        )
        is_obfuscated = np.asarray(
            pc.match_substring_regex(words.spellings, _OBFUSCATION_PATTERN)
        )
        n_obfuscated_hits = _count_per_row(
            hits[is_obfuscated[words.spelling[hits]] & (evidence > 0)], offsets
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(words.spellings),
            pc.greater(pc.utf8_length(words.spellings), 2),
        )

        word_class_positions = (
            pronouns,
            words.positions(is_all_caps),
            words.positions(is_obfuscated),
        )
        char_classes = (string.ascii_uppercase, string.punctuation, "!?")
        # Put counts before densities so that counts win ties and long texts do not dilute the toxicity signal.
        return np.column_stack(
            [
                *top_evidence[:_TOP_K_TERMS],
                *tier_counts,
                n_targeted,
                *(count / n_words for count in tier_counts),
                n_targeted / n_words,
                n_obfuscated_hits / n_words,
                *(
                    _count_per_row(positions, offsets) / n_words
                    for positions in word_class_positions
                ),
                *(
                    _count_per_row(
                        np.flatnonzero(_character_mask(data, chars)), byte_offsets
                    )
                    / n_bytes
                    for chars in char_classes
                ),
                n_words,
            ]
        )


def _log_likelihood_ratio(
    n_toxic: np.ndarray,
    n_clean: np.ndarray,
    total_toxic: np.ndarray,
    total_clean: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood ratio of a term's texts under their own toxicity rate versus the base rate.

    The result is 0 unless the term occurs in at least two toxic texts and its rate is over halfway from the base rate to 1.
    """
    base_rate = (total_toxic + 0.5) / (total_toxic + total_clean + 1)
    term_rate = (n_toxic + 0.1) / (n_toxic + n_clean + 0.2)
    log_ratio = n_toxic * np.log(term_rate / base_rate) + n_clean * np.log(
        (1 - term_rate) / (1 - base_rate)
    )
    return np.where((n_toxic >= 2) & (term_rate > (1 + base_rate) / 2), log_ratio, 0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per ``cell``, as partial counts for each batch."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in arrays.slice_by_text_bytes(batch["text"])
    ):
        words = _TokenizedTexts(chunk["text"])
        encoded = pa.concat_arrays(words.terms()).dictionary_encode()
        word_term_ids = (
            encoded.indices.to_numpy()
            .reshape(-1, len(words.spellings))
            .T[words.spelling]
        )
        term_ids, offsets = arrays.distinct_per_row(
            word_term_ids.ravel(), words.offsets * word_term_ids.shape[1]
        )
        term_cell_ids = term_ids.astype(np.int64) * 2 * _NUM_FOLDS + np.repeat(
            chunk["cell"].to_numpy(), np.diff(offsets)
        )
        counts = np.bincount(
            term_cell_ids, minlength=len(encoded.dictionary) * 2 * _NUM_FOLDS
        ).astype(np.int32)
        yield pa.record_batch(
            [encoded.dictionary, *counts.reshape(-1, 2 * _NUM_FOLDS).T],
            ["term", *_cell_names()],
        )


def _cell_names() -> list[str]:
    """Return the column name for each cell, where a cell is a (fold, label) pair."""
    return [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit a lexicon with one evidence row per held-out fold and a final row fitted on all folds."""
    cells = _cell_names()
    counts = examples.mapInArrow(
        _count_terms, ", ".join(["term string", *(f"{cell} int" for cell in cells)])
    )
    counts = counts.groupBy("term").agg(*(F.sum(cell).alias(cell) for cell in cells))
    cell_sizes = np.array(
        examples.agg(*(count_if(col("cell") == n) for n in range(len(cells)))).first()
    )[:, None]

    n_clean, n_toxic = (sum(map(col, cells[label::2])) for label in (0, 1))
    candidates = (
        counts.filter((n_toxic >= 2) & (2 * n_toxic >= n_clean))
        .orderBy(n_clean - n_toxic, "term")
        .limit(max_terms)
        .toArrow()
    )
    term_counts = np.array([column(candidates, cell) for cell in cells])

    def sum_training_folds(per_fold: np.ndarray) -> np.ndarray:
        return np.vstack([per_fold.sum(axis=0) - per_fold, per_fold.sum(axis=0)])

    evidence = _log_likelihood_ratio(
        *(
            sum_training_folds(table[label::2])
            for table in (term_counts, cell_sizes)
            for label in (1, 0)
        )
    )
    return Lexicon(candidates["term"].combine_chunks(), evidence)


def _minhash_key(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    shingles, offsets = shingle_sets(texts, _MINHASH_SHINGLE_WORDS)
    return pa.array(
        np.append(shingles.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text, cell`` examples, dropping near-duplicates so that their rare words do not all become terms."""
    labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled_df = labelled_df.select(make_valid_utf8("text").alias("text"), "toxic")
    minhash_groups = labelled_df.withColumn(
        "family", arrow_udf(_minhash_key, "bigint")("text")
    ).groupBy("family", "toxic")
    cell = pmod("family", lit(_NUM_FOLDS)) * 2 + col("toxic")
    return materialise_step(
        minhash_groups.agg(F.max("text").alias("text")).select(
            "text", cell.cast("int").alias("cell")
        )
    )


@dataclass(frozen=True)
class ToxicityModel(StoredModel):
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Train on the full texts of at most ``max_examples`` documents, sampled from ``labels`` by id hash.

        ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``. Labels with a NULL id or a value other
        than 0 or 1 are ignored, and a document with conflicting labels is toxic. Duplicate rows count once. With
        only one class every score equals that label, and with no labels every score is 0.
        """
        use_small_batches(docs.sparkSession)
        examples = _sample_examples(
            docs, labels.select("doc_id", "toxic"), max_examples
        )
        lexicon = _fit_lexicon(examples, max_terms)

        def compute_out_of_fold_features(texts: pa.Array, cells: pa.Array) -> pa.Array:
            dense = lexicon.features(texts, cells.to_numpy() // 2)
            return to_list_array(
                pa.array(dense.ravel()), np.full(len(texts), _N_FEATURES)
            )

        dense = arrow_udf(compute_out_of_fold_features, "array<double>")("text", "cell")
        sample = examples.select("cell", dense.alias("dense")).toArrow()
        features = pc.list_flatten(sample["dense"]).to_numpy().reshape(-1, _N_FEATURES)
        order = np.lexsort([column(sample, "cell"), *features.T])
        features, (folds, targets) = features[order], np.divmod(
            column(sample, "cell")[order], 2
        )

        margins = np.zeros(len(features))
        for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
            margins[held_out] = BoostedTrees.fit(
                features[~held_out], targets[~held_out]
            ).margins(features[held_out])
        has_evidence = lexicon.evidence[-1] > 0
        pruned_lexicon = Lexicon(
            lexicon.terms.filter(has_evidence), lexicon.evidence[-1:, has_evidence]
        )
        return cls(
            pruned_lexicon,
            BoostedTrees.fit(features, targets),
            Isotonic.fit(margins, targets),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = [
            self.lexicon.features(texts[chunk_slice])
            for chunk_slice in arrays.slice_by_text_bytes(texts)
        ]
        return self.calibration(
            self.trees.margins(np.vstack([np.empty((0, _N_FEATURES)), *features]))
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is toxic.

        The score uses the full text, without truncation, and depends on no other column or row. A NULL text is
        scored as an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return arrow_udf(score_texts, "double")(make_valid_utf8(text))
