"""Detect and redact credentials in text.

Three regular expressions match secrets in known formats. Other secrets are detected statistically: one first-order
character-level Markov chain is trained on random strings and another on ordinary identifiers, and a long run of key
characters is flagged if it is clearly more likely under the first. Both chains are smoothed towards the same prior, so
a transition that is merely absent from the ordinary samples is weak evidence. The decision threshold is calibrated on
held-out samples.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import map_slices
from lakewright.llm.corpus import sanitize_text
from lakewright.llm.scratch import store

# Maps each kind of secret to (pattern, minimum secret length). The secret is the pattern's only capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"
MIN_CANDIDATE_LENGTH = 20
CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}"
ALPHABET = string.ascii_letters + string.digits + "+/_-"
# One extra state represents the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1
_STATE_OF_BYTE = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])

# Lowercase vowels and consonants, uppercase vowels and consonants, digits, and separators.
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
# Weights of the character bigram estimate, the character-class bigram estimate, and the uniform prior.
INTERPOLATION_WEIGHTS = (0.45, 0.5, 0.05)

HOLDOUT_MODULUS = 5
# Maximum false positive rate and false negative rate on the held-out samples.
MAX_FALSE_ALARMS, MAX_MISSES = 0.001, 0.01
# Bin width of the score histogram, in bits per character.
SCORE_STEP = 0.01
TRAINING_DOCUMENTS = 20_000
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Likelihood-ratio classifier that distinguishes random strings from ordinary ones.

    ``log_ratios[a * NUM_STATES + b]`` is the log2 ratio of the probability that ``b`` follows ``a`` in a random string
    to the same probability in an ordinary string.
    """

    log_ratios: np.ndarray
    min_bits: float = np.inf

    def bits_per_character(self, candidate: str) -> float:
        """Return the log-likelihood ratio of a string, normalized by its length."""
        return float(self.log_ratios[_transitions(candidate)].sum()) / max(
            len(candidate), 1
        )

    def spans(self, text: str, values_only: bool = False) -> list[tuple[str, int, int]]:
        """Return the secrets in a text as ``(kind, start, end)``, sorted by start, then in ``SECRET_PATTERNS`` order.

        An assignment's span covers the whole match including the keyword, or just the value if ``values_only`` is set.
        """
        detections = []
        is_covered = np.zeros(len(text), bool)
        for kind, match in _find_pattern_matches(text):
            detections.append((kind, *match.span(1 if values_only else 0)))
            is_covered[match.start(1) : match.end(1)] = True
        for candidate in re.finditer(CANDIDATE_PATTERN, text):
            if (
                not is_covered[candidate.start() : candidate.end()].all()
                and self.bits_per_character(candidate[0]) >= self.min_bits
            ):
                detections.append((RANDOM_KIND, *candidate.span()))
        return sorted(detections, key=lambda span: span[1])


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on ``(text, is_random)`` rows and calibrate the threshold on a 20% holdout set.

    The threshold is the highest one with a false negative rate of at most ``MAX_MISSES``, since real text is more
    varied than any sample. It is raised if the false positive rate would still exceed ``MAX_FALSE_ALARMS``. Only
    fixed-size tables are collected to the driver. Null labels are ignored, and unless the holdout set contains both
    classes, the model classifies nothing as random.
    """

    def count_transitions(batch: pa.RecordBatch) -> list:
        texts_by_label = (
            batch["text"].filter(pc.equal(batch["is_random"], label)).to_pylist()
            for label in (True, False)
        )
        counts = (
            np.bincount(_transitions(" ".join(texts)), minlength=NUM_STATES**2)
            for texts in texts_by_label
        )
        return [np.arange(NUM_STATES**2), *counts]

    labeled = store(
        samples.select(
            sanitize_text().alias("text"), F.col("is_random").cast("boolean")
        ).dropna(),
        "samples",
    )
    is_held_out = F.crc32("text") % HOLDOUT_MODULUS == 0
    partial_counts = map_slices(
        labeled.filter(~is_held_out),
        count_transitions,
        "transition bigint, random bigint, ordinary bigint",
    )
    counts = np.zeros((2, NUM_STATES**2))
    for transition, *totals in (
        partial_counts.groupBy("transition").sum("random", "ordinary").collect()
    ):
        counts[:, transition] = totals
    random_probs, ordinary_probs = map(
        _transition_probabilities, counts.reshape(2, NUM_STATES, NUM_STATES)
    )
    log_ratios = np.pad(
        np.log2(random_probs / ordinary_probs), ((0, 0), (1, 0))
    ).ravel()
    held_out = labeled.filter(is_held_out & (F.length("text") >= MIN_CANDIDATE_LENGTH))
    return RandomnessModel(
        log_ratios, _calibrate_threshold(held_out, RandomnessModel(log_ratios))
    )


def build_training_samples(
    documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Build ``(text, is_random)`` training rows from about ``training_documents`` documents of an unlabeled corpus.

    Ordinary samples are the corpus's own long runs of plain words and numbers, plus its words formatted as typical
    identifiers, paths, dates and separator lines. Random samples are digests encoded in common key alphabets.
    """
    fraction = training_documents / max(documents.count(), 1)
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0**53 < fraction
    )
    texts = store(
        documents.filter(is_sampled).select(sanitize_text().alias("text")).distinct(),
        "sample-texts",
    )

    def extract_matches(pattern: str) -> DataFrame:
        return texts.select(
            F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("text")
        )

    plain_runs = extract_matches(f"(?<![A-Za-z0-9]){CANDIDATE_PATTERN}").filter(
        ~F.col("text").rlike("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
    )
    identifiers = extract_matches(
        r"(?<!\S)[A-Za-z]++ [A-Za-z]++ [A-Za-z]++(?![0-9])"
    ).select(_format_as_identifier(F.col("text")))
    random_keys = texts.select(
        F.explode(_generate_synthetic_keys(F.col("text"))).alias("text"),
        F.lit(True).alias("is_random"),
    )
    return (
        plain_runs.union(identifiers)
        .withColumn("is_random", F.lit(False))
        .union(random_keys)
    )


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, with each span as ``(kind, start, end)`` in code points, end exclusive.

    Spans of different kinds may overlap. The model adds ``RANDOM_KIND`` spans for candidates that the known patterns do
    not cover, and never removes a pattern match. An assignment's span starts at its keyword. A null or empty text has
    no spans.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [
                model.spans(text) if text else []
                for text in _prefilter_texts(batch["text"])
            ],
        ]

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(texts, scan_batch, f"doc_id bigint, spans {SPANS_SCHEMA}")


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``, preserving all rows and columns.

    Only the value of an assignment is redacted. Null texts and texts without secrets are unchanged.
    """

    def redact_text(text: str) -> str | None:
        fragments, cursor = [], 0
        for _, start, end in model.spans(text, values_only=True):
            if start >= cursor:
                fragments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*fragments, text[cursor:]]) if fragments else None

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in _prefilter_texts(texts)],
            pa.string(),
        )

    return documents.withColumn("text", F.coalesce(redact_udf(sanitize_text()), "text"))


def _format_as_identifier(phrase: Column) -> Column:
    """Format a three-word phrase as an ordinary run of key characters. Its hash selects the style and any numbers."""

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    def hash_mod(modulus: int) -> Column:
        return F.pmod(F.xxhash64(phrase, F.lit(modulus)), modulus).cast("int")

    def synthetic_date(pattern: str, range_days: int = 15_000) -> Column:
        return F.date_format(
            F.date_from_unix_date(7_000 + hash_mod(range_days)), pattern
        )

    lower = F.lower(phrase)
    capitalized = F.initcap(phrase)
    identifier_styles = [
        join_words(phrase, "_"),
        join_words(lower, "-"),
        join_words(lower, "/"),
        join_words(F.upper(phrase), "_"),
        join_words(capitalized, ""),
        F.concat(
            F.substring_index(lower, " ", 1),
            join_words(F.substring_index(capitalized, " ", -2), ""),
        ),
        F.concat_ws("_", join_words(capitalized, ""), hash_mod(100)),
    ]
    other_styles = [
        F.concat_ws(
            "/", synthetic_date("yyyy/MM/dd"), hash_mod(10**7), join_words(lower, "-")
        ),
        F.concat_ws(
            "_",
            join_words(lower, "_"),
            synthetic_date("yyyyMMdd"),
            F.concat(F.lit("v"), hash_mod(10)),
        ),
        F.concat_ws(
            "/", synthetic_date("yyyy-MM-dd"), synthetic_date("yyyy-MM-dd", 16_000)
        ),
        F.repeat(F.lit(["---", "___", "+----", "-+-", "///"])[hash_mod(5)], 8),
    ]
    identifier, other = (
        F.elt(hash_mod(len(styles)) + 1, *styles)
        for styles in (identifier_styles, other_styles)
    )
    return F.when(hash_mod(9) > 1, identifier).otherwise(other)


def _generate_synthetic_keys(text: Column) -> Column:
    """Generate synthetic keys of 20 to 51 characters, each using a different digest of the text and alphabet."""

    def hex_digest(salt: int) -> Column:
        return F.sha2(F.concat(F.xxhash64(text), F.lit(f":{salt}")), 384)

    def base64_digest(salt: int, altchars: str = "") -> Column:
        return F.translate(F.base64(F.unhex(hex_digest(salt))), "+/", altchars)

    single_case_keys = (
        hex_digest(0),
        F.upper(hex_digest(1)),
        F.upper(base64_digest(2)),
        F.lower(base64_digest(3)),
    )
    keys = F.array(
        *single_case_keys,
        base64_digest(4),
        base64_digest(5, "+/"),
        base64_digest(6, "-_"),
    )
    return F.transform(
        keys, lambda key: F.left(key, MIN_CANDIDATE_LENGTH + F.pmod(F.hash(key), 32))
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed transition probability from each state to each character of the alphabet."""
    class_membership = np.array(
        [
            [character in char_class for char_class in CHARACTER_CLASSES]
            for character in ALPHABET
        ],
        float,
    )
    counts = counts[:, 1:]
    same_class = class_membership @ class_membership.T
    pooled = (
        np.vstack([counts[:1], same_class @ counts[1:]])
        @ same_class
        / same_class.sum(axis=0)
    )
    by_class = (pooled + 1 / len(ALPHABET)) / (pooled.sum(axis=1, keepdims=True) + 1)
    by_character = (counts + len(ALPHABET) * by_class) / (
        counts.sum(axis=1, keepdims=True) + len(ALPHABET)
    )
    return sum(
        weight * probs
        for weight, probs in zip(
            INTERPOLATION_WEIGHTS, (by_character, by_class, 1 / len(ALPHABET))
        )
    )


def _calibrate_threshold(samples: DataFrame, model: RandomnessModel) -> float:
    def score_batch(batch: pa.RecordBatch) -> list:
        bits = np.fromiter(
            map(model.bits_per_character, batch["text"].to_pylist()), float
        )
        return [batch["is_random"], np.floor(bits / SCORE_STEP) * SCORE_STEP]

    counts = (
        map_slices(samples, score_batch, "is_random boolean, bits double")
        .groupBy("is_random", "bits")
        .count()
        .collect()
    )

    def score_quantile(label: bool, q: float) -> float:
        histogram = np.array([row[1:] for row in counts if row.is_random == label])
        return (
            float(
                np.quantile(
                    histogram[:, 0], q, weights=histogram[:, 1], method="inverted_cdf"
                )
            )
            if len(histogram)
            else np.inf
        )

    return max(
        score_quantile(True, MAX_MISSES),
        score_quantile(False, 1 - MAX_FALSE_ALARMS) + SCORE_STEP,
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if a fast vectorized check finds that no pattern matches it."""
    any_pattern = "|".join(
        [CANDIDATE_PATTERN, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
    )
    matches = pc.match_substring_regex(texts, any_pattern).to_pylist()
    return (text.as_py() if matched else None for text, matched in zip(texts, matches))


def _find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        yield from (
            (kind, match)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )


def _transitions(text: str) -> np.ndarray:
    """Return the flat indices of the text's state transitions that end in a character of the alphabet."""
    states = _STATE_OF_BYTE[np.frombuffer(b" " + text.encode(), np.uint8)]
    return (states[:-1] * NUM_STATES + states[1:])[states[1:] > 0]
