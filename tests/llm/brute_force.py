"""Brute-force reference implementations of the corpus operators, for in-memory ``(doc_id, text)`` rows."""

import base64
import hashlib
import heapq
import math
import re
import struct
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from lakewright.llm.tokens import tokenizer_file


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@cache
def word_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


@cache
def byte_tokenizer() -> tiktoken.Encoding:
    lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def markov_probability(samples: list[str], prev_char: str, char: str) -> float:
    """Return the smoothed Markov probability of ``char`` given ``prev_char``, which is empty at the start of a run."""
    classes = (
        "",
        "aeiouy",
        "bcdfghjklmnpqrstvwxz",
        "AEIOUY",
        "BCDFGHJKLMNPQRSTVWXZ",
        "0123456789",
        "+/_-",
    )
    prev_class, char_class = (
        set(next(chars for chars in classes if c in chars)) or {""}
        for c in (prev_char, char)
    )
    bigrams = [
        pair
        for text in samples
        for run in re.findall("[A-Za-z0-9+/_-]+", text)
        for pair in zip(["", *run], run)
    ]
    after_class = [b for a, b in bigrams if a in prev_class]
    after_char = [b for a, b in bigrams if a == prev_char]
    class_prob = (
        sum(b in char_class for b in after_class) / len(char_class) + 1 / 66
    ) / (len(after_class) + 1)
    return (
        0.45 * (after_char.count(char) + 66 * class_prob) / (len(after_char) + 66)
        + 0.5 * class_prob
        + 0.05 / 66
    )


def document_statistics(text: str | None) -> list[float]:
    def classify_char(char: str) -> str:
        category = unicodedata.category(char)
        if char in "\t\n\v\f\r" or category[0] == "Z":
            return "space"
        if char in ".,;:?" or category == "Lu":
            return "upper" if category == "Lu" else "mark"
        return {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "sign")

    def log_odds(count: int, total: int) -> float:
        return math.log(
            ((count + 0.5) / (total + 1) + 0.01) / (1.01 - (count + 0.5) / (total + 1))
        )

    tokens = words(text)
    class_counts = Counter(map(classify_char, text or ""))
    n_visible = class_counts.total() - class_counts["space"]
    n_words = len(tokens)
    trigrams = {
        tuple(tokens[i : i + 3]) for i in range(max(n_words - 2, bool(n_words)))
    }
    return [
        math.log(n_words + 1),
        math.log((n_visible + 1) / (n_words + 1)),
        math.log((n_words + 1) / ((text or "").count("\n") + 1)),
        *(
            log_odds(class_counts[name], n_visible)
            for name in ("upper", "digit", "mark", "sign")
        ),
        *(
            log_odds(len(items), n_words)
            for items in (
                [word for word in tokens if len(word) <= 3],
                set(tokens),
                trigrams,
            )
        ),
    ]


def compute_posteriors(
    classes: list[np.ndarray], queries: np.ndarray, pooling: float, shrinkage: float
) -> np.ndarray:
    """Return the posterior probability of the second class, using explicitly inverted covariance matrices."""
    priors = [(len(points) + 1) / (sum(map(len, classes)) + 2) for points in classes]
    covariances = [np.cov(points.T, bias=True) for points in classes]
    log_densities = []
    for prior, points, covariance in zip(priors, classes, covariances):
        blended = (1 - pooling) * covariance + pooling * (
            priors[0] * covariances[0] + priors[1] * covariances[1]
        )
        regularized = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(blended) + 1e-3
        )
        centered = queries - points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(regularized), centered
        )
        log_densities.append(
            math.log(prior) - distances / 2 - np.linalg.slogdet(regularized)[1] / 2
        )
    return np.exp(log_densities[1] - np.logaddexp(*log_densities))


def likelihood_ratios(texts: list[str], trusted: list[bool]) -> list[float]:
    """Return the mean log-likelihood ratio of each text.

    Buckets within three standard deviations of their expected count contribute 0.
    """

    def hash_features(text: str) -> list[int]:
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words(text)]
        return [
            value % 2**17
            for value in [*hashes, *(a >> 17 ^ b for a, b in zip(hashes, hashes[1:]))]
        ]

    features = list(map(hash_features, texts))
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    trusted_counts = Counter(
        bucket
        for buckets, is_trusted in zip(features, trusted)
        if is_trusted
        for bucket in buckets
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {}
    for bucket, count in raw_counts.items():
        if abs(trusted_counts[bucket] - count * scale) > 3 * math.sqrt(
            max(trusted_counts[bucket], count * scale)
        ):
            log_ratios[bucket] = math.log(
                (trusted_counts[bucket] + 0.5) / (count * scale + 0.5)
            )
    return [
        sum(log_ratios.get(bucket, 0) for bucket in buckets) / max(len(buckets), 1)
        for buckets in features
    ]


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def near_duplicate_groups(
    documents: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [build_shingles(text) for _, text in documents]
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[a] != labels[b]
        ):
            if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_pct * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, documents):
        ids_by_label[label] |= {doc_id} - {None}
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(documents, shingle_sets, min_ids)
    ]


def without_repeats(documents: list[tuple], length: int) -> list[tuple]:
    """Remove all repeated substrings of ``length`` bytes and return ``(doc_id, n_bytes, spans, kept)`` rows."""
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(documents, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        result.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", repeat_mask)],
                deduplicated,
            )
        )
    return result


def find_maximal_repeats(
    documents: list[tuple], min_length: int
) -> dict[bytes, list[tuple]]:
    """Map each maximal repeat to its ``(doc_id, start)`` occurrences."""
    index = defaultdict(list)
    for row, (doc_id, text) in enumerate(documents):
        data = (text or "").encode()
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                index[data[start:end]].append(
                    (
                        doc_id,
                        start,
                        data[:start][-1:] or row,
                        data[end : end + 1] or row,
                    )
                )
    return {
        repeat: [entry[:2] for entry in occurrences]
        for repeat, occurrences in index.items()
        if len({entry[2] for entry in occurrences}) > 1
        and len({entry[3] for entry in occurrences}) > 1
    }


def loss_differences(
    documents: list[tuple], order: int, vocabulary: set[str], prior: float
) -> list[list[float]]:
    """Return per-token loss differences for each ``(doc_id, text, in_target)`` row, using leave-one-out models."""

    def tokenize(text: str | None) -> tuple:
        return (
            0,
            *(
                word if word in vocabulary else 2
                for word in words((text or "").lower())
            ),
            1,
        )

    def count_ngrams(row: tuple) -> Counter:
        tokens = tokenize(row[1])
        return Counter(
            tokens[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )

    def count_tokens(counts: Counter) -> int:
        return sum(
            count
            for ngram, count in counts.items()
            if len(ngram) == 1 and ngram != (0,)
        )

    def loss(counts: Counter, scale: float, total: int, ngram: tuple) -> float:
        probability = (counts[ngram[-1:]] * scale + 1) / (total + len(vocabulary) + 2)
        for n in range(2, len(ngram) + 1):
            probability = (counts[ngram[-n:]] * scale + prior * probability) / (
                counts[ngram[-n:-1]] * scale + prior
            )
        return -math.log2(probability)

    target = Counter()
    background = Counter()
    result = []
    for row in documents:
        background.update(count_ngrams(row))
        target.update(count_ngrams(row) if row[2] else ())
    for row in documents:
        loo_target, loo_background = (
            target - count_ngrams(row) if row[2] else target
        ), background - count_ngrams(row)
        total, tokens = count_tokens(loo_target), tokenize(row[1])
        scale = total / max(count_tokens(loo_background), 1)
        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        result.append(
            [
                loss(loo_target, 1, total, ngram)
                - loss(loo_background, scale, total, ngram)
                for ngram in ngrams
            ]
        )
    return result


def build_warc_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per ``(page_id, url, html)`` row."""
    sorted_pages = sorted(
        pages,
        key=lambda page: (page[2] or "", page[0] is not None, page[0] or 0),
        reverse=True,
    )
    result = []
    for payload, group in groupby(sorted_pages, lambda page: (page[2] or "").encode()):
        ids = [page[0] for page in group]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for rank, page_id in enumerate(ids):
            type_and_ref = (
                ("revisit", ids[0])
                if rank and len(payload) >= min_bytes
                else ("response", None)
            )
            result.append((page_id, len(payload), digest, *type_and_ref))
    return result


def pieces(documents: list[tuple], capacity: int) -> list[tuple]:
    """Split documents into chunks of at most ``capacity`` tokens, as ``(doc_id, piece, start, length, ids)`` rows."""
    result = []
    for doc_id, text in documents:
        ids = [*word_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            result.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return result


def count_contiguous_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in ``(sequence_id, offset, length, ...)`` rows, asserting no gaps, overlaps or overflow."""
    next_offsets = Counter()
    for sequence_id, offset, length, *_ in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def count_optimal_bins(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        candidates = (
            (*bins[:i], load + length, *bins[i + 1 :])
            for bins in states
            for i, load in enumerate((*bins, 0))
        )
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


def apply_fill_in_middle(doc_id: int | None, text: str) -> tuple:
    """Apply the fill-in-the-middle transform and return ``(n_units, form, prefix_chars, middle_chars, output)``."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    random_ints = struct.unpack(
        ">8I", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    )
    if not text or re.search("<[PSM]>", text) or random_ints[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    start, end = sorted(value % (len(tokens) + 1) for value in random_ints[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if random_ints[3] % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def repair_conversation(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return the report and repaired turns for ``(turn, role, text)`` rows, using uniform-cost search over edits."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (-math.inf if row[0] is None else row[0], *row[1:]))

    def detect_defect(i: int) -> str | None:
        if not words(turns[i][2]):
            return "blank"
        if turns[i][1:] in [previous[1:] for previous in turns[:i]]:
            return "duplicate"
        return None if words(turns[i][2])[-1][-1] in ".!?" else "truncated"

    defects = list(map(detect_defect, range(len(turns))))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])
    )
    frontier = [(0, "", "", 0, [])]
    while True:
        cost, audit, role_codes, i, result = heapq.heappop(frontier)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return (
                n_gaps,
                *map(defects.count, ("blank", "duplicate", "truncated")),
                n_illegal,
                cost,
                audit,
            ), result
        edits = [(5, None, "I", role, "") for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(frontier, (cost + 2, audit + "D", role_codes, i + 1, result))
        if i < len(turns) and defects[i] in (None, "truncated"):
            (turn, role, text), penalty = turns[i], 5 * bool(defects[i])
            edits += [
                (penalty + 1, turn, "R", new_role, text)
                for new_role in ("user", "assistant")
            ]
            edits.append((penalty, turn, "K", role, text))
        for edit_cost, turn, edit, role, text in edits:
            if role and re.fullmatch("s?(ua)*u?", next_codes := role_codes + role[0]):
                next_result = [*result, (turn, edit, role, text)]
                heapq.heappush(
                    frontier,
                    (
                        cost + edit_cost,
                        audit + edit,
                        next_codes,
                        i + (edit != "I"),
                        next_result,
                    ),
                )
