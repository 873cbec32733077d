"""Brute-force reference implementations that compute the expected output of each operator."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict


def _ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))


def alphanumeric_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


class ReferencePPM:
    """Byte-level prediction by partial matching (PPM) model with per-context counts and symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for depth in range(order + 1):
                self.followers[ngram[order - depth : order]][ngram[order]] += count

    def grams(self, text):
        padded = (
            b"\xff" * self.order
            + "".join(f"{word} " for word in whitespace_tokens(text)).encode()
            + b"\xff"
        )
        return [
            padded[start : start + self.order + 1]
            for start in range(len(padded) - self.order)
        ]

    def probability(self, ngram):
        escape_prob, excluded = 1.0, set()
        for context_start in range(self.order + 1):
            if byte_counts := self.followers.get(ngram[context_start:-1]):
                total = sum(
                    n for byte, n in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                if ngram[-1] in byte_counts:
                    return escape_prob * byte_counts[ngram[-1]] / total
                escape_prob *= len(byte_counts) / total
                excluded |= byte_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )


def unigram_scores(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*whitespace_tokens(text), None]
    )
    total, scores = counts.total(), []
    for text in texts:
        frequencies = [counts[token] for token in [*whitespace_tokens(text), None]]
        score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        scores.append((len(frequencies), sum(n > 0 for n in frequencies), total, score))
    return scores


def shingles(text):
    words = whitespace_tokens(text)
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def similar_pairs(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text, *_ in rows if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b))
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets, 2)
        if not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    }


def near_duplicate_groups(rows):
    component_ids = {row[0]: row[0] for row in rows}
    pairs = similar_pairs(rows)
    while any(component_ids[a] != component_ids[b] for a, b in pairs):
        for a, b in pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (
            doc_id,
            len(shingles(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text, *_ in rows
    ]


def contamination(rows, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := alphanumeric_tokens(text):
            for ngram in word_ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    result = []
    for doc_id, text, *_ in rows:
        words = alphanumeric_tokens(text)
        hit_positions = set()
        matched_ids = set()
        for n in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


def match_licence_names(text):
    labels_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = alphanumeric_tokens(text)
    matches = [
        (start, label)
        for name, label in labels_by_name.items()
        for start, ngram in enumerate(word_ngrams(words, len(name.split())))
        if " ".join(ngram) == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_high_confidence_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": list(re.finditer("AKIA[A-Z0-9]{16,}", text or "")),
        "hex": list(re.finditer("[0-9a-f]{24,}", text or "")),
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ),
        key=lambda s: s[1],
    )
    return *map(len, matches_by_kind.values()), sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def compute_text_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if whitespace_tokens(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )
