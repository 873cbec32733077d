"""Detect licence notices using a positional index of their rarest tokens.

Template tokens are weighted by their inverse document frequency (IDF) in the corpus. Only the anchors, the
rarest tokens in each template's required phrases, are looked up in a text. Texts without anchors need no
further work, and no match is missed. Where the anchors occur at the same relative offsets as in the template,
the required phrases are verified and the surrounding tokens are scored.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.llm.frames import with_struct_fields
from figuremill.llm.key_counts import count_partial_keys
from figuremill.llm.licence_templates import TEMPLATES, Template
from figuremill.llm.texts import ALPHANUMERIC_RULE, TokenisedBlock, map_texts

_N_ANCHORS = 3
_CANDIDATE_BATCH_SIZE = 2048
_MATCH_SCHEMA = (
    "label string, kind string, first_word long, last_word long, score double"
)


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's token IDs and IDF weights, with the positions of its required phrases and anchors."""

    template: Template
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]
    anchors: np.ndarray


class _Match(NamedTuple):
    weight: float
    label: str
    kind: str
    first_word: int
    last_word: int
    score: float


def _encode_words(tokens: TokenisedBlock, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens.strings(), vocabulary).fill_null(-1).to_numpy()


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each token in ``vocabulary`` across all texts."""
    total_idx = len(vocabulary)

    def extract_distinct_token_ids(texts: pa.Array) -> list[np.ndarray]:
        tokens = TokenisedBlock(texts, ALPHANUMERIC_RULE)
        is_present = np.zeros((len(texts), total_idx + 1), bool)
        is_present[tokens.owners, _encode_words(tokens, vocabulary)] = is_present[
            :, total_idx
        ] = True
        return [np.nonzero(is_present)[1]]

    doc_counts = np.zeros(total_idx + 1)
    for token_id, count in (
        count_partial_keys(docs, extract_distinct_token_ids, F.lit(""))
        .groupBy("key")
        .sum("n")
        .collect()
    ):
        doc_counts[token_id] = count
    return 1 + np.log((1 + doc_counts[total_idx]) / (1 + doc_counts[:total_idx]))


def _index_template(
    template: Template, vocabulary: pa.Array, idf: np.ndarray
) -> _IndexedTemplate:
    segments = TokenisedBlock(
        pa.array(re.split(r"[\[\]]", template.wording)), ALPHANUMERIC_RULE
    )
    token_ids = _encode_words(segments, vocabulary)
    phrases = np.split(np.arange(len(token_ids)), segments.bounds[1:-1])[1::2]
    if not phrases or not all(map(len, phrases)):
        raise ValueError(f"a template of {template.label} lacks a key phrase")
    required_positions = np.concatenate(phrases)
    anchors = required_positions[
        np.argsort(-idf[token_ids[required_positions]], kind="stable")[:_N_ANCHORS]
    ]
    return _IndexedTemplate(template, token_ids, idf[token_ids], phrases, anchors)


def _find_candidate_starts(
    entry: _IndexedTemplate, postings: dict[int, np.ndarray], slop: int
) -> np.ndarray:
    """Return start positions implied by the rarest anchor, where the other anchors align within ``slop`` tokens."""
    starts, *other_starts = (
        postings.get(entry.words[anchor], np.empty(0, int)) - anchor
        for anchor in entry.anchors
    )
    for other in other_starts:
        starts = starts[
            np.searchsorted(other, starts - slop)
            < np.searchsorted(other, starts + slop, "right")
        ]
    return starts


def _verify_candidates(
    entry: _IndexedTemplate,
    starts: np.ndarray,
    tokens: TokenisedBlock,
    token_ids: np.ndarray,
    slop: int,
    min_score: float,
) -> Iterator[tuple[int, _Match]]:
    """Verify the candidates at ``starts`` and yield a ``(document index, match)`` pair for each valid one."""
    doc_indices = tokens.owners[starts + entry.anchors[0]]
    windows = starts[:, None] + np.arange(-slop, len(entry.words) + slop)
    in_bounds = (windows >= tokens.bounds[doc_indices, None]) & (
        windows < tokens.bounds[doc_indices + 1, None]
    )
    window_tokens = np.where(in_bounds, token_ids.take(windows, mode="clip"), -1)
    shifts = np.array(sorted(range(-slop, slop + 1), key=abs))
    # Mask of matching tokens, indexed by (candidate, shift, template position).
    match_mask = (
        sliding_window_view(window_tokens, len(entry.words), axis=1) == entry.words
    )[:, shifts + slop]

    is_matched = match_mask.any(axis=1)
    weights = (is_matched * entry.weights).sum(axis=1)
    scores = np.minimum(weights / entry.weights.sum(), 1)
    is_valid = scores >= min_score
    for phrase in entry.phrases:
        phrase_matches = match_mask[:, :, phrase].all(axis=2)
        is_valid &= (
            phrase_matches[:, 0]
            if entry.anchors[0] in phrase
            else phrase_matches.any(axis=1)
        )
    for i in np.flatnonzero(is_valid):
        positions = (
            starts[i]
            - tokens.bounds[doc_indices[i]]
            + np.arange(len(entry.words))
            + shifts[match_mask[i].argmax(axis=0)]
        )
        span = int(positions[is_matched[i]].min()), int(positions[is_matched[i]].max())
        yield doc_indices[i], _Match(
            weights[i], entry.template.label, entry.template.kind, *span, scores[i]
        )


def _suppress_overlapping_notices(matches: list[_Match]) -> list[tuple]:
    """Drop notices more than half covered by higher-weight ones and return the remaining matches by position."""
    selected, covered = [], set()
    for match in sorted(
        matches, key=lambda match: (-match.weight, match.label, match.first_word)
    ):
        span = range(match.first_word, match.last_word + 1)
        if match.kind == "notice":
            if 2 * len(covered.intersection(span)) > len(span):
                continue
            covered.update(span)
        selected.append(match)
    return [
        match[1:]
        for match in sorted(selected, key=lambda match: (match.first_word, match.label))
    ]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slop: int = 6,
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all matches against ``templates``, to each row.

    Texts are tokenised on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Each match has
    the template's ``label`` and ``kind``, zero-based ``first_word`` and ``last_word`` positions, and a ``score``:
    the fraction of the template's weight matched within ``slop`` tokens of the expected positions. A match must
    reach ``min_score`` and contain every required phrase exactly. Overlapping notices are resolved by highest
    weight, then by label.

    The texts are scanned twice and never shuffled. A null or empty text has no tokens and no matches. Duplicate
    rows get identical results, empty input produces empty output, and existing columns with the same names are
    overwritten.
    """
    vocabulary = (
        TokenisedBlock(
            pa.array([template.wording for template in templates]), ALPHANUMERIC_RULE
        )
        .strings()
        .unique()
    )
    idf = _compute_idf(docs, vocabulary)
    template_index = [
        _index_template(template, vocabulary, idf) for template in templates
    ]
    anchor_ids = np.concatenate(
        [entry.words[entry.anchors] for entry in template_index]
    )

    def scan_batch(texts: pa.Array) -> list:
        tokens = TokenisedBlock(texts, ALPHANUMERIC_RULE)
        token_ids = _encode_words(tokens, vocabulary)
        anchor_positions = np.flatnonzero(np.isin(token_ids, anchor_ids))
        postings = {
            token_id: anchor_positions[token_ids[anchor_positions] == token_id]
            for token_id in np.unique(token_ids[anchor_positions])
        }
        matches = [[] for _ in range(len(texts))]
        for entry in template_index:
            starts = _find_candidate_starts(entry, postings, slop)
            for offset in range(0, len(starts), _CANDIDATE_BATCH_SIZE):
                batch_starts = starts[offset : offset + _CANDIDATE_BATCH_SIZE]
                for doc_idx, match in _verify_candidates(
                    entry, batch_starts, tokens, token_ids, slop, min_score
                ):
                    matches[doc_idx].append(match)
        return [
            tokens.counts,
            [
                doc_matches and _suppress_overlapping_notices(doc_matches)
                for doc_matches in matches
            ],
        ]

    return with_struct_fields(
        docs,
        map_texts(scan_batch, f"n_words long, licences array<struct<{_MATCH_SCHEMA}>>"),
    )
