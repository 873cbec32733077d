"""Detect credentials and distinguish leaks from examples by how widely they occur in the corpus.

An example key from documentation is copied by many unrelated owners, while a real key appears only under the
owner who leaked it, possibly in many repositories. Candidates are therefore counted by distinct owner and
repository across all documents. Findings contain SHA-256 digests, never the raw values.
"""

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.llm.frames import row_key, temp_column_name, split_rare_rows
from figuremill.llm.texts import (
    OUTPUT_BATCH_ROWS,
    flat_map_texts,
    map_texts,
    sanitise_text,
)
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise


class SecretRule(NamedTuple):
    """A rule matching ``context`` followed by a value: ``prefix`` and a run of at least ``min_run`` ``characters``.

    Matches are leftmost and non-overlapping, and those with a shorter run are dropped. Matches of a ``certain``
    rule are always reported; others only if classified as live. Where no candidate matches, the search skips
    any text matching ``dead_end``. This keeps the search linear when an unbounded prefix could match again
    inside itself and repeatedly fail at the same position.
    """

    kind: str
    context: str
    prefix: str
    characters: str
    min_run: int
    certain: bool = False
    dead_end: str = ""


class SpreadThreshold(NamedTuple):
    """The minimum owner and repository counts, both required, for a value to be considered widely copied."""

    n_owners: int = 3
    n_repositories: int = 5


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "A-Za-z0-9+/_.=-",
        6,
        True,
    ),
    SecretRule("access", "", "AKIA", "A-Z0-9", 16, True),
    SecretRule("hex", "", "", "0-9a-f", 24, True),
    # Documented token prefixes of common services.
    SecretRule(
        "service",
        r"\b",
        "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza",
        "A-Za-z0-9_-",
        20,
    ),
    SecretRule(
        "jwt",
        r"\b",
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ",
        "A-Za-z0-9_.-",
        24,
        dead_end=r"\beyJ[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"\b(?i:bearer) +", "", "A-Za-z0-9+/_.=~-", 24),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
        "",
        r"A-Za-z0-9+/=\r\n",
        40,
    ),
)

_PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.0
_CANDIDATE_SCHEMA = "rule_no int, kind string, start long, value_start long, end long, digest string, looks_live boolean"


def _looks_live(value: str) -> bool:
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)


def _find_candidates(text: str, rules: Sequence[SecretRule]) -> Iterator[tuple]:
    for rule_no, rule in enumerate(rules):
        pattern = (
            f"{rule.context}(?P<value>(?:{rule.prefix})(?P<run>[{rule.characters}]+))"
        )
        for match in re.finditer(
            f"{pattern}|{rule.dead_end}" if rule.dead_end else pattern, text, re.ASCII
        ):
            if match["run"] and len(match["run"]) >= rule.min_run:
                digest = sha256(match["value"].encode()).hexdigest()
                yield rule_no, rule.kind, match.start(), *match.span(
                    "value"
                ), digest, _looks_live(match["value"])


def _may_contain_secrets(texts: pa.Array, rules: Sequence[SecretRule]) -> pa.Array:
    """Prefilter a batch with one linear-time regex search, so that most texts skip the full scan."""
    patterns = (
        f"{rule.context}(?:{rule.prefix})[{rule.characters}]{{{rule.min_run}}}"
        for rule in rules
    )
    return pc.match_substring_regex(texts, "|".join(patterns))


def find_secrets(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    rules: Sequence[SecretRule] = RULES,
    threshold: SpreadThreshold = SpreadThreshold(),
) -> DataFrame:
    """Return one row per candidate credential; ``repository_col`` and ``owner_col`` identify each text's origin.

    The columns are ``doc_id``, ``row_key``, ``rule_no``, ``kind``, the code point offsets ``start``,
    ``value_start`` and ``end`` (exclusive), the value's ``digest``, its corpus-wide ``n_repositories`` and
    ``n_owners``, a ``reported`` flag (see :class:`SecretRule`), and a ``verdict``:

    - ``example``: the value meets the ``threshold`` for being widely copied;
    - ``placeholder``: the value has low entropy or contains a placeholder keyword;
    - ``live``: any other value.

    Null and empty texts have no candidates. Null owners count as a single owner, and null repositories as a
    single repository per owner. Candidates are deduplicated across rows with the same id (including null) and
    text. Other columns are ignored, and empty input returns an empty result.
    """

    def scan_batch(texts: pa.Array) -> Iterator[list]:
        flagged_indices = np.flatnonzero(_may_contain_secrets(texts, rules))
        matches = (
            (i, *match)
            for i in flagged_indices
            for match in _find_candidates(texts[i].as_py(), rules)
        )
        return (
            list(zip(*batch, strict=True))
            for batch in itertools.batched(matches, OUTPUT_BATCH_ROWS)
        )

    ownership_columns = [
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
    ]
    keyed_docs = docs.select(
        "doc_id", row_key().alias("row_key"), *ownership_columns, "text"
    )
    candidates = materialise(flat_map_texts(keyed_docs, scan_batch, _CANDIDATE_SCHEMA))

    # Each step aggregates map-side before the shuffle, so skewed values or owners don't overload a task.
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    per_digest = per_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    widely_copied = (F.col("n_owners") >= threshold.n_owners) & (
        F.col("n_repositories") >= threshold.n_repositories
    )
    verdict = (
        F.when(widely_copied, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    always_reported = F.col("rule_no").isin(
        [rule_no for rule_no, rule in enumerate(rules) if rule.certain]
    )
    return (
        join_skewed_aggregate(
            candidates.drop("repository", "owner").distinct(), per_digest, "digest"
        )
        .withColumn("verdict", verdict)
        .withColumn("reported", always_reported | (F.col("verdict") == "live"))
        .drop("looks_live")
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["value_start"] >= cursor:
            parts += [
                text[cursor : span["value_start"]],
                "<EXAMPLE>" if span["harmless"] else "<SECRET>",
            ]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_secrets(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    rules: Sequence[SecretRule] = RULES,
    threshold: SpreadThreshold = SpreadThreshold(),
) -> DataFrame:
    """Replace each value reported by :func:`find_secrets` with ``<SECRET>`` if live, otherwise ``<EXAMPLE>``.

    Overlapping values are merged into one mask. All rows are preserved, and other texts and columns are unchanged.
    Only rows with a candidate are joined.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text_spans and _mask_spans(text, text_spans) for text, text_spans in rows],
            pa.string(),
        )

    flagged_docs, clean_docs = split_rare_rows(
        docs,
        map_texts(lambda texts: [_may_contain_secrets(texts, rules)], "found boolean")[
            "found"
        ],
    )
    reported = find_secrets(
        flagged_docs, repository_col, owner_col, rules, threshold
    ).filter("reported")
    key_col = temp_column_name()
    spans_col = temp_column_name()
    span = F.struct(
        "value_start", (F.col("verdict") != "live").alias("harmless"), "end"
    )
    spans_by_row = reported.groupBy(F.col("row_key").alias(key_col)).agg(
        F.array_sort(F.collect_list(span)).alias(spans_col)
    )
    joined = flagged_docs.join(
        materialise(spans_by_row), row_key() == F.col(key_col), "left"
    )
    return (
        joined.withColumn(
            "text", F.coalesce(mask_texts(sanitise_text(), spans_col), "text")
        )
        .drop(key_col, spans_col)
        .union(clean_docs)
    )
