"""Extract figures from a report's commentary and footnotes rather than its tables.

Sentences are matched against two patterns: "LABEL stood at VALUE" and "ended the quarter with VALUE LABEL".
The word adjacent to the match is the join key against the last or first word of each alias. The full alias is
then compared, allowing for one typo. This scales regardless of the number or length of the aliases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.arrays import slice_segment, bind_once, split_into_segments
from figuremill.functions.filenames import is_snapshot, report_period
from figuremill.functions.text import (
    clean_lines,
    find_all,
    normalise_value,
    collapse_whitespace,
)
from figuremill.operators.footnotes import FOOTNOTE_MARKER
from figuremill.operators.harvest import TEXT, extract_pairs, line_kind
from figuremill.operators.headings import find_company_headings, forward_fill_company
from figuremill.operators.labels import FIGURE_KEY, join_aliases
from figuremill.sources.scratch import materialise

# Patterns for values in prose, in any currency, and the suffix that tables use for each scale word.
_SCALE_SUFFIXES = {
    "thousand": "k",
    "million": "M",
    "billion": "B",
    "mn": "M",
    "bn": "B",
    "per ?cent": "%",
}
_UNIT = rf"(?: ?(?:%|(?:{'|'.join(_SCALE_SUFFIXES)}|bps|[MBkKx])\b))"
_NUMBER = r"[-+−]?(?:[A-Z]{0,2}\p{Sc}|[A-Z]{3} )?[-−]?\d++(?:,\d++)*+(?:\.\d++)?+"
_VALUE = rf"(?:\({_NUMBER}{_UNIT}?+\)|{_NUMBER}{_UNIT}?+)(?!\w)"

# Phrases that connect a label to its value, or introduce a value that precedes its label.
_STATE_VERBS = "was|were|is|are|reached|totall?ed|(?:came|amounted) to|(?:stood|stands|came in|ended|closed|remained|held) at"
_CHANGE_VERBS = "rose|grew|increased|improved|climbed|fell|declined|decreased|dropped|narrowed|widened|moved|went"
_CHANGE_PHRASE = rf"(?:{_CHANGE_VERBS}|(?:was|were|is|are) (?:up|down))(?: (?:from |by )?{_VALUE} (?:to|at)| to)"
_PERIOD_END_PHRASE = "(?:ended|closed|finished) the (?:quarter|period) (?:with|at)"
_LABEL_VALUE_CONNECTOR = (
    rf": | (?:{_PERIOD_END_PHRASE}|{_STATE_VERBS}|{_CHANGE_PHRASE}|of(?! 20\d\d\b)) "
)
_VALUE_PREFIX = rf"\b(?:{_PERIOD_END_PHRASE}|(?<=(?:ended|closed) Q[1-4] )(?:with|at)|(?:stood|stands?) at|employs?|ha(?:s|ve|d)) "
_VALUE_QUALIFIER = (
    "(?:(?:now|about|around|approximately|roughly|some|nearly) |[~≈] ?)*+"
)

# Both patterns capture the value and the rest of its clause, which may specify the period.
_COMPARISON_WORDS = "compared|against|versus|vs|up|down|from|after|ahead|behind|above|below|beat|missed|exceeded"
_REST_OF_CLAUSE = (
    rf"(?=((?:\([^()]*\)|(?! (?:and|but|while|{_COMPARISON_WORDS})\b)[^,;])*+))"
)
_LABEL_FIRST = (
    rf"(?U)(?:{_LABEL_VALUE_CONNECTOR}){_VALUE_QUALIFIER}({_VALUE}){_REST_OF_CLAUSE}"
)
_VALUE_FIRST = (
    rf"(?U){_VALUE_PREFIX}{_VALUE_QUALIFIER}({_VALUE}) (?:in |of )?(?=([^;]*))"
)

# Text allowed between a label and its verb: a period, a footnote marker or a parenthetical.
_EXPLICIT_PERIOD = r"\b(?:(?:Q[1-4]|H[12]|FY)(?: ?20\d\d| ?'?\d\d)?|(?:19|20)\d\d)\b"
_PERIOD_AFTER_LABEL = (
    r"(?i) (?:(?:for|in|during|at|as of|as at)(?: the end of)? )?"
    rf"(?:{_EXPLICIT_PERIOD}|(?:the |this )?(?:quarter|period)(?:[ -]end)?)\z"
)
_LABEL_FOOTNOTE = r"(?U)(?: ?\([^()]*\)| [-–—] \p{L}+| \d|[ *:\p{No}]|, (?:which|including|excluding) [^,]*,){1,4}\z"

# Common abbreviations in labels, and the minimum label length for fuzzy matching.
_ABBREVIATIONS = {"adjusted ": "adj. ", "average ": "avg. "}
_MIN_FUZZY_MATCH_LENGTH = 9

# Terms that refer to each of the four calendar quarters.
_QUARTER_NAMES = (
    "[Ff]irst quarter|January|February|March",
    "[Ss]econd quarter|April|May|June",
    "[Tt]hird quarter|July|August|September",
    "[Ff]ourth quarter|October|November|December|[Yy]ear.end",
)

# Terms that indicate another period or a projection, terms that indicate a change or a range rather than a
# level, and words that may follow a number with no unit.
_NON_CURRENT_TERMS = (
    r"(?i)\b(?:ago|earlier|previously|(?:last|prior|previous|next|coming|full).(?:month|quarter|period|year)"
    r"|(?:quarter|year) before|(?:start|beginning) of|opening|year.to.date|targets?|goals?|guidance|outlook"
    r"|(?:forecast|budget|expect|aim)(?:s|ed)?|projected|plan(?:s|ned)?|hopes?|if|will|would|should|could|might)\b"
)
_CHANGE_IN = r"(?i)\b(?:growth|change|increase|decrease|rise|fall|drop|decline|reduction|share) (?:in|of) \z"
_RANGE_END = rf"(?U)\A ?(?:[-–]|to) ?{_VALUE}"
_AFTER_NUMBER = r"\A(?:\z|[^ ]| (?:in|at|as|for|on|by|when|this|during|per|a|over|with|now|today|before)\b)"

_SENTENCE_END = r"(?i)(?<=[.!?])(?<!\b(?:approx|vs|no|adj|incl|excl|avg|e\.g|i\.e)\.) "
_FOOTNOTE_START = f"{FOOTNOTE_MARKER}."
_CONTINUED_LINE = rf"(?:\b(?:{_STATE_VERBS}|at|to|of|in|with|from|against|about|around|roughly|some|now)|:)\z"

_EVIDENCE_COLUMNS = ("reported_label", "value_raw", "priority", "line_no", "sentence")


def _extract_passages(lines: Column, heading_lines: Column) -> Column:
    """Extract the prose between table cells, headings and footnote markers as ``array<struct<line_no, passage>>``.

    A value on its own line is not treated as a cell if the previous line ends mid-sentence.
    """

    def is_cell(line: Column, index: Column) -> Column:
        is_continuation = F.coalesce(F.get(lines, index - 1), F.lit("")).rlike(
            _CONTINUED_LINE
        )
        return ((line_kind(line) != TEXT) & ~is_continuation) | F.array_contains(
            heading_lines, index + 1
        )

    def build_passages(cell_flags: Column) -> Column:
        segments = split_into_segments(
            lines,
            lambda line, i: (F.get(cell_flags, i) != F.get(cell_flags, i - 1))
            | line.rlike(_FOOTNOTE_START),
        )
        return F.transform(
            F.filter(segments, lambda segment: ~F.get(cell_flags, segment["offset"])),
            lambda segment: F.struct(
                (segment["offset"] + 1).alias("line_no"),
                F.array_join(slice_segment(lines, segment), " ").alias("passage"),
            ),
        )

    return bind_once(F.transform(lines, is_cell), build_passages)


def _extract_sentences(documents: DataFrame, heading_lines: Column) -> DataFrame:
    """Extract the sentences that state a figure, unwrapped, with their passage's first line number."""
    passage_array = bind_once(
        clean_lines("report_text"),
        lambda lines: _extract_passages(lines, heading_lines),
    )
    passages = documents.select("source_file", F.inline(passage_array))
    sentence = F.col("sentence")
    return (
        passages.filter(F.col("passage").rlike(r"\p{Nd}"))
        .select(
            "source_file",
            report_period("source_file").alias("period"),
            "line_no",
            F.posexplode(F.split(collapse_whitespace("passage"), _SENTENCE_END)).alias(
                "sentence_no", "sentence"
            ),
        )
        .filter(sentence.rlike(_LABEL_FIRST) | sentence.rlike(_VALUE_FIRST))
    )


def _extract_statements(sentences: DataFrame) -> DataFrame:
    """Return one row per matched value, with the text ``before`` it (earlier matches removed) and ``after`` it."""

    def find_matches(pattern: str) -> Column:
        matches = F.arrays_zip(
            find_all("sentence", pattern, 1).alias("value_raw"),
            find_all("sentence", pattern, 2).alias("after"),
        )

        def with_context(fragments: Column) -> Column:
            return F.transform(
                matches,
                lambda match, index: match.withField(
                    "label_first", F.lit(pattern == _LABEL_FIRST)
                ).withField(
                    "before", F.array_join(F.slice(fragments, 1, index + 1), "")
                ),
            )

        return bind_once(F.split("sentence", pattern), with_context)

    statements = sentences.select(
        "*", F.inline(F.concat(find_matches(_LABEL_FIRST), find_matches(_VALUE_FIRST)))
    )
    # Reject partial matches: in "was 3 weeks late" or "was $2 trillion", the number is not the whole value.
    is_complete_value = ~F.col("value_raw").rlike(r"(?U)\d\z") | F.col("after").rlike(
        _AFTER_NUMBER
    )
    return statements.filter(
        (~F.col("label_first") | is_complete_value) & ~F.col("after").rlike(_RANGE_END)
    )


def _word_adjacent_to_value(text: Column | str) -> Column:
    """Return the word of ``text`` closest to the value: the last if the label comes first, otherwise the first."""
    first_word = F.regexp_extract(text, r"(?U)\w*", 0)
    return F.when(F.col("label_first"), F.substring_index(text, " ", -1)).otherwise(
        first_word
    )


def _spelling_variants(label: Column) -> Column:
    """Return the label, its abbreviated forms, and its variants with one letter deleted or doubled.

    Substitutions are excluded because they too often produce a different label: "net sales" becomes "new sales".
    """

    def generate_typos(char: Column, index: Column) -> Column:
        typos = (
            F.overlay(label, replacement, index + 1, 1)
            for replacement in (F.lit(""), F.repeat(char, 2))
        )
        allow_typo = char.rlike(r"\p{L}") & (F.length(label) >= _MIN_FUZZY_MATCH_LENGTH)
        return F.when(allow_typo, F.array(*typos)).otherwise(F.array())

    abbreviated = (
        F.replace(label, F.lit(word), F.lit(abbreviation))
        for word, abbreviation in _ABBREVIATIONS.items()
    )
    return F.array_union(
        F.array(label, *abbreviated),
        F.flatten(F.transform(F.split(label, ""), generate_typos)),
    )


def _build_alias_variants(aliases: DataFrame) -> DataFrame:
    """Group each alias's ``spellings`` by statement pattern, length (``size``) and join key (``word``)."""
    return (
        aliases.withColumn(
            "spelling", F.explode(_spelling_variants(F.col("label_norm")))
        )
        .withColumn("label_first", F.explode(F.lit([True, False])))
        .withColumns(
            {"word": _word_adjacent_to_value("spelling"), "size": F.length("spelling")}
        )
        .groupBy(
            "label_norm", "canonical_metric", "priority", "label_first", "word", "size"
        )
        .agg(F.collect_list("spelling").alias("spellings"))
    )


def _join_aliases(statements: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join each statement to every alias matching its adjacent text, and add the context ``around`` that label."""
    label_first = F.col("label_first")
    phrase = F.col("phrase")
    subject = F.regexp_replace("before", '["“”]', "")
    undated_subject = F.regexp_replace(subject, _PERIOD_AFTER_LABEL, "")
    subject_variants = F.array_distinct(
        F.array(
            subject,
            undated_subject,
            F.regexp_replace(undated_subject, _LABEL_FOOTNOTE, ""),
        )
    )
    size = F.col("size")
    label = F.when(label_first, F.right(phrase, size)).otherwise(F.left(phrase, size))
    remainder = F.when(label_first, F.left(phrase, F.length(phrase) - size)).otherwise(
        F.substr(phrase, size + 1)
    )
    at_word_boundary = F.when(label_first, remainder.rlike(r"(?:\A| )\z")).otherwise(
        ~remainder.rlike(r"(?U)\A[\w-]")
    )
    context = F.struct(
        F.when(label_first, remainder).otherwise(F.col("before")).alias("before"),
        F.when(label_first, F.concat(F.substr(subject, F.length(phrase) + 1), "after"))
        .otherwise(F.regexp_extract(remainder, _REST_OF_CLAUSE, 1))
        .alias("after"),
    )
    return (
        statements.withColumn(
            "phrase",
            F.explode(
                F.when(label_first, subject_variants).otherwise(F.array("after"))
            ),
        )
        .withColumn("word", _word_adjacent_to_value(F.lower(phrase)))
        .join(_build_alias_variants(aliases), ["label_first", "word"])
        .filter(F.array_contains("spellings", F.lower(label)) & at_word_boundary)
        .withColumns({"reported_label": label, "around": context})
    )


def _is_about_own_quarter() -> Column:
    """Return whether a statement's clause, ignoring comparisons, mentions no other period and no projection."""
    clause_start = F.regexp_replace(
        "around.before", r"\A.*(?:;|\b(?:but|while|whereas)\b)", ""
    )
    prefix = F.regexp_replace(
        clause_start,
        r"(?i)(?:\b(?:compared|against|versus|after)|(?:up|down) from)\b[^,]*,",
        "",
    )
    clause = F.concat_ws(
        " ",
        prefix,
        F.regexp_replace("around.after", rf"\((?!{_EXPLICIT_PERIOD}\))[^()]*\)", ""),
    )
    for quarter, names in enumerate(_QUARTER_NAMES, 1):
        clause = F.regexp_replace(
            clause, rf"\b(?:{names})\b(?: \d\d?\b)?(?: of(?= 20))?", f"Q{quarter}"
        )
    other_periods = F.array_except(
        find_all(clause, _EXPLICIT_PERIOD),
        F.array("period", F.substring_index("period", " ", 1)),
    )
    return (F.size(other_periods) == 0) & ~clause.rlike(_NON_CURRENT_TERMS)


def _normalize_scale_suffix(column: str) -> Column:
    """Replace scale words with the suffixes the value parser accepts: ``$4.2 billion`` becomes ``$4.2B``."""
    normalised = F.col(column)
    for word, suffix in _SCALE_SUFFIXES.items():
        normalised = F.regexp_replace(normalised, f" ?{word}", suffix)
    return normalised


def _extract_current_figures(sentences: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extract metric values for the report's own quarter from ``sentences``, each with its ``evidence``.

    If several aliases match a value, the longest is used as its label. Ties prefer an exact spelling.
    """
    evidence = F.struct(
        "line_no",
        "sentence_no",
        "canonical_metric",
        "reported_label",
        "priority",
        "sentence",
    )
    match_score = F.struct(
        "size", F.lower("reported_label") == F.col("label_norm"), "label_norm"
    )
    return (
        _join_aliases(_extract_statements(sentences), aliases)
        .filter(_is_about_own_quarter() & ~F.col("around.before").rlike(_CHANGE_IN))
        .groupBy(
            "source_file", "period", "line_no", "sentence_no", "before", "value_raw"
        )
        .agg(F.max_by(evidence, match_score).alias("evidence"))
        .select(
            "source_file",
            "period",
            "evidence.canonical_metric",
            "line_no",
            "value_raw",
            "evidence",
        )
    )


def _keep_first_mentions(figures: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate by ``key_columns`` and value, keeping the first mention, and materialise the result."""
    return materialise(
        figures.groupBy(
            *key_columns, _normalize_scale_suffix("value_raw").alias("value_short")
        )
        .agg(
            F.min(F.col("evidence").withField("value_raw", F.col("value_raw"))).alias(
                "first"
            )
        )
        .select(
            *key_columns,
            *[f"first.{name}" for name in _EVIDENCE_COLUMNS],
            "value_short",
        )
    )


def _exclude_table_figures(
    prose_figures: DataFrame,
    table_figures: DataFrame,
    key_columns: list[str],
    is_single_company: Column,
) -> DataFrame:
    """Drop the ``prose_figures`` already covered by ``table_figures`` with the same key.

    A figure is covered if a table has the same value or, where ``is_single_company`` is true, the same
    metric under an alias of equal or better priority.
    """
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(*key_columns).alias("key")
    table_summary = table_figures.groupBy(join_key).agg(
        F.min("priority").alias("best_priority"),
        F.collect_set(normalise_value("value_raw")).alias("values"),
    )
    has_value = F.array_contains("values", normalise_value("value_short"))
    has_metric = is_single_company & (F.col("best_priority") <= F.col("priority"))
    is_in_table = F.isnotnull("values") & (has_value | has_metric)
    return (
        prose_figures.select("*", join_key)
        .join(table_summary, "key", "left")
        .filter(~is_in_table)
        .select(*prose_figures.columns)
    )


def find_prose_figures(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find figures for a report's own quarter that appear in its prose but not in its tables.

    Prior-period figures, targets and forecasts are excluded. ``value_raw`` is the original text, and ``value_short``
    is the value in table format. A metric is excluded if a table has it under an alias of equal or better priority.
    In a snapshot, that row may belong to another company, so the figure is only excluded if the value matches.
    """
    no_headings = F.array().cast("array<int>")
    prose_figures = _keep_first_mentions(
        _extract_current_figures(_extract_sentences(documents, no_headings), aliases),
        FIGURE_KEY,
    )
    table_figures = join_aliases(
        extract_pairs(documents.join(prose_figures, "source_file", "left_semi")),
        aliases,
    )
    return _exclude_table_figures(
        prose_figures, table_figures, FIGURE_KEY, ~is_snapshot("source_file")
    )


def find_commentary_figures(
    commentary: DataFrame,
    documents: DataFrame,
    aliases: DataFrame,
    company_names: DataFrame,
) -> DataFrame:
    """Find figures as :func:`find_prose_figures` does, in ``commentary`` matched to ``documents`` by file name.

    In a snapshot, a line matching one of ``company_names`` starts the commentary or table of that
    ``reported_company``, and each company's figures are compared with its own table. Otherwise the column is null.
    """
    key_columns = [*FIGURE_KEY, "reported_company"]
    company_names = materialise(company_names)
    headings = materialise(find_company_headings(commentary, company_names))
    heading_lines = headings.groupBy("source_file").agg(
        F.collect_list("line_no").alias("heading_lines")
    )
    sentences = _extract_sentences(
        commentary.join(heading_lines, "source_file", "left"),
        F.coalesce("heading_lines", F.array()),
    )
    prose_figures = _keep_first_mentions(
        forward_fill_company(_extract_current_figures(sentences, aliases), headings),
        key_columns,
    )

    reports = documents.join(prose_figures, "source_file", "left_semi")
    table_figures = forward_fill_company(
        join_aliases(extract_pairs(reports), aliases),
        find_company_headings(reports, company_names),
    )
    return _exclude_table_figures(
        prose_figures,
        table_figures,
        key_columns,
        ~is_snapshot("source_file") | F.isnotnull("reported_company"),
    )
