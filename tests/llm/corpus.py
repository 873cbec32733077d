"""Small test corpora. All words, languages and credentials in them are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ta", "ki", "mo", "na", "ru", "shi", "ko", "ya", "me", "to"],
    "bb": ["sch", "ber", "ung", "ein", "ü", "lich", "ge", "st", "au", "pf"],
    "cc": ["пра", "во", "сть", "ни", "ко", "ло", "жи", "де", "ры", "чу"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "12345 ... !!!",
    "One two",
    "one  TWO",
    "a b c d",
    "a b c d e",
    "a a a a a a a a a a a a",
    "no\u00a0break\u2003wide\u0085next\x1cunit\x00zero",
    "İstanbul ǅ ẞ ΟΔΟΣ \u212a ſ É é e\u0301 \u0301x",
    "数据 处理 🙂🙂 👩\u200d👩\u200d👧",
    "it's <|endoftext|> and<|startoftext|>so <|ENDOFTEXT|> 're",
    "same line\nsame line\r\nsame line\n \n \nSame line\nsame line",
    "z" * 5000,
]


def generate_prose(seed, n_words, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", ".\n"]) for word in words)


def documents(spark, rows):
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples starting with ``doc_id`` and ``text``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )


def make_edge_case_rows():
    """Return edge-case and regular rows, including a text longer than a block, a duplicate row and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 40 + 30 * seed) for seed in range(6)),
        generate_prose("long", 160_000),
    ]
    rows = [
        (doc_id, text, "aa", f"source{doc_id % 3}") for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-2],
        (None, generate_prose("no id", 70), None, None),
        (-5, generate_prose(0, 40), "aa", None),
    ]


def read_table_rows(data_dir, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
