"""Small test corpora. All texts, URLs and labels in these tests are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "size",
        "kept",
        "rejected",
        "score",
        "shard",
        "slot",
        "position",
        "weight",
        "node",
        "block",
    ),
    *(
        "n_words",
        "distance",
        "length",
        "offset",
        "wanted",
        "present",
        "col",
        "fingerprint",
        "_part",
        "_slice",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(rng, num_words, vocabulary=3000):
    """Generate random text from synthetic words, 40 per line."""
    words = [make_word(rng.randrange(vocabulary)) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + 40]) for start in range(0, num_words, 40)
    )


def make_word(number):
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return "".join(
        syllables[number // 45**position % 45]
        for position in range(2 + (number >= 45**2))
    )


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    ).repartition(3)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def _make_edge_case_rows():
    rng = random.Random(1)
    regular_texts, duplicate_row_texts, shared_texts = (
        [generate_text(rng, rng.randint(60, 200)) for _ in range(count)]
        for count in (12, 1, 1)
    )
    return [
        *(
            (doc_id, text, "en", "ab"[doc_id % 2])
            for doc_id, text in enumerate(regular_texts)
        ),
        (20, None, None, None),
        (21, "", "en", "a"),
        (22, " \t\r\n\v\f", "en", ""),
        (23, "one", None, "a"),
        (
            24,
            "Één\u00a0woord 😀 \u2003 <|endoftext|>  ▁x\x00y\x1c z \n\n 漢字 it's\r\n",
            "zh",
            "😀",
        ),
        (25, "x" * 30_000, "en", "～"),
        (26, generate_text(rng, 30_000), "en", "b"),
        (27, "again and again it goes\n" * 9 + " \n \n# a | b", "en", None),
        *[(28, duplicate_row_texts[0], "en", "a")] * 3,
        (29, shared_texts[0], "en", "a"),
        (-(2**63), shared_texts[0], "en", "b"),
        (30, generate_text(rng, 70), "en", "a"),
        (30, generate_text(rng, 80), "en", "a"),
        (2**63 - 1, generate_text(rng, 90), None, None),
        (None, generate_text(rng, 100), "en", "b"),
    ]


# Covers nulls in every column, empty and very long texts, duplicate texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = _make_edge_case_rows()
