"""Small synthetic corpora for tests, including intentionally malformed texts."""

import os
import random

from edgeloom.sources.tables import create_summary_table

DOCUMENT = "doc_id bigint, text string, lang string"

SYLLABLES = {
    "en": "th er ing tion ly ed sh wh ea ou".split(),
    "de": "sch ung keit pf ü ä ß ver ge ei".split(),
    "fr": "eau é è ç ment oi aux elle que ê".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "fr": ["le", "la", "et"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "12345 678",
    "  two  spaces   and\ttabs\t\n\n trailing  ",
    "it's we'll don't 'S ''re ' s x'd'll",
    "naïve café ÀÉ ß İı Σσς, привет! 日本語のテキスト 👩‍👩‍👧 𝔘𝔫𝔦 e\u0301.",
    "no\u00a0break \u00a0 \u2003 em\u3000 \u0085 \x1c \x0b\x0c \u2028 end\u00a0",
    "nul\x00byte \x7f \ufffd \ufeff\x00",
    "before <|endoftext|> after<|endoftext|>x <s> </s> <unk> <0x41> ▁ ▁▁x",
    "x" + "a" * 1001 + "=" * 777 + " " * 300 + "ab" * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "ids start key bucket digest node row kept score report counts words lines whole shard "
    "n_members n_tokens prediction place draw votes host path rule verdict _salt"
).split()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n_words=120, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    words = []
    for n in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.3 else word
        words.append(word + (".\n" if n % 36 == 0 else ". " if n % 12 == 0 else " "))
    return "".join(words).strip()


def junk(seed):
    words = prose(seed, 90).replace(".", "").split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(words[:1] * 50 + words[1:2] * 60),
    ][seed % 4]


def replace_words(text, *positions):
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def make_edge_case_rows():
    """Build rows with edge-case and long texts, null and extreme ids, duplicates and a reused id."""
    rows = [(100 - 7 * n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1000 + n, prose(n, 30 + 40 * n, lang), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    return [
        *rows,
        *[(2000, prose(5), "en")] * 3,
        (2001, prose(6), "en"),
        (2001, prose(7), None),
        (None, prose(8), "en"),
        (None, prose(6), "en"),
        (None, None, None),
        (-(2**63), prose(9, 30_000), "en"),
        (2**63 - 1, prose(5).upper(), "en"),
    ]


def create_documents_df(spark, rows, schema=DOCUMENT):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    return (
        create_summary_table(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def to_document_rows(texts):
    return [(doc_id, text, None) for doc_id, text in enumerate(texts)]


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
