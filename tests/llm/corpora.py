"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE école İstanbul ǅ K 😀😀 你好，世界。",
    "no\u00a0break \u00a0 wide\u2003 space\u0085 next\u2028 line\x1c \x00 nul",
    "  leading and trailing  \n\n\nlines.\r\nIt's,  they'll; <|endoftext|>  <|endoftext|>\n",
    "x" * 5000,
]

# Possible input column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept score size start spans row_key _key _salt verdict host removed n_words block others page"
).split()


def generate_text(seed, n_words, vocab_size=3000):
    """Generate sentences of random words, six sentences per line."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioubdklm")
    words = [
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 6]) for i in range(0, len(sentences), 6)
    )


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add the conflicting columns to ``df``, plus a map column with a dot in its name."""
    extra_exprs = [
        f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_exprs, "map('a', 1) AS `odd.name`")


def write_data_dir(path, **tables):
    """Write each ``(rows, schema)`` table as a Parquet file in ``path`` and return the directory."""
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), path / f"{name}.parquet")
    return str(path)


def collect_by_id(df, *columns, key="doc_id"):
    """Collect ``columns`` into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.select(key, *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}
