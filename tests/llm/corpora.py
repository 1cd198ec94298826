"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "Two Words",
    "  It's  ÉTÉ,\n\n\nthey'll   say: don't\t\tstop!  \n",
    "no\xa0break  em 　 wide\x85 next\x1c \x00nul à  bientôt  \nend",
    "日本語のテキスト。 😀😀 👩‍👩‍👧 é <|endoftext|> <unk> ▁ ▁▁x <0x41>",
    "a" * 5000,
]


def split_words(text, lower=False):
    """Split text on ASCII whitespace, as a reference for word tokenisation."""
    text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(
    seed,
    words,
    syllables=("ta", "ro", "min", "el", "su", "ka", "or", "be", "lin", "do"),
):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 11]) for start in range(0, words, 11))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def generate_random_texts(seed, count, alphabet="ab'stE1 \n\t.,-é\xa0à 😀日\r\x1c"):
    """Generate short random strings to fuzz combinations of edge-case characters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(count)]


def documents(spark, texts):
    """Create a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return table(spark, "doc_id long, text string", *enumerate(texts))


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` in ``doc_id`` order, as tuples or as scalars for a single column."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [
        tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        for row in rows
    ]
