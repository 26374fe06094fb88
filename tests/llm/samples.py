"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  spaces ",
    "It's 42,000.5 €; ÄÖÜ ΟΔΟΣ İstanbul",
    "日本語のテキスト 🙂🙃 é ́ no break em",
    "nul\x00byte \x1f � ▁literal <s> </s> <unk> <0x41> <|endoftext|>",
    "a" * 3000,
    " " * 100,
]


def random_text(n_words: int, seed: int) -> str:
    """Generate ``n_words`` words of random letters. Each seed produces a different text."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    words = (rng.choices(letters, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a DataFrame of documents from ``texts``, with sequential IDs from 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the word shingles of ``text`` (pure-Python reference implementation)."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}
