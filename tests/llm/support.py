"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

import os
import random
import re

DOCS_SCHEMA = "doc_id long, text string"


def random_words(seed, count):
    """Generate `count` random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def mutate_words(words, seed, num_changes):
    """Return a copy of `words` with `num_changes` entries replaced by random words."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_changes),
        random_words(f"edit {seed}", num_changes),
    ):
        words[index] = word
    return words


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(
        partitions
    )


def plain_words(text):
    return re.findall(
        "[^\x00-/:-`{-\xbf\u2000-\u203f\u3000-\u303f]+", (text or "").lower()
    )


def reference_shingles(text, width=5):
    words = plain_words(" ".join(text) if isinstance(text, list) else text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
