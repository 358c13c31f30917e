"""Small test corpora and pure Python reference implementations of operator logic. All texts are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "a b block cohort count doc given host kept key lang_pred line line_no lines n n_bytes n_tokens node path "
    "removed_lines row score shard size text_hash token_ids turn vector words x"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung ein ch ge ver ü ä keit ß".split(),
    "fr": "é eau ou oi que ai è tion eux ç".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en", per_line: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    generated_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(generated_words[i : i + per_line]) for i in range(0, words, per_line)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(full_rows, pa.struct(COLUMNS)))
    )
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        if clashing
        else docs
    )


def split_words(text: str | None, ascii_lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if ascii_lower else text
    )


def find_similar_pairs(
    sets: Sequence[frozenset], percent: int
) -> list[tuple[int, int]]:
    """Return the (earlier, later) index pairs of overlapping sets with a Jaccard similarity of at least `percent`%."""
    inverted_index, pairs = defaultdict(list), []
    for later, members in enumerate(sets):
        for earlier in {
            earlier for member in members for earlier in inverted_index[member]
        }:
            if 100 * len(members & sets[earlier]) >= percent * len(
                members | sets[earlier]
            ):
                pairs.append((earlier, later))
        for member in members:
            inverted_index[member].append(later)
    return pairs


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice([f"new{seed}x{i}", "", f"{words[i]} also{seed}x{i}"])
    return " ".join(words)
