import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    prose,
    find_similar_pairs,
    split_words,
)
from tillroll.llm import line_dedup, queries
from tillroll.llm.line_dedup import drop_repeated_lines, remove_repeated_lines


def brute_force_line_dedup(rows, percent=80):
    lines = sorted(
        (
            (doc_id is None, doc_id or 0, line_no),
            row_idx,
            frozenset(split_words(line.lower())),
        )
        for row_idx, (doc_id, text) in enumerate(rows)
        for line_no, line in enumerate((text or "").split("\n"))
    )
    pairs = find_similar_pairs([words for _, _, words in lines], percent)
    removed = {
        (lines[later][1], lines[later][0][2])
        for earlier, later in pairs
        if lines[earlier][0] < lines[later][0]
    }
    result = []
    for row_idx, (doc_id, text) in enumerate(rows):
        numbered_lines = list(enumerate((text or "").split("\n")))
        cleaned_text = text and "\n".join(
            line
            for line_no, line in numbered_lines
            if (row_idx, line_no) not in removed
        )
        result.append(
            (
                doc_id,
                cleaned_text,
                [
                    line_no
                    for line_no, _ in numbered_lines
                    if (row_idx, line_no) in removed
                ],
            )
        )
    return sorted(result, key=repr)


def as_tuples(cleaned_df):
    return sorted(
        map(tuple, cleaned_df.select("doc_id", "text", "removed_lines").collect()),
        key=repr,
    )


def test_removes_near_duplicate_lines(spark):
    rows = [
        (1, "a b c d\n\nkeep me\nKeep  me"),
        (2, "d c b a e\n\na b c x"),
        (3, "a b c d e f"),
        (4, "a b c"),
    ]
    assert as_tuples(remove_repeated_lines(make_documents_df(spark, rows))) == [
        (1, "a b c d\n\nkeep me", [3]),
        (2, "\na b c x", [0]),
        (3, "", [0]),
        (4, "a b c", []),
    ]


@pytest.mark.parametrize("percent", [50, 80])
def test_candidate_filters_have_no_false_negatives(spark, no_broadcasts, percent):
    rng = random.Random(percent)
    lines = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(1, 14)))
        for _ in range(400)
    ]
    for size in (10, 47, 48, 60, 97, 400):
        base = " ".join(f"w{size}x{i}" for i in range(size))
        lines += [
            apply_random_edits(
                base, seed, rng.randint(0, size * (110 - percent) // 100)
            )
            for seed in range(60)
        ]
        lines += [
            " ".join(f"s{size}x{i}" for i in range(count))
            for count in (size, -(-size * percent // 100))
        ]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, rows), percent, rarity_bits=12
    )
    assert as_tuples(cleaned_df) == brute_force_line_dedup(rows, percent)


def test_many_similar_lines_do_not_cause_pair_explosion(spark, monkeypatch):
    base = " ".join(f"w{i}" for i in range(80))
    rows = [(i, apply_random_edits(base, i, 4 + i % 10)) for i in range(1000)]
    original_written_out = line_dedup.written_out
    row_counts = []

    def materialize_and_count(df):
        materialized_df = original_written_out(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "written_out", materialize_and_count)
    assert as_tuples(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == brute_force_line_dedup(rows)
    assert max(row_counts) < 20 * len(rows)


def test_scans_input_four_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    rows = [
        (i, apply_random_edits(prose(1, per_line=120), i, i % 16)) for i in range(60)
    ]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(count_read),
        "doc_id long, text string",
    )
    assert as_tuples(remove_repeated_lines(docs)) == brute_force_line_dedup(rows)
    assert rows_read.value == 4 * len(rows)


def test_shuffle_size_stays_bounded_with_many_small_partitions(spark):
    words = [f"w{i}" for i in range(2000)]
    cores = spark.sparkContext.defaultParallelism
    rows = [(i, " ".join(words)) for i in range(8 * cores)]

    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(num_partitions):
        docs = spark.createDataFrame(
            spark.sparkContext.parallelize(rows, num_partitions),
            "doc_id long, text string",
        )
        bytes_before = get_total_shuffle_bytes()
        assert remove_repeated_lines(docs).filter("text != ''").select(
            "doc_id"
        ).collect() == [(0,)]
        return get_total_shuffle_bytes() - bytes_before

    assert 0 < measure_shuffle_bytes(len(rows)) < 3 * measure_shuffle_bytes(cores)


@pytest.mark.parametrize("percent", [20, 80])
def test_finds_matches_across_size_bands(spark, percent):
    rows = []
    for size in (15, 16, 17, 32, 39, 64, 128, 159, 1024, 8192):
        words = [f"w{size}x{i}" for i in range(size)]
        min_overlap = -(-size * percent // 100)
        rows.append(
            (
                size,
                "\n".join(
                    map(
                        " ".join, (words, words[:min_overlap], words[1 - min_overlap :])
                    )
                ),
            )
        )
    assert as_tuples(
        remove_repeated_lines(make_documents_df(spark, rows), percent)
    ) == brute_force_line_dedup(rows, percent)


def test_words_with_colliding_ranks_stay_distinct(spark):
    words_by_rank = (
        spark.range(20_000)
        .selectExpr("concat('w', id) AS word")
        .groupBy(F.expr(f"xxhash64(word) & {2**24 - 1}"))
    )
    word, colliding_word = (
        words_by_rank.agg(F.collect_list("word").alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    rows = [
        (1, word),
        (2, colliding_word),
        (3, f"a b c {word}"),
        (4, f"a b c {colliding_word}"),
        (5, f"x y {word} {colliding_word}"),
    ]
    rows.append((6, f"x y z {word} {colliding_word}"))
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert cleaned_df.filter("size(removed_lines) > 0").select("doc_id").collect() == [
        (6,)
    ]


def test_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (4, long_line),
        (5, f"{long_line} more\nown"),
        (6, "many\n" * 500),
    ]
    rows += [(7, "twice\r\ntwice")] * 2 + [
        (8, "one id\nmany"),
        (8, "two texts\nfresh"),
        (None, "own\nno id"),
    ]
    assert as_tuples(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_documents_that_lose_all_words_are_dropped(spark):
    docs = make_documents_df(
        spark,
        [
            (1, prose(1)),
            (2, f"{prose(1)}\n "),
            (3, None, None, None),
            (4, f"{prose(1)}\nown"),
        ],
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, prose(1), "extra"), (3, None, "extra"), (4, "own", "extra")]
    assert (
        deduped_df.select("doc_id", "text", "removed_lines").orderBy("doc_id").collect()
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    assert as_tuples(queries.line_dedup(spark, small_dir)) == brute_force_line_dedup(
        rows
    )
