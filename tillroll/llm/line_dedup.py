"""Near-duplicate line removal with an exact set-similarity join, using only DataFrame operations.

Each line is treated as a set of words. With all sets sorted in one global order, rarest words first, similar sets must
share a word within short prefixes, so only the prefixes are joined (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008). The join condition applies the length and positional filters, plus a parity bitmap
that bounds the difference between two sets (Sandes, Teodoro and Melo, "Bitmap filter", 2017). The remaining candidates
are verified against the actual words.

One earlier match is enough to remove a line, so large groups need no all-pairs comparison. Identical sets are
deduplicated first. Members of a cluster of variants (the `crowd` column) are compared with semi joins, which emit no
pairs and stop at a set's first match. All other candidates are paired, so cluster membership does not affect results.
"""

import zlib
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import evaluate_once
from tillroll.llm.cluster import (
    broadcast_if_small,
    cached_on_disk,
    coalesce_to_cores,
    written_out,
    written_out_briefly,
)
from tillroll.operators.joins import join_aggregates

# Extend a prefix by one word per this many words in its set, so long lines must match on several prefix words.
_WORDS_PER_EXTRA_PREFIX_MATCH = 48
_EXTRA_PREFIX_MATCHES_EXPR = (
    f"least(a.size, b.size) DIV {_WORDS_PER_EXTRA_PREFIX_MATCH}"
)
_COUNTERS_PER_ROW = 4096
_SIZE_BAND_BOUNDS = [2**power for power in range(4, 14)]
_CROWD = 8
_MEMBERS_PER_PART = 512
_TASKS_PER_SEARCH = 16
_DOC_KEY_EXPR = f"coalesce(bigint(doc_id), {2**63 - 1})"
_SET_KEY_COLUMNS = ["fingerprint", "parity", "size"]
_LINE_KEY_COLUMNS = ["doc", "line_no", "text_hash"]
_PARQUET_HASH_OPTIONS = {"parquet.enable.dictionary": "false"}
_PAIR_EXPRS = "struct(a.doc, a.line_no) AS one", "struct(b.doc, b.line_no) AS other"


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer-only SQL bounds and filters for two sets `a` and `b` at a Jaccard threshold of `percent`."""

    percent: int

    def prefix_length(self, only_longer_partners: bool = False) -> str:
        """Return the prefix length implied by the minimum overlap, which is higher if the other set is not shorter."""
        numer, denom = (
            (2 * self.percent, 100 + self.percent)
            if only_longer_partners
            else (self.percent, 100)
        )
        return f"int(size - ({numer}L * size + {denom - 1}) DIV {denom} + 1 + size DIV {_WORDS_PER_EXTRA_PREFIX_MATCH})"

    def longest_partner(self) -> str:
        """Return the largest candidate size that the length and positional filters allow for a match at `position`."""
        remaining = (
            f"least(size, size - position + size DIV {_WORDS_PER_EXTRA_PREFIX_MATCH})"
        )
        return f"greatest(size, {100 + self.percent}L * {remaining} DIV {self.percent} - size)"

    def is_enough(self, overlap: str) -> str:
        return f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * (a.size + b.size)"

    def may_match(self) -> str:
        """Return the bitmap and length filters. The bitmap filter is the most selective, so it comes first.

        Each differing bit implies a word that is in only one of the sets.
        """
        parity_bound = "shiftright(a.size + b.size - bit_count(a.parity ^ b.parity), 1)"
        return f"{self.is_enough(parity_bound)} AND {self.is_enough('least(a.size, b.size)')}"

    def may_meet(self) -> str:
        """Add the positional filter: the remaining words plus the few earlier matches must reach the threshold."""
        max_overlap = f"least(a.size - a.position, b.size - b.position) + {_EXTRA_PREFIX_MATCHES_EXPR}"
        return f"{self.may_match()} AND {self.is_enough(max_overlap)}"

    def matches(self) -> str:
        """Return the exact Jaccard predicate over the distinct `words`."""
        overlap = "size(array_intersect(a.words, b.words))"
        total_size = "size(a.words) + size(b.words)"
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({total_size})"


def remove_repeated_lines(
    docs: DataFrame, percent: int = 80, rarity_bits: int = 20
) -> DataFrame:
    """Remove from each `text` the lines that match an earlier line in the corpus, even if that line is removed too.

    Two lines match if the Jaccard similarity of their lowercased word sets is at least `percent`. Lines are split on
    line feeds and words on ASCII whitespace. Lines are ordered by `doc_id` (nulls last), then by line number, so
    duplicate rows do not remove each other's lines and all get the same result.

    `removed_lines` holds the zero-based numbers of the removed lines and overwrites any column of that name. All rows
    and other columns are preserved, as are lines without words and null or empty texts.

    Word frequencies are tracked in 2 ** `rarity_bits` counters. This setting only affects performance.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    jaccard = _JaccardBounds(percent)
    keyed_texts = docs.selectExpr(
        f"{_DOC_KEY_EXPR} AS doc", "xxhash64(text) AS text_hash", "text"
    )
    frequency_classes = _encode_frequency_classes(
        _count_hashed_words(keyed_texts, rarity_bits)
    )
    with ExitStack() as stack:
        with cached_on_disk(
            _build_sketches(_explode_lines(keyed_texts), frequency_classes, jaccard)
        ) as sketches:
            distinct_sets = _deduplicate_sets(sketches.filter("size > 0"))
            sets = stack.enter_context(
                written_out_briefly(distinct_sets, **_PARQUET_HASH_OPTIONS)
            )
            exact_duplicates = written_out(_find_exact_duplicate_lines(sketches, sets))
        pairs, members = _generate_candidates(
            _filter_joinable_sets(sets, jaccard), jaccard
        )

    candidate_lines = written_out(_get_candidate_lines(keyed_texts, pairs, members))
    matched = _verify_pairs(pairs, candidate_lines, jaccard).union(
        _verify_clusters(members, candidate_lines, jaccard)
    )
    removals = written_out(
        _get_lines_to_remove(exact_duplicates, written_out(matched.distinct()))
    )
    return _apply_line_removals(docs, removals)


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Apply `remove_repeated_lines`, keeping only the input columns and dropping documents that lose all words."""
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given")), **options
    )
    retained = cleaned.filter(r"size(removed_lines) = 0 OR text RLIKE r'\S'")
    return retained.select(
        F.col("given").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        "*", r"posexplode(split(text, '\n')) AS (line_no, line)"
    ).drop("text")


def _split_line_expr(line_col: str = "line") -> str:
    """Return SQL that splits a line into lowercased words. The result may contain empty strings.

    Splitting on a literal character is several times faster than on a regex, and binary search patterns are matched
    faster than strings.
    """
    whitespace = [f"chr({ord(char)})" for char in "\t\v\f\r"]
    normalized = reduce("replace({}, {}, ' ')".format, whitespace, line_col)
    needs_normalizing = " OR ".join(
        f"contains(binary({line_col}), binary({char}))" for char in whitespace
    )
    return f"split(lower(IF({needs_normalizing}, {normalized}, {line_col})), ' ')"


def _count_hashed_words(texts: DataFrame, bits: int) -> np.ndarray:
    """Count words in 2 ** `bits` hash counters. Coalesce first, since even a small task shuffles many counters."""
    words = _explode_lines(coalesce_to_cores(texts.select("text"))).selectExpr(
        f"explode({_split_line_expr()}) AS word"
    )
    hash_counts = words.groupBy(
        F.expr(f"int(shiftrightunsigned(xxhash64(word), {64 - bits})) AS counter")
    ).count()
    offset_expr = f"counter % {_COUNTERS_PER_ROW}"
    packed_counts = F.expr(f"collect_list(count * {_COUNTERS_PER_ROW} + {offset_expr})")
    counts = np.zeros(2**bits, np.int64)
    for start, packed in (
        hash_counts.groupBy(F.expr(f"counter - {offset_expr}"))
        .agg(packed_counts)
        .collect()
    ):
        values, offsets = np.divmod(packed, _COUNTERS_PER_ROW)
        counts[start + offsets] = values
    return counts


def _encode_frequency_classes(counts: np.ndarray) -> bytes:
    """Encode each counter, starting at 1, as a byte whose CRC32 fits in an int and increases with word frequency.

    CRC32 is the fastest way to convert a byte to a number in SQL, and its top eight bits are unique for each byte.
    A class is the sum of a count's quantile, which spreads rare words evenly, and its logarithm, which orders the rest.
    """
    by_checksum = np.array(
        sorted(range(256), key=lambda byte: zlib.crc32(bytes([byte]))), np.uint8
    )
    quantiles = counts.argsort(stable=True).argsort() * 64 // len(counts)
    log_counts = np.minimum(63, 2 * np.log2(counts + 1)).astype(np.int64)
    return np.roll(by_checksum[quantiles + log_counts], -1).tobytes()


def _build_sketches(
    lines: DataFrame, frequency_classes: bytes, jaccard: _JaccardBounds
) -> DataFrame:
    """Reduce each line to the sketch used by the join.

    A word's rank is an int with its frequency class in the high bits and part of its hash in the low bits. Words with
    colliding ranks each keep their position, so collisions only add prefix matches. Sets are identified by full hashes.
    """
    class_lookup = F.lit(frequency_classes)

    def compute_rank(word_hash: Column) -> Column:
        counter = F.shiftrightunsigned(
            word_hash, 65 - len(frequency_classes).bit_length()
        ).cast("int")
        return (
            F.crc32(F.substring(class_lookup, counter, 1))
            .bitwiseXOR(word_hash.bitwiseAND(2**24 - 1))
            .cast("int")
        )

    hashes_expr = f"transform(CAST({_split_line_expr()} AS array<binary>), word -> xxhash64(word))"
    hashes = F.expr(f"sort_array(array_except({hashes_expr}, array(xxhash64(''))))")
    # Use projections only: the sorts would miss codegen under a generator, and filter pushdown would duplicate them.
    ranked = lines.withColumn("hashes", hashes).withColumn(
        "ranks", F.sort_array(F.transform("hashes", compute_rank))
    )
    return ranked.withColumn("size", F.size("hashes")).selectExpr(
        *_LINE_KEY_COLUMNS,
        "size",
        "xxhash64(hashes) AS fingerprint",
        "aggregate(ranks, 0L, (bits, rank) -> bits ^ shiftleft(1L, rank)) AS parity",
        f"slice(ranks, 1, {jaccard.prefix_length()}) AS prefix",
        "xxhash64(get(hashes, 0), get(hashes, 1), get(hashes, size - 2), get(hashes, size - 1)) AS kind",
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct set, with the line key of its first occurrence."""
    shared_aggs = (F.first(name).alias(name) for name in ("prefix", "kind"))
    sets = sketches.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"),
        *shared_aggs,
        F.count("*").alias("lines"),
    )
    return sets.select(*_SET_KEY_COLUMNS, "first.*", "prefix", "kind", "lines")


def _find_exact_duplicate_lines(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the key of each line whose set occurs more than once, with the key of the `first` occurrence."""
    first_lines = broadcast_if_small(
        sets.filter("lines > 1").select(
            *_SET_KEY_COLUMNS, F.struct(*_LINE_KEY_COLUMNS).alias("first")
        )
    )
    return sketches.join(first_lines, _SET_KEY_COLUMNS).select(
        *_LINE_KEY_COLUMNS, "first"
    )


def _filter_joinable_sets(sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Drop sets so small that one extra word fails the threshold, since they can only match identical sets."""
    return sets.filter(f"100L * size >= {jaccard.percent}L * (size + 1)")


def _generate_candidates(
    sets: DataFrame, jaccard: _JaccardBounds
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs and the cluster members to verify."""
    hot_words = broadcast_if_small(written_out(_find_hot_words(sets)))
    hot_entries = written_out(_explode_prefixes(sets).join(hot_words, "word"))
    members = written_out(_find_cluster_members(hot_entries, jaccard))
    cold_entries = _explode_prefixes(sets).join(hot_words, "word", "left_anti")
    return (
        written_out(
            _join_on_prefix(
                *_build_skew_join_sides(cold_entries, hot_entries, members), jaccard
            )
        ),
        members,
    )


def _find_hot_words(sets: DataFrame) -> DataFrame:
    """Find each `word` in the prefixes of many sets of one `kind`. Its cluster ID, `crowd`, is its most frequent kind.

    `kind` is a blocking key built from a set's two lowest and two highest word hashes. Many variants of a line share
    it, while unrelated lines rarely do.
    """
    hot_kinds = written_out(
        sets.groupBy("kind").count().filter(F.col("count") > _CROWD).select("kind")
    )
    entries = sets.join(broadcast_if_small(hot_kinds), "kind").selectExpr(
        "kind", "explode(prefix) AS word"
    )
    counts = entries.groupBy("kind", "word").count().filter(F.col("count") > _CROWD)
    return counts.groupBy("word").agg(
        F.max(F.struct("count", "kind"))["kind"].alias("crowd")
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        *_LINE_KEY_COLUMNS, "size", "parity", "posexplode(prefix) AS (position, word)"
    )


def _find_cluster_members(entries: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Assign each set, regardless of `kind`, to every cluster in whose hot words it has enough prefix matches."""
    join_condition = f"a.word = b.word AND (a.doc != b.doc OR a.line_no != b.line_no) AND {jaccard.may_meet()}"
    matched_entries = entries.alias("a").join(
        entries.alias("b"), F.expr(join_condition), "left_semi"
    )
    match_counts = matched_entries.groupBy(
        "crowd", *_LINE_KEY_COLUMNS, "size", "parity"
    ).count()
    return match_counts.filter(
        f"count > {jaccard.percent}L * size DIV {100 * _WORDS_PER_EXTRA_PREFIX_MATCH}"
    ).drop("count")


def _build_skew_join_sides(
    cold_entries: DataFrame, hot_entries: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index sides of the `word` join so that members of a cluster do not pair on its hot words.

    Members probe with the bitwise complement of a hot word, under which only non-members are indexed.
    """
    member_flags = broadcast_if_small(
        members.select("crowd", *_LINE_KEY_COLUMNS, F.lit(True).alias("is_member"))
    )
    flagged = hot_entries.join(member_flags, ["crowd", *_LINE_KEY_COLUMNS], "left")

    def build_side(word_expr: str) -> DataFrame:
        return cold_entries.union(
            flagged.withColumn("word", F.expr(word_expr)).select(*cold_entries.columns)
        )

    return build_side("IF(is_member, ~word, word)"), build_side(
        "explode(IF(is_member, array(word), array(word, ~word)))"
    )


def _size_band_expr(size: str) -> str:
    """Return SQL for the power-of-two band of `size`. Comparisons are much faster than a logarithm."""
    when_clauses = " ".join(
        f"WHEN {size} < {bound} THEN {band}"
        for band, bound in enumerate(_SIZE_BAND_BOUNDS)
    )
    return f"CASE {when_clauses} ELSE {len(_SIZE_BAND_BOUNDS)} END"


def _join_on_prefix(
    probes: DataFrame, index: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return all pairs that share prefix words and pass the filters. `b` is the shorter set, or the earlier on a tie.

    The join key includes the size band of `a`, and `b` is replicated to every band that could hold a match, so sets of
    very different sizes are never compared.
    """

    def pack(entries: DataFrame, side: str) -> DataFrame:
        """Pack `line_no` and `position` into one column, since this is by far the largest shuffle."""
        slot = "bigint(line_no) * size + position AS slot"
        return entries.selectExpr(
            "doc", "size", slot, "parity", "word ^ band AS key"
        ).alias(side)

    def unpack_expr(side: str) -> str:
        slot, size = f"{side}.slot", f"{side}.size"
        fields = f"{slot} % {size} AS position, int({slot} DIV {size}) AS line_no"
        return f"struct({side}.doc, {size}, {side}.parity, {fields}) AS {side}"

    conditions = [
        jaccard.may_meet(),
        "a.size >= b.size",
        f"(a.size > b.size OR {_is_later('a', 'b')})",
    ]
    banded_probes = probes.withColumn("band", F.expr(_size_band_expr("size")))
    banded_index = (
        index.filter(f"position < {jaccard.prefix_length(True)}")
        .withColumn("longest", F.expr(jaccard.longest_partner()))
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence({_size_band_expr('size')}, {_size_band_expr('longest')}))"
            ),
        )
    )
    joined = pack(banded_probes, "a").join(pack(banded_index, "b"), "key")
    prefix_matches = joined.selectExpr(unpack_expr("a"), unpack_expr("b")).filter(
        " AND ".join(conditions)
    )
    required = f"least(1 + {_EXTRA_PREFIX_MATCHES_EXPR}, ({jaccard.percent}L * a.size + 99) DIV 100)"
    pairs = prefix_matches.groupBy(*map(F.expr, _PAIR_EXPRS)).agg(
        F.expr(f"count(*) >= min({required}) AS met_enough")
    )
    return pairs.filter("met_enough AND one != other").drop("met_enough")


def _is_later(a: str, b: str) -> str:
    return f"({a}.doc > {b}.doc OR {a}.doc = {b}.doc AND {a}.line_no > {b}.line_no)"


def _get_candidate_lines(
    texts: DataFrame, pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Fetch the text of each line in a candidate pair or cluster. Only documents containing one are split again."""
    line_keys = pairs.selectExpr("inline(array(one, other))").union(
        members.select("doc", "line_no")
    )
    lines_per_doc = line_keys.groupBy("doc").agg(
        F.collect_set("line_no").alias("numbers")
    )
    candidates = texts.join(
        broadcast_if_small(lines_per_doc, 2 * pairs.count() + members.count()), "doc"
    )
    extract_expr = "transform(numbers, number -> struct(number AS line_no, get(lines, number) AS line))"
    lines = candidates.selectExpr(
        "doc",
        "text_hash",
        rf"inline(transform(array(split(text, '\n')), lines -> {extract_expr})[0])",
    )
    return lines.filter("line IS NOT NULL").distinct()


def _distinct_words(line_col: str) -> Column:
    return F.expr(
        f"array_remove(array_distinct({_split_line_expr(line_col)}), '') AS words"
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the key of the later line in each pair that passes the exact Jaccard check."""
    joined = pairs.join(lines.alias("a"), F.expr("one = struct(a.doc, a.line_no)"))
    joined = joined.join(lines.alias("b"), F.expr("other = struct(b.doc, b.line_no)"))
    later_key = (
        F.expr(f"IF(one > other, a.{name}, b.{name}) AS {name}")
        for name in _LINE_KEY_COLUMNS
    )
    sets = evaluate_once(
        F.struct(
            *(F.struct(_distinct_words(f"{side}.line")).alias(side) for side in "ab")
        )
    )
    return (
        joined.select(*later_key, sets.alias("sets"))
        .select(*_LINE_KEY_COLUMNS, "sets.*")
        .filter(jaccard.matches())
        .select(*_LINE_KEY_COLUMNS)
    )


def _verify_clusters(
    members: DataFrame, lines: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the line key of each member that matches an earlier member of its cluster.

    Large clusters are hash-partitioned, and most members find a match in their own partition. The rest are compared
    with the whole cluster, using a salted join to spread the work across several tasks.
    """

    def find_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        same_partition = "a.crowd = b.crowd AND a.part = b.part"
        condition = f"{same_partition} AND {_is_later('a', 'b')} AND {jaccard.may_match()} AND {jaccard.matches()}"
        return (
            probes.alias("a")
            .join(candidates.alias("b"), F.expr(condition), "left_semi")
            .select(*_LINE_KEY_COLUMNS)
        )

    def add_salt(df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.expr("pmod(hash(doc, line_no), parts)")).hint(
            "merge"
        )

    part_counts = members.groupBy("crowd").agg(
        F.expr(f"count(*) DIV {_MEMBERS_PER_PART} + 1 AS parts")
    )
    with_parts = join_aggregates(
        members, broadcast_if_small(part_counts, members.count()), ["crowd"], "inner"
    )
    sets = written_out(
        with_parts.join(lines, _LINE_KEY_COLUMNS).select(
            *with_parts.columns, _distinct_words("line")
        )
    )
    local_matches = written_out(find_matches(add_salt(sets), add_salt(sets)))
    large_clusters = sets.filter("parts > 1").withColumn(
        "parts", F.least("parts", F.lit(_TASKS_PER_SEARCH))
    )
    unmatched = large_clusters.join(
        broadcast_if_small(local_matches), _LINE_KEY_COLUMNS, "left_anti"
    )
    return local_matches.union(
        find_matches(
            unmatched.withColumn("part", F.expr("explode(sequence(0, parts - 1))")),
            add_salt(large_clusters),
        )
    )


def _get_lines_to_remove(exact_duplicates: DataFrame, matched: DataFrame) -> DataFrame:
    """Return every occurrence of a set whose first line is in `matched`, and all but the first of any other set."""
    flags = broadcast_if_small(
        matched.select(
            F.struct(*_LINE_KEY_COLUMNS).alias("first"), F.lit(True).alias("matched")
        )
    )
    removals = (
        exact_duplicates.alias("a")
        .join(flags, "first", "left")
        .filter(f"matched OR {_is_later('a', 'first')}")
    )
    return removals.select(*_LINE_KEY_COLUMNS).unionByName(matched)


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    lines_per_text = removals.groupBy("doc", "text_hash").agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )
    removal_lookup = broadcast_if_small(
        lines_per_text.selectExpr("struct(*) AS removed_lines"), removals.count()
    )
    join_condition = F.expr(
        f"removed_lines.doc = {_DOC_KEY_EXPR} AND removed_lines.text_hash = xxhash64(text)"
    )
    joined = docs.drop("removed_lines").join(removal_lookup, join_condition, "left")
    retained = "transform(array_except(sequence(0, size(lines) - 1), removed_lines.numbers), number -> lines[number])"
    cleaned_text = (
        rf"transform(array(split(text, '\n')), lines -> concat_ws('\n', {retained}))[0]"
    )
    return joined.withColumns(
        {
            "text": F.expr(f"IF(removed_lines IS NULL, text, {cleaned_text})"),
            "removed_lines": F.expr("coalesce(removed_lines.numbers, array())"),
        }
    )
