"""Corpus-wide near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008), in pure Spark SQL."""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import bind, once
from ringload.llm.frames import (
    Workspace,
    null_safe_id_key,
    keep,
    text_or_empty,
    row_as_struct,
)

_NUM_SLOTS = 2**19
# Slots that differ only in this many low bits are aggregated in one row, so a task's counts fit in its cache.
_LANE_BITS = 3
_FILTER_WORDS = 2**16
_HASH_BITS = 56
_RARE_WHITESPACE = "\t\r\f\v"
# Lines are bucketed by up to _ENDINGS prefix endings. Buckets of _CROWD or more are compared with up to _LEADERS early lines.
_ENDINGS, _CROWD, _LEADERS = 3, 8, 6
_EXACT_COUNT_LIMIT = 8
# Lines of up to _SHORT_LINE words are not joined on a single token that occurs about 1,000 times or more in the corpus.
_SHORT_LINE, _FREQUENT_LEVEL = 32, 40
# A line's position: the document key, then a text hash (to distinguish rows sharing an id) packed above the line number.
_LINE_POSITION_COLS = ["doc", "spot"]


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by document id, then by position. Words are lower-cased, split on
    ASCII whitespace and compared by a 56-bit hash. The earlier line may itself be removed.

    Returns every row with all its columns, with ``text_col`` rewritten and ``removed_col`` added or replaced with the
    zero-based numbers of the removed lines. Lines with no words are always kept, and null text stays null. Rows with
    a null id sort first. Rows that share an id are ordered by a hash of their text; if the hash also matches, they
    are treated as one document and keep the same lines. Each text is split in a single task regardless of its
    length. Empty input produces empty output.
    """
    ratio = Fraction(threshold).limit_denominator(1000)
    if not 0 < ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    doc_key = null_safe_id_key(id_col)
    text_hash = F.hash(text_or_empty(text_col)).cast("long")
    texts = documents.select(
        doc_key.alias("doc"),
        text_hash.alias("variant"),
        text_or_empty(text_col).alias("text"),
    )
    with Workspace(documents.sparkSession, hashes=True) as workspace:
        duplicates = _find_duplicate_lines(texts, ratio, workspace)
        line_numbers = F.sort_array(
            F.collect_set(F.col("spot").bitwiseAND(2**32 - 1).cast("int"))
        )
        removals = keep(
            duplicates.groupBy("doc", F.shiftright("spot", 32).alias("variant")).agg(
                line_numbers.alias("numbers")
            )
        )

    rows = documents.select(
        doc_key.alias("doc"),
        text_hash.alias("variant"),
        row_as_struct(documents).alias("row"),
    )
    lines = F.split(F.col("row")[text_col], "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
    )
    deduped_text = bind(
        lines,
        lambda all_lines: F.array_join(
            F.transform(retained_indices, lambda i: all_lines[i]), "\n"
        ),
    )
    text = F.when(F.col("numbers").isNull(), F.col("row")[text_col]).otherwise(
        deduped_text
    )
    output_cols = [
        name for name in documents.columns if name.lower() != removed_col.lower()
    ]
    return rows.join(removals.hint("shuffle_hash"), ["doc", "variant"], "left").select(
        *(
            (text if name == text_col else F.col("row")[name]).alias(name)
            for name in output_cols
        ),
        F.coalesce("numbers", F.array().cast("array<int>")).alias(removed_col),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    numbered = texts.select(
        "doc", "variant", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return numbered.select(
        "doc", (F.shiftleft("variant", 32) + F.col("number")).alias("spot"), "line"
    )


def _split_words(line: Column) -> Column:
    """Split a line into lower-cased words. Consecutive spaces produce empty strings."""
    # Splitting on one literal character avoids a regex, and a contains check is far cheaper than a replace.
    replaced = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        _RARE_WHITESPACE,
        line,
    )
    normalized = F.when(
        reduce(or_, map(line.contains, _RARE_WHITESPACE)), replaced
    ).otherwise(line)
    return F.split(F.lower(normalized), " ")


def _token_set(
    line: Column, to_token: Callable[[Column], Column], empty_token: Column
) -> Column:
    """Return the line's distinct tokens. The empty string is removed after hashing, where it is cheaper."""
    return F.array_remove(
        F.array_distinct(F.transform(_split_words(line), to_token)), empty_token
    )


def _hash_token(word: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS)


def _find_duplicate_lines(
    texts: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the positions of all lines that match an earlier line.

    Runs three stages, each reducing the work of the next: exact deduplication, leader matching and a prefix join.
    """
    lines = _explode_lines(texts)
    signatures = _build_signatures(
        lines, _token_frequency_lookup(lines, workspace), ratio
    )
    signatures = workspace.save(
        signatures.withColumn("id", F.monotonically_increasing_id())
    )
    first_seen = signatures.groupBy("set_hash").agg(
        F.min(F.struct(*_LINE_POSITION_COLS, F.col("id").alias("first_id"))).alias(
            "first"
        )
    )
    exact_duplicates = signatures.select(*_LINE_POSITION_COLS, "id").join(
        first_seen.select("first.*").hint("shuffle_hash"), _LINE_POSITION_COLS, "left"
    )
    exact_duplicates = workspace.save(
        exact_duplicates.filter("id is distinct from first_id")
    )
    leader_pairs = _leader_candidate_pairs(
        signatures, exact_duplicates.select("id"), ratio, workspace
    )
    leader_matches = workspace.save(
        leader_pairs.select(*_LINE_POSITION_COLS, "id")
        .distinct()
        .join(
            _verify_candidate_pairs(leader_pairs, lines, ratio, workspace),
            _LINE_POSITION_COLS,
        )
    )

    duplicate_flags = exact_duplicates.select("id", F.lit(True).alias("copy")).union(
        leader_matches.select("id", F.lit(False))
    )
    flagged = (
        signatures.drop("set_hash")
        .join(duplicate_flags.hint("shuffle_hash"), "id", "left")
        .filter("copy is not true")
    )
    distinct_signatures = workspace.save(
        flagged.withColumn("settled", F.col("copy").isNotNull()).drop("copy")
    )
    workspace.release(signatures)
    pairs = _order_pairs_by_position(
        workspace.save(
            _prefix_pairs(distinct_signatures, ratio, workspace)
            .filter("possible")
            .select("id", "other_id")
        ),
        distinct_signatures,
    )
    # Duplicate rows have their lines at the same positions, so a line at a first occurrence's position is kept.
    later_duplicates = exact_duplicates.filter("first_id is null").select(
        _LINE_POSITION_COLS
    )
    return later_duplicates.union(leader_matches.select(_LINE_POSITION_COLS)).union(
        _verify_candidate_pairs(pairs, lines, ratio, workspace)
    )


def _slot(*values: Column | str) -> Column:
    return F.hash(*values).bitwiseAND(_NUM_SLOTS - 1)


def _token_frequency_lookup(lines: DataFrame, workspace: Workspace) -> Column:
    """Build a lookup from a word's hash slot to its log corpus frequency, shifted above the token hash bits.

    Words are hashed into a fixed number of slots so the lookup fits in every task. Collisions can only make a rare
    word look frequent, and the join is exact under any token order that is the same for all lines.
    """

    def frequency_level(lane: int) -> Column:
        count = F.count_if(F.col("place").bitwiseAND(2**_LANE_BITS - 1) == lane)
        return F.shiftleft(
            F.least(F.floor(4 * F.log2(F.greatest(count, F.lit(1)))), F.lit(127)),
            _HASH_BITS,
        )

    word_slots = lines.select(
        F.explode(_split_words(F.col("line"))).alias("word")
    ).select(_slot("word").alias("place"))
    grouped = word_slots.groupBy(F.shiftright("place", _LANE_BITS).alias("slot"))
    lane_aggs = (
        frequency_level(lane).alias(f"lane_{lane}") for lane in range(2**_LANE_BITS)
    )
    return _build_lookup_array(
        grouped.agg(*lane_aggs), _NUM_SLOTS >> _LANE_BITS, workspace
    )


def _build_lookup_array(values: DataFrame, size: int, workspace: Workspace) -> Column:
    """Build a flat array column of the other columns' values for each ``slot`` below ``size``, with zeros if missing."""
    slots = values.sparkSession.range(size).join(
        values.hint("shuffle_hash"), F.col("id") == F.col("slot"), "left"
    )
    filled = F.array(
        *(F.coalesce(name, F.lit(0)) for name in values.columns if name != "slot")
    )
    entries = F.sort_array(F.collect_list(F.struct("id", filled.alias("values"))))
    return workspace.save(
        slots.agg(F.flatten(entries["values"]).alias("table"))
    ).scalar()


def _bitmap_filter(keys: DataFrame, workspace: Workspace) -> Column:
    """Build a fixed-size bitmap predicate that is true for rows matching ``keys``, with a few false positives."""
    position = F.hash(*keys.columns).bitwiseAND(_FILTER_WORDS * 64 - 1)
    word_index = F.shiftright(position, 6)
    mask = _bit_mask(position)
    bitmap = _build_lookup_array(
        keys.groupBy(word_index.alias("slot")).agg(F.bit_or(mask).alias("value")),
        _FILTER_WORDS,
        workspace,
    )
    return bitmap[word_index].bitwiseAND(mask) != 0


def _build_signatures(
    lines: DataFrame, frequency_lookup: Column, ratio: Fraction
) -> DataFrame:
    """Compute the token set's size, hash, bitmap and prefix (rarest tokens first) for each line that has a word.

    Any two sets that meet the threshold have their first two common tokens within these prefixes.
    """

    def to_ranked_token(word: Column, levels: Column) -> Column:
        # Spark sorts an array as primitive longs only if its elements are known to be non-null.
        return F.coalesce(
            F.get(levels, _slot(word)).bitwiseOR(_hash_token(word)),
            F.lit(0).cast("long"),
        )

    tokens = _token_set(
        F.col("line"),
        lambda word: to_ranked_token(word, F.col("levels")),
        to_ranked_token(F.lit(""), frequency_lookup),
    )
    # Spark collapses the two projections, so the lookup is read in place and never copied into a row.
    sorted_tokens = lines.withColumn("levels", frequency_lookup).select(
        *_LINE_POSITION_COLS, F.sort_array(tokens).alias("tokens")
    )
    token_sets = sorted_tokens.select(
        *_LINE_POSITION_COLS, once(F.col("tokens")).alias("tokens")
    )
    size = F.size("tokens")
    bitmap = F.aggregate(
        "tokens",
        F.lit(0).cast("long"),
        lambda acc, token: acc.bitwiseXOR(_bit_mask(token)),
    )
    prefix = F.slice("tokens", 1, size - _ceil_multiply(size, ratio) + 2)
    return token_sets.filter(size > 0).select(
        *_LINE_POSITION_COLS,
        size.alias("size"),
        F.xxhash64("tokens").alias("set_hash"),
        bitmap.alias("bitmap"),
        prefix.alias("prefix"),
    )


def _bit_mask(value: Column) -> Column:
    """Return a long with a single bit set, at the index given by the lowest six bits of ``value``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _ceil_multiply(value: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(value * ratio)`` using integer arithmetic."""
    scaled = value.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator)).cast("int")


def _min_overlap(ratio: Fraction, other_side: str = "earlier") -> Column:
    return _ceil_multiply(
        F.col("size") + F.col(f"{other_side}_size"), ratio / (1 + ratio)
    )


def _passes_candidate_filters(
    ratio: Fraction, other_side: str = "earlier", known_mismatches: Column | int = 0
) -> Column:
    """Apply the length and bitmap filters. Each differing bit implies a token that only one of the lines has."""
    size = F.col("size")
    other_size = F.col(f"{other_side}_size")
    min_overlap = _min_overlap(ratio, other_side)
    mismatches = (
        F.bit_count(F.col("bitmap").bitwiseXOR(F.col(f"{other_side}_bitmap")))
        + known_mismatches
    )
    return (F.least(size, other_size) >= min_overlap) & (
        mismatches <= size + other_size - 2 * min_overlap
    )


def _is_after_earlier_line() -> Column:
    same_document = F.col("earlier_doc") == F.col("doc")
    return (F.col("earlier_doc") < F.col("doc")) | (
        same_document & (F.col("earlier_spot") < F.col("spot"))
    )


def _add_earlier_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"earlier_{name}" for name in df.columns if name not in join_keys}
    )


def _leader_candidate_pairs(
    signatures: DataFrame,
    exact_duplicates: DataFrame,
    ratio: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Pair each line with a few early lines (leaders) that share two tokens near the end of its prefix.

    Lines in ``exact_duplicates`` are skipped. This resolves large clusters of near-duplicates with a few comparisons
    per line, so the prefix join does not have to enumerate their pairs. An edit puts a rare token at the front of the
    prefix and shifts the others back, so several offsets are tried.
    """
    last_tokens = [
        F.get("prefix", F.size("prefix") - 1 - offset) for offset in range(_ENDINGS + 1)
    ]
    endings = F.array(*map(F.xxhash64, last_tokens, last_tokens[1:]))
    bucket_keys = F.slice(endings, 1, F.greatest(F.size("prefix") - 1, F.lit(1)))
    keyed = signatures.select(
        F.explode(bucket_keys).alias("ending"),
        *_LINE_POSITION_COLS,
        "id",
        "size",
        "bitmap",
    )
    hot_keys = workspace.save(
        keyed.groupBy("ending")
        .count()
        .filter(F.col("count") >= _CROWD)
        .select("ending")
    )
    hot_key_lines = keyed.filter(_bitmap_filter(hot_keys, workspace)).join(
        exact_duplicates, "id", "anti"
    )
    hot_key_lines = workspace.save(
        hot_key_lines.join(hot_keys.hint("shuffle_hash"), "ending")
    )
    salted_groups = hot_key_lines.groupBy(
        "ending", F.pmod(F.hash(*_LINE_POSITION_COLS), F.lit(_LEADERS))
    )
    leaders = salted_groups.agg(
        F.min(F.struct(*_LINE_POSITION_COLS, "size", "bitmap")).alias("first")
    )
    pairs = hot_key_lines.join(
        _add_earlier_prefix(leaders.select("ending", "first.*"), "ending"), "ending"
    )
    return pairs.filter(_is_after_earlier_line() & _passes_candidate_filters(ratio))


def _prefix_pairs(
    signatures: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Pair lines that share a :func:`_build_postings` key, and flag whether a match is ``possible``.

    Pairs in which both lines are ``settled`` (already known to be duplicates) are skipped.

    The shorter line of a pair needs a larger fraction of its tokens in common, so a shorter prefix of it is indexed.
    The positional filter requires enough tokens to remain after the common one. That also bounds the longer line's
    size, whose class is part of the join key, so lines of very different lengths are never compared.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    longer = _build_postings(
        signatures, ratio, partners_from=_ceil_multiply(size, ratio)
    ).withColumn("class", _size_class(size))
    shorter = _build_postings(signatures, 2 * ratio / (1 + ratio), partners_from=size)
    max_partner_size = _ceil_multiply(F.col("left"), (1 + ratio) / ratio) - size
    shorter = shorter.withColumn(
        "class", F.explode(F.sequence(_size_class(size), _size_class(max_partner_size)))
    )
    longer, shorter = (
        side.withColumn("key", F.hash("key", "class")).drop("class")
        for side in (longer, shorter)
    )
    # Settled lines probe with the bitwise complement of their key, under which only unsettled lines are indexed.
    complement = F.bitwise_not("key")
    needs_complement = ~F.col("settled") & _bitmap_filter(
        longer.filter("settled").select("key"), workspace
    )
    probes = longer.withColumn(
        "key", F.when(F.col("settled"), complement).otherwise(F.col("key"))
    ).drop("settled")
    index = shorter.withColumn(
        "key",
        F.explode(
            F.when(needs_complement, F.array("key", complement)).otherwise(
                F.array("key")
            )
        ),
    )

    positions = size - F.col("left"), other_size - F.col("other_left")
    known_mismatches = sum(
        F.least(position, F.lit(_EXACT_COUNT_LIMIT)) for position in positions
    )
    is_longer = (size > other_size) | (
        (size == other_size) & (F.col("id") > F.col("other_id"))
    )
    passes_positional_filter = F.least("left", "other_left") >= _min_overlap(
        ratio, "other"
    )
    is_candidate = (
        is_longer
        & passes_positional_filter
        & _passes_candidate_filters(ratio, "other", known_mismatches)
    )
    return _join_postings(probes, index).withColumn("possible", is_candidate)


def _join_postings(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join probe postings to index postings on ``key``, prefixing the index columns with ``other_``.

    Each column takes eight bytes in a shuffled row, so a posting's two counts are packed into one long.
    """
    counts = (
        F.shiftleft(F.col("size").cast("long"), 32)
        .bitwiseOR(F.col("left"))
        .alias("counts")
    )
    probe_side, index_side = (
        postings.select("key", "id", "bitmap", counts) for postings in (probes, index)
    )
    joined = probe_side.join(
        index_side.toDF("key", "other_id", "other_bitmap", "other_counts"), "key"
    )
    for side in ("", "other_"):
        packed_counts = F.col(f"{side}counts")
        size = F.shiftright(packed_counts, 32).cast("int")
        remaining = packed_counts.bitwiseAND(2**32 - 1).cast("int")
        joined = joined.withColumns({f"{side}size": size, f"{side}left": remaining})
    return joined


def _size_class(size: Column) -> Column:
    """Bucket ``size`` on a logarithmic scale with base 1.5."""
    return F.floor(F.log(size) / math.log(1.5)).cast("int")


def _build_postings(
    signatures: DataFrame, overlap_ratio: Fraction, partners_from: Column
) -> DataFrame:
    """Emit a posting for each ``key`` a line could share with a line that has at least ``overlap_ratio`` of its tokens.

    A pair only needs to be found at its first common token. If that token is frequent and the pair's shorter line is
    short, the key also includes the second common token, which separates lines that only share a template. All tokens
    before the first common one are known mismatches, so some are counted exactly and removed from the bitmap, where
    they could cancel out.

    Args:
        partners_from: Minimum size of the shorter line in a pair.
    """
    size = F.col("size")
    position = F.col("position")
    remaining_bitmap = F.col("bitmap")
    # Unrolled because Spark generates code for this expression but would interpret a lambda.
    for i in range(_EXACT_COUNT_LIMIT):
        remaining_bitmap = remaining_bitmap.bitwiseXOR(
            F.when(position > i, _bit_mask(F.get("prefix", i))).otherwise(0)
        )
    prefix_length = size - _ceil_multiply(size, overlap_ratio) + 1
    tokens = signatures.select(
        "*",
        F.posexplode(F.slice("prefix", 1, prefix_length)).alias("position", "token"),
    )

    # A second position equal to the token's own position denotes a single-token key.
    is_frequent = F.shiftright("token", _HASH_BITS) >= _FREQUENT_LEVEL
    start = F.when(is_frequent & (size <= _SHORT_LINE), position + 1).otherwise(
        position
    )
    stop = F.when(
        is_frequent & (partners_from <= _SHORT_LINE), prefix_length
    ).otherwise(position)
    token_pairs = tokens.withColumn("second", F.explode(F.sequence(start, stop)))
    key = F.hash(
        "token", F.when(F.col("second") > position, F.get("prefix", F.col("second")))
    )
    postings = token_pairs.withColumns(
        {"key": key, "left": size - position, "bitmap": remaining_bitmap}
    )
    return postings.select("key", "id", "settled", "size", "left", "bitmap")


def _order_pairs_by_position(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Resolve id pairs to line positions, ordered as an unsettled line and an earlier line."""
    symmetric_pairs = pairs.distinct().select(
        F.inline(F.arrays_zip(F.array("id", "other_id"), F.array("other_id", "id")))
    )
    positions = signatures.select("id", *_LINE_POSITION_COLS, "settled").hint(
        "shuffle_hash"
    )
    joined = (
        symmetric_pairs.toDF("id", "earlier_id")
        .join(positions, "id")
        .join(_add_earlier_prefix(positions), "earlier_id")
    )
    return joined.filter(_is_after_earlier_line() & ~F.col("settled"))


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the position of the later line in each pair that meets the similarity threshold.

    One match is enough, so a line's other candidates are checked only if its earliest candidate fails.
    """
    earlier_cols = [f"earlier_{name}" for name in _LINE_POSITION_COLS]
    pairs = workspace.save(pairs.select(*_LINE_POSITION_COLS, *earlier_cols).distinct())
    positions = (
        pairs.select(_LINE_POSITION_COLS).union(pairs.select(earlier_cols)).distinct()
    )
    # The bitmap filter drops most other lines before the shuffle. Duplicate rows have the same line at the same position.
    candidate_lines = lines.filter(_bitmap_filter(positions, workspace)).dropDuplicates(
        _LINE_POSITION_COLS
    )
    candidate_lines = candidate_lines.join(
        positions.hint("shuffle_hash"), _LINE_POSITION_COLS, "semi"
    )
    token_sets = workspace.save(
        candidate_lines.select(
            *_LINE_POSITION_COLS,
            _token_set(F.col("line"), _hash_token, _hash_token(F.lit(""))).alias(
                "tokens"
            ),
        )
    )

    def filter_matches(candidates: DataFrame) -> DataFrame:
        joined = candidates.join(token_sets, _LINE_POSITION_COLS).join(
            _add_earlier_prefix(token_sets), earlier_cols
        )
        with_sizes = joined.withColumns(
            {"size": F.size("tokens"), "earlier_size": F.size("earlier_tokens")}
        )
        overlap = F.size(F.array_intersect("tokens", "earlier_tokens"))
        return with_sizes.filter(overlap >= _min_overlap(ratio)).select(
            _LINE_POSITION_COLS
        )

    earliest_pairs = (
        pairs.groupBy(_LINE_POSITION_COLS)
        .agg(F.min(F.struct(*earlier_cols)).alias("first"))
        .select(*_LINE_POSITION_COLS, "first.*")
    )
    matched = workspace.save(filter_matches(earliest_pairs))
    return matched.union(
        filter_matches(pairs.join(matched, _LINE_POSITION_COLS, "anti")).distinct()
    )
