"""Near-duplicate line removal using an exact set-similarity join built on the DataFrame API.

The join sorts each line's words by ascending frequency and applies the prefix, length and positional filters from
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), plus the parity bitmap from Sandes
et al., "Bitmap Filter" (2017). The filters operate on hashed words and have no false negatives unless two words in
the same line have a 64-bit hash collision.

Exact duplicates are dropped first, and the remaining lines are reduced to compact sketches. An initial join finds
candidate lines that may have a match. Text is fetched only for those, and every match is verified on the actual words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    log2,
    ltrim,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from orderflow.llm.corpus import DOC_KEY_COLUMNS, join_doc_results, key_columns, settle
from orderflow.operators.joins import estimated_bytes, shuffle_partitions, union_all
from orderflow.session import RUNTIME_FILTERS, with_settings

_WHITESPACE = " \t\x0b\x0c\r"
# A token encodes a word as a sortable integer: frequency level in the high bits, hash in the low 48 bits.
_HASH_BITS = 48
_LEVEL_BITS = 7
_LEVELS_PER_DOUBLING = 4
_COUNTERS_PER_DOCUMENT = 256
# Each counting task shuffles all its counters, so give it at least this much input unless that leaves cores idle.
_BYTES_PER_COUNTING_TASK = 256 << 20
_MAX_COUNTING_TASKS = 1 << 20
# Spark's fast hash map holds 2^16 groups by default; keys that do not fit need a second lookup.
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# The vectorized (columnar) map is less than half the size, which reduces CPU cache misses.
_VECTORIZED_HASH_MAP_CONF = "spark.sql.codegen.aggregate.map.vectorized.enable"
# Intermediate tables hold mostly hashes, so Parquet would build a dictionary only to discard it.
_PARQUET_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Number of tokens per line whose parity bitmap updates are unrolled, in blocks, for codegen.
_UNROLLED_TOKENS = 64
_BLOCK_TOKENS = 16
# Approximate maximum bucket size when comparing lines that share a token with their neighbours.
_CELL_LINES = 4096
_NEIGHBOURS = 6
# Prefix tokens are hashed into a space of this size.
_TOKEN_SPACE_SIZE = 1 << 32
_SAMPLED_SHARE = 0.01
# Comparison tolerance, so that rounding errors cannot drop a pair that is exactly at the threshold.
_EPSILON = 1e-6
# Exclusive upper bound on the pre-filter's bit shift, which keeps the scaled tolerance well below one word.
_MAX_SHIFT = 8


def dedupe_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    n_counters: int = 1 << 20,
    n_passes: int = 2,
) -> DataFrame:
    """Remove lines from ``text`` that are near duplicates of any earlier line in the corpus.

    Lines are split on ``\\n`` and words on ASCII whitespace; matching is case-sensitive. Lines match if their word sets
    have a Jaccard similarity of at least ``threshold``, even if the earlier line is itself removed. Blank lines are
    always kept. Adds ``n_lines`` and ``n_removed_lines``. Null text stays null and has zero lines; text with all lines
    removed becomes empty. Duplicate rows count as one document and are not deduplicated against each other. See the
    package docstring for null ids, ties, extra columns and empty tables.

    Two parameters affect performance only. Corpus-wide word frequencies are stored in up to ``n_counters`` hashed
    counters, held by every task. The joins are split into ``n_passes`` passes to reduce peak disk usage.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(threshold)
    texts = docs.select(*key_columns(), "text")
    with with_settings(docs.sparkSession, _PARQUET_NO_DICTIONARY_OPTIONS):
        sketches = settle(
            _sketch_lines(
                _deduplicate_exact_lines(_explode_lines(texts)),
                _build_frequency_sketch(texts, n_counters),
                jaccard,
            ),
            "line-sketches",
        )
        candidates = _fetch_candidate_sketches(
            _find_candidate_line_ids(sketches, jaccard, n_passes), sketches, texts
        )
        near_duplicates = _find_near_duplicates(candidates, jaccard, n_passes)
        return _rebuild_texts(
            docs,
            settle(_retained_line_numbers(sketches, near_duplicates), "kept-lines"),
        )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Bounds and filter predicates derived from a Jaccard threshold. Lines are passed as struct columns."""

    threshold: float

    def prefix_length(self, size: Column) -> Column:
        """Return the length of the rarest-first prefix that must share a word with any matching line."""
        return (size - ceil(size * self.threshold - _EPSILON) + 1).cast("int")

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of words two lines must share to match."""
        return (size + other_size) * (self.threshold / (1 + self.threshold)) - _EPSILON

    def may_match(self, one: Column, other: Column) -> Column:
        """Apply the length and bitmap filters. Each word in the symmetric difference flips at most one parity bit."""
        size, other_size = one["size"], other["size"]
        even_distance, odd_distance = (
            bit_count(one[half].bitwiseXOR(other[half])) for half in ("even", "odd")
        )
        bitmap_filter = (
            even_distance + odd_distance
            <= size + other_size - 2 * self.overlap(size, other_size)
        )
        length_filter = (
            least(size, other_size)
            >= greatest(size, other_size) * self.threshold - _EPSILON
        )
        # Pre-filtering on half the bitmap rejects nearly all pairs without floating-point math or overflow checks.
        return self.may_differ_by(even_distance, size) & bitmap_filter & length_filter

    def may_differ_by(self, n_words: Column, size: Column) -> Column:
        """Check a loose bound: a match shares at least ``threshold / (1 - threshold)`` words per differing word."""
        shifts = [
            shift
            for shift in range(_MAX_SHIFT)
            if (1 - self.threshold) * (1 << shift) <= self.threshold
        ]
        return shiftleft(n_words, max(shifts)) <= size if shifts else lit(True)

    def may_meet(self, one: Column, other: Column) -> Column:
        """Apply all filters to two entries for the same token, skipping pairs already compared on the previous token."""
        positional_filter = least(one["rest"], other["rest"]) >= self.overlap(
            one["size"], other["size"]
        )
        return (
            self.may_match(one, other)
            & positional_filter
            & (one["before"] != other["before"])
        )

    def matches(self, one: Column, other: Column) -> Column:
        """Verify a match on the actual words, deriving the intersection size from the union and the known set sizes."""
        union_size = F.size(
            array_union(_split_words(one["line"]), _split_words(other["line"]))
        )
        return one["size"] + other["size"] - union_size >= self.overlap(
            one["size"], other["size"]
        )


def _contains_bytes(text: Column, substring: str) -> Column:
    return contains(text.cast("binary"), lit(substring.encode()))


def _normalize_whitespace(text: Column) -> Column:
    """Replace word separators with plain spaces. Splitting on one character is much cheaper than on a regex."""
    other_whitespace = _WHITESPACE.replace(" ", "")
    has_other_whitespace = reduce(
        or_, (_contains_bytes(text, char) for char in other_whitespace)
    )
    return when(
        has_other_whitespace, regexp_replace(text, f"[{other_whitespace}]", " ")
    ).otherwise(text)


def _split_words(normalized_line: Column) -> Column:
    line = trim(normalized_line)
    return split(
        when(
            _contains_bytes(normalized_line, "  "), regexp_replace(line, "  +", " ")
        ).otherwise(line),
        " ",
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank, whitespace-normalized ``line``, with its document key and line number in ``place``."""
    lines = texts.select(
        *DOC_KEY_COLUMNS,
        posexplode(split(_normalize_whitespace(col("text")), "\n")).alias(
            "line_no", "line"
        ),
    )
    return lines.select(
        struct(*DOC_KEY_COLUMNS, "line_no").alias("place"), "line"
    ).filter("ltrim(line) != ''")


@dataclass(frozen=True)
class _WordFrequencySketch:
    """Log-scaled counts of hashed words, stored as an array of one-byte ``levels`` that fits in CPU cache."""

    levels: Column
    mask: int


def _build_frequency_sketch(texts: DataFrame, n_counters: int) -> _WordFrequencySketch:
    """Count word frequencies using a power-of-two number of hashed counters."""
    spark = texts.sparkSession
    mask = (
        1
        << (
            min(n_counters, _COUNTERS_PER_DOCUMENT * texts.count() + 1).bit_length() - 1
        )
    ) - 1
    n_tasks = min(
        estimated_bytes(texts) // _BYTES_PER_COUNTING_TASK, _MAX_COUNTING_TASKS
    )
    lines = _explode_lines(
        texts.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))
    )
    words = lines.select(explode(split("line", " ")).alias("word"))
    # Aggregate before the union so words are hashed and counted in one codegen loop without materializing rows.
    counts = words.groupBy(xxhash64("word").bitwiseAND(mask).alias("id")).count()
    level = least(
        floor(log2(col("count") + 1) * _LEVELS_PER_DOUBLING),
        lit((1 << _LEVEL_BITS) - 1),
    )
    # Every counter gets a level-zero placeholder. For non-zero counters, the actual level sorts directly after it.
    entries = counts.select("id", level.alias("level")).union(
        spark.range(mask + 1).select("id", lit(0))
    )
    sorted_entries = sort_array(
        collect_list(shiftleft("id", _LEVEL_BITS) + col("level"))
    )
    collected_levels = entries.agg(
        transform(
            sorted_entries, lambda entry: (entry % (1 << _LEVEL_BITS)).cast("byte")
        ).alias("listed")
    )
    levels = F.filter(
        "listed", lambda _, idx: coalesce(get("listed", idx + 1), lit(0)) == 0
    )
    with with_settings(
        spark,
        {
            _FAST_HASH_MAP_BITS_CONF: str(min(max(mask.bit_length(), 16), 20)),
            _VECTORIZED_HASH_MAP_CONF: "true",
        },
    ):
        return _WordFrequencySketch(
            settle(
                collected_levels.select(levels.alias("counters")), "word-counters"
            ).scalar(),
            mask,
        )


def _sketch_lines(
    lines: DataFrame, frequency_sketch: _WordFrequencySketch, jaccard: _JaccardThreshold
) -> DataFrame:
    """Sketch each line as a ``line_id``, a ``shape`` (distinct word count and 128 parity bits) and its rarest tokens.

    ``prefix`` holds 32-bit hashes of those tokens, and ``pivot`` is the first one at their highest frequency level. Words
    shared by a near-duplicate cluster have similar frequencies, so its lines get the same pivot despite any extra words.
    """

    def encode_token(word_hash: Column) -> Column:
        # Levels are never null; marking them non-nullable lets Spark sort the tokens as primitives.
        level = coalesce(
            col("levels")[word_hash.bitwiseAND(frequency_sketch.mask)],
            lit(0).cast("long"),
        )
        return shiftleft(level, _HASH_BITS).bitwiseOR(
            shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )

    # Spark interprets higher-order functions and their inputs. Building the set in its own projection allows codegen.
    hashes = array_distinct(
        transform(_split_words(col("line")), lambda word: xxhash64(word))
    )
    sorted_tokens = sort_array(transform("tokens", encode_token))
    sketch_columns = {
        "size": F.size("tokens"),
        "both": _parity_bitmap("1L"),
        "odd": _parity_bitmap("{token} & 1L"),
        "rarest": F.slice(sorted_tokens, 1, jaccard.prefix_length(F.size("tokens"))),
    }
    token_sets = lines.select(
        monotonically_increasing_id().alias("line_id"), "place", hashes.alias("tokens")
    )
    # Add the counters in a separate projection. Catalyst cannot collapse it into the one that generates the ids, so
    # it inlines them where they are used. Otherwise they would be copied into every row.
    sketches = token_sets.withColumn("levels", frequency_sketch.levels).withColumns(
        sketch_columns
    )
    top_level = f"(element_at(rarest, -1) >> {_HASH_BITS} << {_HASH_BITS})"
    return sketches.selectExpr(
        "line_id",
        "place",
        "struct(size, both ^ odd AS even, odd) AS shape",
        "transform(rarest, token -> hash(token)) AS prefix",
        f"rarest[array_position(sort_array(array_append(rarest, {top_level})), {top_level}) - 1] AS pivot",
    )


def _parity_bitmap(bit_template: str) -> Column:
    """Build a 64-bit bitmap, flipping one bit for each ``{token}`` in ``tokens`` where the SQL ``bit_template`` is 1.

    The leading tokens are unrolled, so only the tails of long lines go through an interpreted lambda.
    """
    mask_template = f"shiftleft({bit_template}, int({{token}} >> 32))"
    block_exprs = {}
    for start in range(0, _UNROLLED_TOKENS, _BLOCK_TOKENS):
        masks = (
            mask_template.format(token=f"get(tokens, {start + offset})")
            for offset in range(_BLOCK_TOKENS)
        )
        block_exprs[start] = " ^ ".join(f"coalesce({mask}, 0L)" for mask in masks)
    tail_tokens = f"slice(tokens, {_UNROLLED_TOKENS + 1}, size(tokens))"
    block_exprs[_UNROLLED_TOKENS] = (
        f"aggregate({tail_tokens}, 0L, (bits, token) -> bits ^ {mask_template.format(token='token')})"
    )
    return expr(
        " ^ ".join(
            f"if(size(tokens) > {start}, {block_expr}, 0L)"
            for start, block_expr in block_exprs.items()
        )
    )


def _deduplicate_exact_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ``line`` by ``place``, dropping exact duplicates before tokenization."""
    # Each task shuffles only its own first occurrence. Leading with the hash avoids most string comparisons in the sort.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("line"), "line").orderBy("place")
    )
    trimmed = lines.withColumn("line", trim("line"))
    return (
        trimmed.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select("place", "line")
    )


def _find_candidate_line_ids(
    sketches: DataFrame, jaccard: _JaccardThreshold, n_passes: int
) -> DataFrame:
    """Return ids of lines that have a hot token or pass the prefix, length and bitmap filters against another line.

    Both sides of the self-join reuse the same shuffle. The positional filter is deferred to later joins because,
    without it, the semi-join short-circuits immediately for lines in a near-duplicate cluster.
    """
    entries = _explode_prefix_tokens(sketches)
    is_hot = _TokenJoin.fitted_to(entries).n_salts > 1

    def find_candidates(pass_entries: DataFrame) -> DataFrame:
        one, other = _join_side_structs(pass_entries)
        join_conditions = [
            one["token"] == other["token"],
            jaccard.may_match(one, other),
            one["line_id"] != other["line_id"],
        ]
        return (
            pass_entries.alias("one")
            .join(pass_entries.alias("other"), join_conditions, "left_semi")
            .select("line_id")
        )

    candidate_ids = _search_in_passes(
        entries.filter(~is_hot), find_candidates, n_passes, "screened-lines"
    )
    return candidate_ids.union(entries.filter(is_hot).select("line_id")).distinct()


def _fetch_candidate_sketches(
    line_ids: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketches for ``line_ids`` with their ``line`` text. Runtime filters prune other rows before shuffling.

    Spark only builds a runtime filter from a scan with a comparison predicate, so both key tables get an always-true one.
    """
    line_ids = settle(line_ids, "candidate-ids").filter("line_id >= 0")
    candidates = sketches.join(line_ids, "line_id", "left_semi")
    by_document = candidates.groupBy(
        struct(*(f"place.{name}" for name in DOC_KEY_COLUMNS)).alias("document")
    )
    doc_sketches = by_document.agg(
        collect_list(struct(*sketches.columns)).alias("sketches")
    )
    with with_settings(texts.sparkSession, RUNTIME_FILTERS):
        doc_sketches = settle(doc_sketches, "candidate-sketches").filter(
            "size(sketches) > 0"
        )
        return settle(_with_line_text(doc_sketches, texts), "candidate-lines")


def _with_line_text(doc_sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode the ``sketches`` of each ``document`` and add the normalized ``line``, splitting each text only once."""
    # A struct join key is null-safe, and a single key needs only one runtime filter.
    join_key = struct(*DOC_KEY_COLUMNS).cast(doc_sketches.schema["document"].dataType)
    joined = texts.select(join_key.alias("document"), "text").join(
        doc_sketches, "document"
    )
    # The join has already partitioned rows by document, so deduplicating here needs no extra shuffle.
    deduplicated = joined.dropDuplicates(["document"])

    def add_line_text(sketch: Column) -> Column:
        return sketch.withField(
            "line", _normalize_whitespace(col("lines")[sketch["place"]["line_no"]])
        )

    doc_lines = deduplicated.select("sketches", split("text", "\n").alias("lines"))
    return doc_lines.select(inline(transform("sketches", add_line_text)))


def _find_near_duplicates(
    lines: DataFrame, jaccard: _JaccardThreshold, n_passes: int
) -> DataFrame:
    """Return the ``place`` of every line that matches an earlier line. The result may contain duplicate rows."""
    sketches = settle(_match_neighbours(lines, jaccard), "neighbours")
    entries = _explode_prefix_tokens(sketches, "matched", "place.doc_id")
    token_join = _TokenJoin.fitted_to(entries)

    def is_candidate_pair(one: Column, other: Column) -> Column:
        # Skip later lines that are already matched: they cannot make this line a duplicate and need no further match.
        can_skip = other["matched"] & coalesce(
            other["doc_id"] > one["doc_id"], lit(False)
        )
        return jaccard.may_meet(one, other) & ~can_skip

    def find_candidates(pass_entries: DataFrame) -> DataFrame:
        return token_join.with_partner(
            _filter_unmatched(pass_entries), pass_entries, is_candidate_pair
        ).distinct()

    unmatched_candidates = _search_in_passes(
        entries, find_candidates, n_passes, "suspects"
    )
    matched_candidates = token_join.with_partner(
        entries.filter(col("matched")), unmatched_candidates, jaccard.may_meet
    ).distinct()
    verified_duplicates = _verify_candidates(
        unmatched_candidates.union(matched_candidates),
        lines.select("line_id", "place", "line"),
        jaccard,
        token_join,
    )
    return sketches.filter(col("matched")).select("place").union(verified_duplicates)


def _search_in_passes(
    entries: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    n_passes: int,
    label: str,
) -> DataFrame:
    pass_inputs = (
        entries.filter(col("token") % n_passes == pass_idx)
        for pass_idx in range(n_passes)
    )
    return union_all(
        [settle(search_fn(pass_entries), label) for pass_entries in pass_inputs]
    )


def _join_side_structs(entries: DataFrame) -> list[Column]:
    """Return a struct of the entry columns for each join alias, ``one`` and ``other``."""
    return [
        struct(*(f"{side}.{name}" for name in entries.columns))
        for side in ("one", "other")
    ]


def _match_neighbours(sketches: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Flag lines as ``matched`` if they match one of the few preceding lines with the same pivot.

    This resolves nearly all lines in a near-duplicate cluster in linear time, so the join need not compare them
    pairwise. The pivot's frequency level determines how many buckets its lines are spread across.
    """
    n_buckets = ceil(
        F.pow(2, shiftright("pivot", _HASH_BITS) / _LEVELS_PER_DOUBLING) / _CELL_LINES
    )
    bucket_window = Window.partitionBy(
        xxhash64("pivot", pmod(xxhash64("line"), n_buckets))
    ).orderBy("place")
    lag_offsets = range(1, _NEIGHBOURS + 1)
    shape = col("shape")
    line_struct = struct("shape.*", "line")
    lag_columns = {
        f"line_{offset}": lag("shaped", offset).over(bucket_window)
        for offset in lag_offsets
    }
    candidates = [
        when(jaccard.may_match(shape, col(name)), col(name)) for name in lag_columns
    ]
    paired = (
        sketches.withColumn("shaped", line_struct)
        .withColumns(lag_columns)
        .withColumn("likely", coalesce(*candidates))
    )
    matched = when(
        isnotnull("likely"), jaccard.matches(col("shaped"), col("likely"))
    ).otherwise(False)
    return paired.select(
        "line_id", "place", "shape", "prefix", matched.alias("matched")
    )


def _explode_prefix_tokens(sketches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per prefix ``token``, with the token count from there on (``rest``) and previous token (``before``).

    For a line's first token, ``before`` is a sentinel unique to that line and greater than any token.
    """
    # Columns read from files are nullable. Marking these non-nullable avoids per-pair null checks in the joins.
    column_paths = {"line_id": "line_id"} | {
        name: f"shape.{name}" for name in ("size", "even", "odd")
    }
    non_null_columns = [
        coalesce(path, lit(0)).alias(name) for name, path in column_paths.items()
    ]
    entries = sketches.select(*non_null_columns, *passthrough_columns, "prefix").select(
        "*", posexplode("prefix").alias("rank", "token")
    )
    prev_token = coalesce(
        get("prefix", col("rank") - 1), col("line_id") + _TOKEN_SPACE_SIZE
    )
    derived_columns = {
        "token": pmod("token", lit(_TOKEN_SPACE_SIZE)),
        "rest": col("size") - col("rank"),
        "before": prev_token,
    }
    return entries.withColumns(derived_columns).drop("prefix", "rank")


def _filter_unmatched(entries: DataFrame) -> DataFrame:
    return entries.filter(~col("matched"))


@dataclass(frozen=True)
class _TokenJoin:
    """Salted semi-join on prefix tokens. Right-side rows for a hot token are spread across ``n_salts`` tasks."""

    n_salts: Column

    @classmethod
    def fitted_to(cls, entries: DataFrame) -> _TokenJoin:
        """Assign each token one salt per shuffle partition it would fill. There are fewer hot tokens than partitions."""
        counts = (
            entries.select("token")
            .sample(_SAMPLED_SHARE, seed=0)
            .groupBy("token")
            .count()
        )
        rows_per_partition = counts.agg(F.sum("count")).scalar() / shuffle_partitions(
            entries
        )
        n_salts = ceil(
            col("count")
            / greatest(rows_per_partition, lit(_CELL_LINES * _SAMPLED_SHARE))
        )
        hot_tokens = dict(
            counts.select("token", n_salts.alias("n")).filter("n > 1").collect()
        )
        salt_counts = map_from_arrays(
            lit(list(hot_tokens)).cast("array<long>"),
            lit(list(hot_tokens.values())).cast("array<long>"),
        )
        return cls(
            when(
                col("token").isin(list(hot_tokens)), salt_counts[col("token")]
            ).otherwise(1)
        )

    def with_partner(
        self,
        left: DataFrame,
        right: DataFrame,
        predicate: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return ``left`` rows that match a ``right`` row on token and ``predicate``, once per salt with a match.

        The semi-join stops at the first match and never materializes pairs.
        """
        token = col("token")
        salted_tokens = sequence(
            token,
            token + (self.n_salts - 1) * _TOKEN_SPACE_SIZE,
            lit(_TOKEN_SPACE_SIZE),
        )
        replicated = left.withColumn("token", explode(salted_tokens)).alias("one")
        salted = right.withColumn(
            "token", token + pmod(F.hash("line_id"), self.n_salts) * _TOKEN_SPACE_SIZE
        ).alias("other")
        one, other = _join_side_structs(left)
        matches = replicated.join(
            salted,
            [col("one.token") == col("other.token"), predicate(one, other)],
            "left_semi",
        )
        return matches.withColumn("token", token % _TOKEN_SPACE_SIZE)


def _verify_candidates(
    candidates: DataFrame,
    lines: DataFrame,
    jaccard: _JaccardThreshold,
    token_join: _TokenJoin,
) -> DataFrame:
    """Rerun the join on the few entries that passed the filters, checking exact word overlap and line order."""

    def is_near_duplicate(one: Column, other: Column) -> Column:
        is_candidate = jaccard.may_meet(one, other) & (other["place"] < one["place"])
        return when(is_candidate, jaccard.matches(one, other))

    candidate_lines = settle(candidates.join(lines, "line_id"), "likely-lines")
    return token_join.with_partner(
        _filter_unmatched(candidate_lines), candidate_lines, is_near_duplicate
    ).select("place")


def _retained_line_numbers(
    first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the line numbers to keep for each document: first occurrences that are not near duplicates."""
    positions = union_all(
        [
            first_occurrences.select("place.*"),
            near_duplicates.select("place.*").withColumnRenamed("line_no", "repeat_no"),
        ]
    )
    retained_line_nos = array_except(collect_list("line_no"), collect_set("repeat_no"))
    return positions.groupBy(*DOC_KEY_COLUMNS).agg(retained_line_nos.alias("kept"))


def _rebuild_texts(docs: DataFrame, retained_line_nos: DataFrame) -> DataFrame:
    def line_no_if_blank(line: Column, line_no: Column) -> Column:
        return when(ltrim(line, lit(_WHITESPACE)) == "", line_no)

    def select_retained_lines(lines: Column) -> Column:
        blank_line_nos = array_compact(transform(lines, line_no_if_blank))
        line_nos = sort_array(concat(coalesce("found.kept", array()), blank_line_nos))
        return struct(
            transform(line_nos, lambda line_no: lines[line_no]).alias("kept"),
            F.size(lines).alias("of"),
        )

    # The single-element array binds the split text to a lambda variable, so it is not split again for every line.
    retained_lines = when(
        isnotnull("docs.text"),
        transform(array(split("docs.text", "\n")), select_retained_lines)[0],
    )
    return join_doc_results(
        docs, retained_line_nos, {"text": retained_lines}
    ).withColumns(
        {
            "text": array_join("text.kept", "\n"),
            "n_lines": expr("coalesce(text.of, 0L)"),
            "n_removed_lines": expr("coalesce(text.of - array_size(text.kept), 0L)"),
        }
    )
