"""Exact similarity join of lines on word-level edit distance, using only DataFrame functions.

Each line is split into disjoint *segments*, and one edit changes at most one of them. If a line allows k
edits, every similar line of equal or shorter length therefore contains one of any k + 1 segments as a
sliding *window* (Qin et al., 2011). Segments of a shared passage are grouped into a *block*, so candidate
pairs are generated per passage rather than per segment. In a large corpus most candidates are false
positives. A bitmap *sketch* of each line's words prunes those cheaply, and the rest are verified inside
the same join, so it emits only true matches.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    decode,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log,
    lpad,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.graph.components import connected_components, remap_groups
from rookery.operators.aggregates import top_per_group
from rookery.operators.columns import with_columns_evaluated_once
from rookery.storage.scratch import Workspace

SEGMENT_WORDS = 4
# There is one window per word, so large corpora are shuffled in several passes to limit disk usage.
PASS_WORDS = 8_000_000
MAX_PASSES = 3
# To shrink the shuffle, each window is packed into one long: these fields, low bits first, then a hash `key`.
RUN_BITS = {"is_segment": 1, "band": 6, "start": 9}
# Each of these columns holds 64 bits of the sketch.
SKETCH = [f"sketch_{part}" for part in range(8)]
# Longer lines would saturate the sketch, so they bypass the sketch filter.
SKETCH_WORDS = 2048
# Above roughly this length sketches admit false positives, so a line's distinct words are stored too.
LONG_WORDS = 256
# Comparing against leaders is only a fast path for large buckets: unconnected pairs are still searched in full.
CROWD_LINES = 5
CROWDS_TRIED = 4
# Skewed buckets (`spot`) are split across tasks: the target lines per tile and the cap on the tile count.
TILE_LINES = 2048
MAX_TILES = 32


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines when the longer has `length` words."""
    return floor((1 - min_similarity) * length + 5e-7).cast("int")


def encode_as_chars(hashes: Column) -> Column:
    """Encode an array of word hashes as a string with one character per word, for use with `levenshtein`."""
    code_points = transform(
        hashes, lambda x: lpad(F.hex(0x10000 + pmod(x, lit(0x100000))), 8, "0")
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def verify_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the node pairs that meet `min_similarity`. In `pairs`, each node is followed by its encoded line."""
    max_edits = max_edit_distance(
        greatest(F.length("a_spelled"), F.length("b_spelled")), min_similarity
    )
    distance = call_function(
        "levenshtein", col("a_spelled"), col("b_spelled"), max_edits
    )
    return (
        pairs.toDF("a", "a_spelled", "b", "b_spelled")
        .filter(distance >= 0)
        .select("a", "b")
    )


def word_hashes(words: Column) -> Column:
    """Hash each word for lookup and comparison."""
    return transform(words, lambda word: F.hash(word))


def search_columns(hashes: Column, min_similarity: float) -> list[Column]:
    """Return the columns that `similar_groups` requires. Materialise them first to make the `line` ids stable.

    `codes` holds the line's `word_hashes`, and `widths` the segment widths that a similar line may use.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    length = size(hashes)

    def is_compatible_length(other_length: Column) -> Column:
        return max_edit_distance(other_length, min_similarity) >= greatest(
            other_length - length, lit(1)
        )

    match_lengths = F.filter(
        sequence(length, ceil(length / min_similarity).cast("int")),
        is_compatible_length,
    )
    widths = array_distinct(
        transform(match_lengths, lambda n: _segment_width(n, min_similarity))
    )
    # If a line fits two more full-width segments than it needs, every longer line has enough as well.
    is_long = max_edit_distance(length, min_similarity).between(
        1, length / SEGMENT_WORDS - 3
    )
    return [
        monotonically_increasing_id().alias("line"),
        length.alias("length"),
        hashes.alias("codes"),
        when(is_long, array(lit(SEGMENT_WORDS))).otherwise(widths).alias("widths"),
    ]


def similar_groups(
    lines: DataFrame, n_words: int, min_similarity: float, workspace: Workspace
) -> DataFrame:
    """Return `place` and `group` for each line with a near duplicate. `lines` must be materialised and distinct.

    Each line is first compared with the leaders of its blocks, which connects large near-duplicate clusters
    in linear time. All candidate pairs still in different groups are then verified. That takes quadratic
    time, but not quadratic space, for lines that share most of their words without being similar.
    """
    n_passes = min(n_words // PASS_WORDS + 1, MAX_PASSES)
    # Each pass's shuffle files are freed before the next pass.
    window_shards = (
        _explode_windows(lines, min_similarity, shard, n_passes)
        for shard in range(n_passes)
    )
    with Workspace(lines.sparkSession, "matches") as match_workspace:
        matches = [
            match_workspace.store(_match_windows(windows, min_similarity), "pass")
            for windows in window_shards
        ]
        block_postings = _block_postings(
            reduce(DataFrame.union, matches), lines, min_similarity
        )
        postings = workspace.store(
            _bucket_postings(block_postings, min_similarity), "holders"
        )
    candidates = lines.join(
        postings.select("line").hint("shuffle_hash"), "line", "semi"
    )
    sketches = workspace.store(
        _with_sketches(workspace.store(candidates.drop("widths"), "involved")),
        "described",
    )

    leader_pairs = _leader_pairs(postings, sketches, min_similarity)
    leader_groups = connected_components(
        _links(leader_pairs, min_similarity), workspace
    ).toDF("line", "group")
    tiled = (
        workspace.store(_assign_tiles(postings, leader_groups), "tiled")
        .hint("shuffle_hash")
        .join(sketches, "line")
    )
    cross_group_edges = _links(
        _cross_group_pairs(tiled, min_similarity), min_similarity
    ).distinct()
    merged_groups = connected_components(cross_group_edges, workspace).toDF(
        "line", "group"
    )
    members = remap_groups(leader_groups, merged_groups).union(
        merged_groups.join(leader_groups, "line", "anti")
    )
    return workspace.store(
        sketches.select("line", "place").join(members, "line").drop("line"), "members"
    )


def _segment_width(length: Column, min_similarity: float) -> Column:
    return least(
        (length / (max_edit_distance(length, min_similarity) + 1)).cast("int"),
        lit(SEGMENT_WORDS),
    )


def _explode_windows(
    lines: DataFrame, min_similarity: float, share: int, n_shards: int
) -> DataFrame:
    """Return `line` and a packed `run` for each window in shard `share`. Equal windows hash to the same shard.

    Start offsets are clamped to their bit field's maximum, which can only understate the shift between windows.
    """
    length, width = col("length"), col("width")
    is_own_width = (width == _segment_width(length, min_similarity)) & (
        max_edit_distance(length, min_similarity) > 0
    )
    with_width = lines.withColumn("width", explode("widths"))
    with_width = with_columns_evaluated_once(
        with_width, {"is_own_width": is_own_width, "band": _length_band(length)}
    )
    windows = with_width.withColumn(
        "start", explode(sequence(lit(0), length - width, lit(1)))
    )
    shard_windows = windows.filter(
        f"pmod(hash(codes[start], codes[start + width - 1]), {n_shards}) = {share}"
    )
    words = (
        expr(f"if({offset} < width, codes[start + {offset}], NULL)")
        for offset in range(SEGMENT_WORDS)
    )
    fields = {
        "is_segment": expr("if(is_own_width AND start % width = 0, 1, 0)"),
        "band": col("band"),
        "start": least("start", lit(2 ** RUN_BITS["start"] - 1)),
    }
    packed = xxhash64(*words)
    for name, n_bits in reversed(RUN_BITS.items()):
        packed = shiftleft(packed, n_bits).bitwiseOR(fields[name])
    return shard_windows.select(
        coalesce("line", lit(0)).alias("line"), packed.alias("run")
    )


def _unpack_run() -> dict[str, Column]:
    """Unpack the `run` column into its bit fields and hash `key`."""
    fields, packed = {}, col("run")
    for name, n_bits in RUN_BITS.items():
        fields[name], packed = packed.bitwiseAND(2**n_bits - 1).cast(
            "int"
        ), shiftright(packed, n_bits)
    return {**fields, "key": packed}


def _length_band(length: Column) -> Column:
    """Map a length to one of 64 logarithmic bands, spaced about 10% apart."""
    return least((log(length) * 10).cast("int"), lit(63))


def _match_windows(windows: DataFrame, min_similarity: float) -> DataFrame:
    """Return windows that match another segment in a line of compatible length, with the match count `n_equal`.

    `block` is the id of the line with the lowest hash among those with that segment, so segments of one
    passage usually share it. `shift` is the window's word offset relative to the segment in that line.
    """
    fields = _unpack_run()
    is_segment = fields["is_segment"] == 1
    sort_key = shiftleft(xxhash64("line"), RUN_BITS["start"]) + col("start")
    min_band = greatest(
        fields["band"] - math.ceil(1e-3 - 10 * math.log(min_similarity)), lit(0)
    )
    band_mask = expr("shiftleft(-1L, lowest) & shiftrightunsigned(-1L, 63 - band)")
    partitioned = windows.repartition(fields["key"])
    # Segments are a subset of windows. Spark would push a filter below the exchange and shuffle them twice.
    segments = partitioned.withColumn("once", explode(when(is_segment, lit([True]))))
    segment_index = (
        segments.withColumns({**fields, "lowest": min_band})
        .groupBy("key")
        .agg(
            min_by("line", sort_key).alias("block"),
            F.min(sort_key)
            .bitwiseAND(2 ** RUN_BITS["start"] - 1)
            .cast("int")
            .alias("block_start"),
            count("*").alias("n_equal"),
            bit_or(band_mask).alias("bands"),
        )
    )
    matched = partitioned.join(
        segment_index.hint("shuffle_hash"), fields["key"] == col("key")
    )
    is_compatible_band = getbit("bands", fields["band"]) == 1
    return matched.filter(
        expr("line <> block OR n_equal > 1") & is_compatible_band
    ).select(
        "block",
        "line",
        "n_equal",
        (fields["start"] - col("block_start")).alias("shift"),
        is_segment.alias("is_segment"),
    )


def _block_postings(
    matches: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one posting per `line` and matching `block`, with its minimum and maximum shift.

    `weight` grows with the frequency of the segments that the line matches in the block. `is_probe` marks
    the blocks it must search for similar lines. A line that allows k edits needs only k + 1 segments, so it
    skips the most frequent blocks where possible (prefix filtering).
    """
    # A unique segment is counted once per matching window. Overcounting only means fewer blocks are skipped.
    segment_cols = {"line": col("block"), "shift": lit(0), "is_segment": lit(True)}
    all_matches = matches.union(matches.filter("n_equal = 1").withColumns(segment_cols))
    # A line's matches are spread across partitions, so map-side aggregation would only widen the rows.
    postings = (
        all_matches.repartition("line")
        .groupBy("line", "block")
        .agg(
            count_if("is_segment").alias("n_segments"),
            F.min("shift").alias("low_shift"),
            F.max("shift").alias("high_shift"),
            F.sum("n_equal").alias("weight"),
        )
    )
    with_length = postings.join(
        lines.select("line", "length").hint("shuffle_hash"), "line"
    )
    length = col("length")
    n_segments = col("n_segments")
    n_surplus = (
        floor(length / _segment_width(length, min_similarity))
        - max_edit_distance(length, min_similarity)
        - 1
    )
    weight_window = Window.partitionBy("line").orderBy(desc("weight"), "block")
    cumulative_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_skipped = F.sum(when(n_segments <= n_surplus, n_segments)).over(cumulative_window)
    is_probe = (n_segments > 0) & (greatest(n_segments, n_skipped) > n_surplus)
    return with_length.withColumn("is_probe", is_probe).drop("n_segments")


def _bucket_postings(postings: DataFrame, min_similarity: float) -> DataFrame:
    """Replicate each posting to the buckets where it probes another line (`is_probe`) or is probed (`is_sought`).

    A bucket (`spot`) is one length band of a block. A line is indexed in its own band and probes every band
    that could contain a similar line of equal or shorter length.
    """
    length = col("length")
    max_length_diff = when(
        col("is_probe"), max_edit_distance(length, min_similarity)
    ).otherwise(0)
    bands = sequence(
        _length_band(greatest(length - max_length_diff, lit(1))), _length_band(length)
    )
    bucket_key = shiftleft("block", RUN_BITS["band"]) + col("band")
    with_band = postings.withColumn("band", explode(bands))
    bucketed = with_band.withColumns(
        {"spot": bucket_key, "is_sought": col("band") == _length_band(length)}
    )

    def has_counterpart(role_col: str, other_role_col: str) -> Column:
        n_other_role = count_if(other_role_col).over(Window.partitionBy("spot"))
        return col(role_col) & (n_other_role > col(other_role_col).cast("int"))

    roles = {
        "is_probe": has_counterpart("is_probe", "is_sought"),
        "is_sought": has_counterpart("is_sought", "is_probe"),
    }
    return (
        bucketed.drop("block", "band")
        .withColumns(roles)
        .filter("is_probe OR is_sought")
    )


def _with_sketches(lines: DataFrame) -> DataFrame:
    """Add each line's encoded string (`spelled`) and a bitmap sketch that hashes each word occurrence to a bit.

    `n_hidden` bounds the words lost to bit collisions. Long lines keep their distinct hashes in `vocabulary`.
    """
    length = col("length")
    # Spark sorts an array much faster when its elements are known to be non-nullable.
    with_sorted = lines.filter(length <= SKETCH_WORDS).withColumn(
        "codes", sort_array(array_compact("codes"))
    )
    words = with_sorted.select("*", posexplode_outer("codes").alias("at", "code"))
    bits = words.select(
        "line", expr("hash(code, at - array_position(codes, code)) AS bit")
    )
    sketch_aggs = (
        expr(
            f"bit_or(if((bit >>> 6 & {len(SKETCH) - 1}) = {part}, shiftleft(1L, bit), 0L)) AS {name}"
        )
        for part, name in enumerate(SKETCH)
    )
    vocabulary = when(length > LONG_WORDS, array_distinct("codes"))
    encoded = lines.withColumns(
        {"spelled": encode_as_chars(col("codes")), "vocabulary": vocabulary}
    ).drop("codes")
    sketches = encoded.join(
        bits.groupBy("line").agg(*sketch_aggs).hint("shuffle_hash"), "line", "left"
    )
    n_set_bits = zeroifnull(reduce(operator.add, map(bit_count, SKETCH)))
    return sketches.withColumn("n_hidden", length - n_set_bits).fillna(-1, SKETCH)


def _as_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename `line` to `side` and prefix the line's attribute columns with it, for one side of a pair join.

    Numeric columns are made non-nullable. With null checks, the generated join code is too large for the JVM
    to compile.
    """
    numeric_cols = ("group", "length", "low_shift", "high_shift", "n_hidden", *SKETCH)
    non_nullable = df.withColumns(
        {name: coalesce(name, lit(0)) for name in numeric_cols if name in df.columns}
    )
    renames = {
        name: f"{side}_{name}" for name in (*numeric_cols, "spelled", "vocabulary")
    }
    return non_nullable.withColumnsRenamed({"line": side, **renames})


def _min_insertions() -> Column:
    """Return a lower bound on the insertions into `a` needed to align a window it shares with a shorter `b`."""
    prefix_insertions = expr("greatest(b_low_shift - a_high_shift, 0)")
    return prefix_insertions + expr(
        "greatest((b_length - b_high_shift) - (a_length - a_low_shift), 0)"
    )


def _remaining_edits(min_similarity: float) -> Column:
    """Return an upper bound on a pair's edit budget after one edit per unmatched word of the longer line."""
    max_length = greatest("a_length", "b_length")
    n_shared_bits = reduce(
        operator.add, (expr(f"bit_count(a_{name} & b_{name})") for name in SKETCH)
    )
    max_overlap = least(
        n_shared_bits + least("a_n_hidden", "b_n_hidden"), "a_length", "b_length"
    )
    return max_edit_distance(max_length, min_similarity) - (max_length - max_overlap)


def _leader_pairs(
    postings: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with a few bucket leaders that may be similar to it. Each line starts as its own group.

    A large bucket's first leader is its most representative indexed line. In case that one is an outlier,
    a second leader is chosen pseudo-randomly by hash.
    """
    leaders = max_by("line", expr("weight / length")), min_by(
        "line", xxhash64("spot", "line")
    )
    buckets = (
        postings.filter("is_sought")
        .groupBy("spot")
        .agg(count("*").alias("n_lines"), array(*leaders).alias("leaders"))
    )
    buckets = buckets.filter(col("n_lines") >= CROWD_LINES).hint("shuffle_hash")
    probes = postings.filter("is_probe").join(buckets, "spot")
    top_probes = top_per_group(probes, ["line"], [desc("weight"), "spot"], CROWDS_TRIED)
    pairs = top_probes.select("line", explode("leaders").alias("leader")).filter(
        "line <> leader"
    )
    pairs = (
        pairs.select(least("line", "leader"), greatest("line", "leader"))
        .toDF("a", "b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            _as_pair_side(sketches.withColumn("group", col("line")), side).hint(
                "merge"
            ),
            side,
        )
    return pairs.withColumn("may_link", _remaining_edits(min_similarity) >= 0).filter(
        "may_link"
    )


def _assign_tiles(postings: DataFrame, line_groups: DataFrame) -> DataFrame:
    """Return the postings of multi-group buckets with their `group`, `tile` and the `n_tiles` to probe.

    A bucket's largest group occupies the last tiles and probes only the others, which avoids a self-join.
    If that group is small it gets no dedicated tiles, since every probe is replicated once per tile.
    """
    with_group = postings.join(line_groups.hint("shuffle_hash"), "line", "left")
    with_group = with_group.withColumn("group", coalesce("group", "line")).drop(
        "weight", "length"
    )

    def count_tiles(n_lines: Column) -> Column:
        return least(ceil(n_lines / TILE_LINES), lit(MAX_TILES))

    n_isolated = when(
        F.max("count") >= TILE_LINES / MAX_TILES, F.max("count")
    ).otherwise(0)
    bucket_stats = (
        with_group.groupBy("spot", "group")
        .count()
        .groupBy("spot")
        .agg(
            count("*").alias("n_groups"),
            max_by("group", expr("shiftleft(count, 32) + hash(group)")).alias(
                "largest"
            ),
            count_tiles(n_isolated).alias("n_inner"),
            count_tiles(F.sum("count") - n_isolated).alias("n_outer"),
        )
    )
    is_isolated = expr("n_inner > 0 AND group = largest")
    n_shared_tiles = col("n_outer")
    salt = xxhash64("line")
    return with_group.join(
        bucket_stats.filter("n_groups > 1").hint("shuffle_hash"), "spot"
    ).select(
        *with_group.columns,
        when(is_isolated, n_shared_tiles + pmod(salt, "n_inner"))
        .otherwise(pmod(salt, n_shared_tiles))
        .alias("tile"),
        when(is_isolated, n_shared_tiles)
        .otherwise(n_shared_tiles + col("n_inner"))
        .alias("n_tiles"),
    )


def _cross_group_pairs(tiled: DataFrame, min_similarity: float) -> DataFrame:
    """Return all candidate pairs of lines `a` and `b` from different groups, where `b` is no longer than `a`."""
    probes = tiled.filter("is_probe").withColumn(
        "tile", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    pairs = _as_pair_side(probes, "a").join(
        _as_pair_side(tiled.filter("is_sought"), "b").hint("merge"), ["spot", "tile"]
    )
    is_eligible = expr(
        "a_group <> b_group AND (b_length < a_length OR b_length = a_length AND b < a)"
    )
    is_candidate = is_eligible & (_remaining_edits(min_similarity) >= _min_insertions())
    return pairs.withColumn("may_link", is_candidate).filter("may_link")


def _links(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the group ids of the `pairs` that meet `min_similarity`. Spark pushes this filter into their join.

    Long lines saturate their sketches, so they are prefiltered on the number of words absent from `b`: first
    distinct words, which is fast and rejects most pairs, then all occurrences. Both take linear time.
    """
    max_edits = max_edit_distance(greatest("a_length", "b_length"), min_similarity)
    n_distinct_absent = array_size(array_except("a_vocabulary", "b_vocabulary"))
    n_absent = expr("length(translate(a_spelled, b_spelled, ''))")
    is_short = least("a_length", "b_length") <= LONG_WORDS
    passes_prefilter = is_short | (
        (n_distinct_absent <= max_edits) & (n_absent <= max_edits)
    )
    distance = call_function(
        "levenshtein", col("a_spelled"), col("b_spelled"), max_edits
    )
    # Spark may reorder filters, so only a conditional guarantees that cheap checks run before expensive ones.
    guarded_distance = when(col("may_link") & passes_prefilter, distance)
    return pairs.filter(guarded_distance >= 0).select("a_group", "b_group")
