"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame functions.

Lines are compared by their `normalized_words` and match if the edit distance is small. Candidate pairs
come from the exact search in `segments`, or optionally from SimHashes within a small Hamming distance.
A line's `place` is a struct of its row id and line number.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.graph.components import merge_groups
from rookery.llm.corpus import (
    NumberedDocuments,
    restore_document_columns,
    fetch_texts,
    normalized_words,
    has_normalized_words,
    bind_once,
)
from rookery.llm.segments import (
    search_columns,
    similar_groups,
    encode_as_chars,
    verify_pairs,
    word_hashes,
)
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.joins import attach_key_total
from rookery.session import default_settings
from rookery.storage.scratch import Workspace, store

SIMHASH_BITS = 64
VARIANT_COLUMNS = ["digest", "signature"]
# Match words separated only by spaces. Explicitly listed characters match much faster than Unicode classes.
_LATIN1_LOWERCASE = "".join(filter(str.islower, map(chr, range(256))))
_PHRASE = rf"(?! )(?:[ {_LATIN1_LOWERCASE}]++|[\p{{L}}\p{{M}}\p{{N}}]++)++"
# The search stores mostly hashes, which take twice as long to write with Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame, max_distance: int | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Deduplicate lines, keeping the first by `doc_id` and position in each connected component of matches.

    Two lines match if their edit similarity (1 - word-level edit distance / longer length) is at least
    `min_similarity`. The default search finds every match. Returns every input row with its remaining
    `text` and `n_removed_lines`.

    If `max_distance` is set, matching lines must also have SimHashes within that Hamming distance. A
    small value makes the search cheaper, but misses most lines with changed words.

    Lines are split on line feeds and compared in full, regardless of length. Lines with no letter or
    digit are always kept, so null and empty texts are unchanged. Null ids sort last and ties are broken
    by text; among duplicate rows, one keeps its lines. Empty input gives empty output.
    Other columns pass through; an existing `n_removed_lines` column is overwritten.
    """
    numbered = NumberedDocuments(docs)
    with Workspace(docs.sparkSession, "lines") as workspace:
        if max_distance is None:
            with default_settings(docs.sparkSession, _NO_DICTIONARY_OPTIONS):
                exact_dups, members = _link_by_segments(
                    numbered.texts, min_similarity, workspace
                )
        else:
            exact_dups, members = _link_by_signatures(
                numbered.texts, max_distance, min_similarity, workspace
            )
        groups = members.groupBy("group").agg(
            count("*").alias("n_members"), F.min("place").alias("first")
        )
        near_dups = attach_key_total(members, groups, ["group"]).filter(
            "place <> first"
        )
        all_dups = near_dups.select("place").union(exact_dups).select("place.*")
        removals = store(
            all_dups.groupBy("row_id").agg(collect_list("line_no").alias("removed")),
            "removals",
        )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    text = col("doc.text")
    return restore_document_columns(
        numbered.joined(removals),
        text=when(col("removed").isNull(), text).otherwise(
            bind_once(split(text, "\n"), rebuild_text)
        ),
        n_removed_lines=zeroifnull(array_size("removed")),
    )


def _link_by_segments(
    texts: DataFrame, min_similarity: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the `place`s of exact duplicates of earlier lines, and other matched lines with their `group`.

    Only the first occurrence of each line is stored, along with its words, so the search needs no join
    to read them.
    """
    position = struct("row_id", "line_no").alias("place")
    codes = word_hashes(split("folded", " ")).alias("codes")
    hashed = _normalized_lines(texts).select(
        position, xxhash64("folded").alias("digest"), codes
    )
    deduped = hashed.groupBy("digest").agg(
        F.min("place").alias("place"), first("codes").alias("codes")
    )
    search_input = deduped.select(
        "place", *search_columns(col("codes"), min_similarity)
    )
    unique_lines, metrics = workspace.measure(
        search_input, "lines", words=zeroifnull(F.sum(size("codes")))
    )
    positions = _explode_lines(texts).filter(has_normalized_words("line")).drop("line")
    exact_dups = positions.join(
        unique_lines.select("place.*").hint("shuffle_hash"), positions.columns, "anti"
    )
    return exact_dups.select(position), similar_groups(
        unique_lines, metrics.words, min_similarity, workspace
    )


def _link_by_signatures(
    texts: DataFrame, max_distance: int, min_similarity: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Find duplicate lines with SimHash, returning the same structure as `_link_by_segments`.

    Each line is shuffled as two hashes; text is re-read only for candidates.
    """
    lines = workspace.store(simhash_lines(texts), "lines")
    counts = lines.groupBy(VARIANT_COLUMNS).agg(
        count("*").alias("n_lines"), F.min("place").alias("first")
    )
    variants, metrics = workspace.measure(counts, "variants")
    signature_pairs = workspace.store(
        _find_close_signatures(variants, metrics.rows, max_distance), "close"
    )
    candidates = workspace.store(
        _encode_candidates(variants, signature_pairs, texts, workspace), "candidates"
    )
    exact_dups = attach_key_total(
        lines, variants.filter("n_lines > 1"), VARIANT_COLUMNS
    ).filter("place <> first")
    return exact_dups.select("place"), _group_candidates(
        candidates, signature_pairs, min_similarity, workspace
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "row_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _normalized_lines(texts: DataFrame) -> DataFrame:
    """Return lines that contain words, with their `normalized_words` joined by single spaces as `folded`."""
    phrases = regexp_extract_all(lower("line"), lit(_PHRASE), 0)
    lines = with_columns_evaluated_once(
        _explode_lines(texts), {"spaced": rtrim(concat_ws(" ", phrases))}
    )
    normalized = expr(
        "if(contains(spaced, '  '), regexp_replace(spaced, ' +', ' '), spaced)"
    )
    return with_columns_evaluated_once(
        lines.filter("spaced <> ''"), {"folded": normalized}
    )


def _tokenized_lines(texts: DataFrame) -> DataFrame:
    tokenized = with_columns_evaluated_once(
        _explode_lines(texts), {"words": normalized_words("line")}
    )
    return tokenized.withColumn("digest", xxhash64("words"))


def simhash_lines(texts: DataFrame) -> DataFrame:
    """Return the `place`, word `digest` and SimHash `signature` of each line that contains words.

    Each distinct word gets one vote; frequency weighting would make all long lines in a language look
    alike. The vote counts for two bits are packed into the lower and upper halves of one sum.
    """
    features = _tokenized_lines(texts).withColumn(
        "word", explode(array_distinct("words"))
    )
    half_bits = SIMHASH_BITS // 2
    pair_mask = 1 << half_bits | 1
    votes = [expr(f"sum(hash >>> {bit} & {pair_mask})") for bit in range(half_bits)]
    # With this bias added, a count carries into bit 30 of its half if and only if it is a majority.
    bias = expr(f"({2**30 - 1} - count(*) div 2) * {pair_mask}")
    by_line = features.withColumn("hash", xxhash64("word")).groupBy(
        "row_id", "line_no", "digest"
    )

    def append_bits(signature: Column, packed_votes: Column) -> Column:
        majority_bits = shiftright(packed_votes + col("head_start"), 30).bitwiseAND(
            pair_mask
        )
        return shiftleft(signature, 1).bitwiseOR(majority_bits)

    counts = by_line.agg(
        array(*reversed(votes)).alias("votes"), bias.alias("head_start")
    )
    # Collapsing this lambda into the aggregation would disable code generation for the whole aggregate.
    hashed = with_columns_evaluated_once(
        counts, {"signature": aggregate("votes", lit(0).cast("long"), append_bits)}
    )
    return hashed.select(struct("row_id", "line_no").alias("place"), *VARIANT_COLUMNS)


def pigeonhole_masks(max_distance: int, n_signatures: int) -> list[int]:
    """Return bit masks such that any two signatures within `max_distance` bits match under at least one.

    Bits are assigned to blocks round-robin, and each mask omits `max_distance` blocks (Manku et al., 2007).
    The block count grows with `n_signatures` to keep collisions rare; it does not affect the pairs found.
    """
    key_bits = math.log2(n_signatures + 1) + 2
    n_blocks = max(
        math.ceil(SIMHASH_BITS * max_distance / (SIMHASH_BITS - key_bits)),
        max_distance + 1,
    )
    blocks = [
        sum(1 << bit for bit in range(block, SIMHASH_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    unsigned_masks = map(sum, itertools.combinations(blocks, n_blocks - max_distance))
    return [
        mask - (mask >> (SIMHASH_BITS - 1) << SIMHASH_BITS) for mask in unsigned_masks
    ]


def _find_close_signatures(
    variants: DataFrame, n_variants: int, max_distance: int
) -> DataFrame:
    """Return (`low`, `high`) signature pairs within Hamming distance `max_distance`.

    A signature shared by several variants is paired with itself. Only distinct signatures are joined,
    which bounds the join fan-out.
    """
    signatures = variants.groupBy("signature").count()
    masks = lit(pigeonhole_masks(max_distance, n_variants)).cast("array<long>")
    with_masks = signatures.select("signature", explode(masks).alias("mask"))
    low_key, high_key = (
        expr(f"xxhash64({side}_mask, {side} & {side}_mask)") for side in ("low", "high")
    )
    is_close = expr(f"low < high AND bit_count(low ^ high) <= {max_distance:d}")
    low, high = (with_masks.toDF(side, f"{side}_mask") for side in ("low", "high"))
    pairs = (
        low.join(high, (low_key == high_key) & is_close)
        .select("low", "high")
        .distinct()
    )
    return pairs.union(signatures.filter("count > 1").select("signature", "signature"))


def _encode_candidates(
    variants: DataFrame,
    signature_pairs: DataFrame,
    texts: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return variants with a paired signature, encoded in `spelled` as one character per word for `levenshtein`."""
    signatures = signature_pairs.select(
        explode(array("low", "high")).alias("signature")
    )
    by_doc = variants.join(signatures, "signature", "semi").groupBy("first.row_id")
    line_refs = by_doc.agg(collect_list(struct("first", "signature")).alias("wanted"))

    def attach_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField("line", lines[entry["first"]["line_no"]]),
        )

    candidates = fetch_texts(texts, line_refs, workspace).select(
        inline(bind_once(split("text", "\n"), attach_lines))
    )
    encoded = encode_as_chars(
        transform(normalized_words("line"), lambda word: xxhash64(word))
    )
    return candidates.select(
        "signature", col("first").alias("place"), encoded.alias("spelled")
    )


def _group_candidates(
    candidates: DataFrame,
    signature_pairs: DataFrame,
    min_similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Assign each candidate a `group`: its connected component of verified matches.

    The first pass compares each line with its signature's leader (earliest line), and leaders with each
    other, which connects large near-duplicate clusters in linear time. The second pass checks all
    candidate pairs that are still in different groups.
    """
    leader = F.min(struct("place", "spelled")).alias("leader")
    leaders = workspace.store(
        candidates.groupBy("signature").agg(count("*").alias("n_led"), leader),
        "leaders",
    )
    non_leaders = attach_key_total(candidates, leaders, ["signature"]).filter(
        "place <> leader.place"
    )
    low, high = (
        leaders.drop("n_led").toDF(side, f"{side}_leader") for side in ("low", "high")
    )
    leader_pairs = (
        signature_pairs.filter("low < high").join(low, "low").join(high, "high")
    )
    pairs = non_leaders.select("place", "spelled", "leader.*").union(
        leader_pairs.select("low_leader.*", "high_leader.*")
    )
    singletons = candidates.withColumn("group", col("place"))
    members = merge_groups(singletons, verify_pairs(pairs, min_similarity), workspace)

    unmerged = signature_pairs
    for side in ("low", "high"):
        unmerged = unmerged.join(
            members.select("signature", "group").distinct().toDF(side, f"{side}_group"),
            side,
        )
    unmerged = unmerged.filter(
        "low_group < high_group OR (low_group > high_group AND low < high)"
    )
    for side in ("low", "high"):
        lines = members.select("signature", "group", "spelled").toDF(
            side, f"{side}_group", f"{side}_spelled"
        )
        unmerged = unmerged.join(lines, [side, f"{side}_group"])
    pairs = unmerged.select("low_group", "low_spelled", "high_group", "high_spelled")
    return merge_groups(
        members.select("place", "group"), verify_pairs(pairs, min_similarity), workspace
    )
