"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives every pairwise overlap. Bounds
derived from the set sizes prune that product without missing any matching pair:

1. A column with one entry contributes to no overlap, and a row with too few remaining entries cannot reach
   the threshold. Both are dropped, and identical rows are deduplicated.
2. Prefix filtering: with columns sorted by ascending frequency, matching rows share a column in their
   prefixes. Rows are grouped into *blocks* by those columns and only compared within a block.
3. Each block is split into tiles of bounded size. It is first multiplied by one central row, which connects
   a large cluster of near-duplicates in linear time, and then by the rows still outside its largest group.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.graph.components import merge_groups
from rookery.llm.batches import ROW_SLICE_BYTES, row_slices
from rookery.llm.corpus import (
    NumberedDocuments,
    restore_document_columns,
    join_on_row_id,
    shard_count,
)
from rookery.llm.incidence import (
    COUNTS_SCHEMA,
    LINK_COUNTS_SCHEMA,
    LINKS_SCHEMA,
    PACKETS_SCHEMA,
    PAIRS_SCHEMA,
    PRIVATE_COUNTS_SCHEMA,
    SETS_SCHEMA,
    pack_shingles_by_shard,
    candidate_sets,
    private_counts,
    private_packets,
    meets_threshold,
    spanning_forest,
    tile_link_counts,
    tile_pairs,
)
from rookery.operators.joins import attach_key_total
from rookery.session import default_settings
from rookery.storage.scratch import Workspace, store

SHARD_TEXT_BYTES = 8 * 1024 * 1024
# Target number of entries and approximate row limit for each side of a tile.
TILE_ENTRIES = 1 << 18
TILE_ROWS = 512
# Keep Arrow batches small: the executor and its Python workers each hold several off-heap at a time.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ROW_SLICE_BYTES)}


class Incidence(NamedTuple):
    """Materialized join inputs: all `sets`, their `classes` of identical sets, and a `matrix` row per class."""

    threshold: Fraction
    sets: DataFrame
    classes: DataFrame
    matrix: DataFrame
    blocks: DataFrame


def jaccard_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    tile_rows: int = TILE_ROWS,
    count_links: bool = False,
) -> DataFrame:
    """Find connected components of documents, linking pairs with Jaccard similarity of at least `threshold`.

    Each document is a set of `n`-word shingles, ASCII-lowercased and stored as 64-bit hashes. A text with
    fewer than `n` words yields one shingle. Every input row gets `n_shingles`, `component_id` (the
    smallest `doc_id` in its component), `component_size` and `is_first`, which is true for one row per
    component. `tile_rows` only affects how the work is partitioned.

    `count_links` adds `n_links`, the number of linked row pairs in the component. This compares all
    pairs of distinct sets in a block, which is quadratic in the size of a near-duplicate cluster.

    Null, empty and blank texts have no shingles and are never linked. Repeated rows are treated like any
    other duplicates. Null ids sort last, so `component_id` is null only if all ids in the component are.
    Empty input yields empty output. Other columns pass through, unless an output column replaces them.
    """
    numbered = NumberedDocuments(docs)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        exact_threshold, sets, classes, matrix, blocks = _build_incidence(
            numbered.texts, n, threshold, workspace
        )
        members = classes.withColumn("group", col("row_id"))
        for mark_left_rows in (_mark_block_centres, _mark_outside_largest_group):
            sides = workspace.store(
                mark_left_rows(
                    blocks.join(members.select("row_id", "group"), "row_id")
                ),
                "sides",
            )
            tiles = _tiles(sides, matrix, tile_rows)
            links = tiles.applyInArrow(
                lambda tile: spanning_forest(tile_pairs(tile, exact_threshold)),
                LINKS_SCHEMA,
            )
            members = merge_groups(members, links, workspace)
        if count_links:
            members = _with_link_counts(
                members, matrix, blocks, exact_threshold, tile_rows, workspace
            )
        sum_columns = ["n_links"] if count_links else []
        results = store(_label_groups(sets, members, *sum_columns), "components")

    return restore_document_columns(
        numbered.joined(results),
        n_shingles=col("size"),
        component_id=coalesce("component_id", "doc.doc_id"),
        component_size=coalesce("component_size", lit(1)),
        is_first=coalesce("first_row", "row_id") == col("row_id"),
        **{name: zeroifnull(name) for name in sum_columns},
    )


def jaccard_links(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the links underlying `jaccard_components`: `doc_id`, an earlier `other_id` and `similarity`.

    Documents with identical sets are paired only with the first of them, at similarity 1, and that document
    represents them in all other links. All links between distinct sets are returned, so output is quadratic
    in the size of a near-duplicate cluster: use `jaccard_components` if only the components are needed.
    Null, blank and duplicate rows are handled as in that function, and other columns are ignored.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        exact_threshold, sets, classes, matrix, blocks = _build_incidence(
            NumberedDocuments(docs).texts, n, threshold, workspace
        )
        sides = blocks.withColumns({"group": col("row_id"), "is_left": lit(True)})
        pairs = _tiles(sides, matrix, tile_rows).applyInArrow(
            lambda tile: tile_pairs(tile, exact_threshold), PAIRS_SCHEMA
        )
        similar_pairs = pairs.filter("a > b").distinct()
        for join_key, name in (("a", "doc_id"), ("b", "other_id")):
            similar_pairs = similar_pairs.join(
                classes.select("row_id", "doc_id").toDF(join_key, name), join_key
            )
        representatives = classes.withColumnsRenamed(
            {"row_id": "first_row", "doc_id": "other_id"}
        )
        duplicates = attach_key_total(
            sets.dropna(subset="digest"), representatives, ["digest"]
        ).filter("row_id > first_row")
        identical_pairs = duplicates.select("doc_id", "other_id", lit(1.0))
        return store(
            similar_pairs.select("doc_id", "other_id", "similarity").union(
                identical_pairs
            ),
            "links",
        )


def _build_incidence(
    texts: DataFrame, n: int, threshold: float, workspace: Workspace
) -> Incidence:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with default_settings(texts.sparkSession, _SMALL_BATCHES):
        sets = workspace.store(
            _build_candidate_sets(texts, n, exact_threshold, workspace), "sets"
        )
    candidates = sets.dropna(subset="digest")
    classes = workspace.store(_group_identical_sets(candidates), "classes")
    distinct_sets = candidates.join(classes.select("row_id"), "row_id", "semi")
    matrix = workspace.store(
        _filter_shared_shingles(distinct_sets, exact_threshold, workspace), "matrix"
    )
    return Incidence(
        exact_threshold,
        sets,
        classes,
        matrix,
        workspace.store(_assign_blocks(matrix, exact_threshold, workspace), "blocks"),
    )


def _build_candidate_sets(
    texts: DataFrame, n: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Compute every document's set size, keeping the set only if it shares enough to reach `threshold`."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    n_shards = shard_count(texts.sparkSession, total_bytes, SHARD_TEXT_BYTES)
    packets = texts.mapInArrow(
        lambda batches: (
            pack_shingles_by_shard(batch, n, n_shards) for batch in row_slices(batches)
        ),
        PACKETS_SCHEMA,
    )

    def group_by_shard(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_shards, "shard").groupBy("shard")

    counts = group_by_shard(packets).applyInArrow(
        lambda shard: private_packets(shard, n_shards), COUNTS_SCHEMA
    )
    private_totals = workspace.store(
        group_by_shard(counts).applyInArrow(private_counts, PRIVATE_COUNTS_SCHEMA),
        "private",
    )
    return join_on_row_id(texts, private_totals, "left").mapInArrow(
        lambda batches: (
            candidate_sets(batch, n, threshold) for batch in row_slices(batches)
        ),
        SETS_SCHEMA,
    )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    min_ids = (F.min(name).alias(name) for name in ("row_id", "doc_id"))
    return sets.groupBy("digest").agg(count("*").alias("n_docs"), *min_ids)


def _filter_shared_shingles(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Keep each row's shared `shingles`, rarest first, and drop rows that cannot reach `threshold`."""
    entries = sets.select("row_id", "size", explode("shingles").alias("shingle"))
    shingle_counts = workspace.store(
        entries.groupBy("shingle").count().filter("count > 1"), "columns"
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = attach_key_total(entries, shingle_counts, ["shingle"])
    rows = shared.groupBy("row_id", "size").agg(
        count("*").alias("n_shared"), sorted_shingles.alias("shingles")
    )
    return rows.filter(meets_threshold(col("n_shared"), col("size"), threshold))


def _assign_blocks(
    matrix: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Assign rows to blocks by prefix filtering, so that every linked pair shares a `block`.

    The overlap of two rows is bounded by the entries each has left from their first common column onward.
    That bound must be at least `threshold` of each row's size, with a stricter limit for the smaller row.
    Each column is assigned to the block of its most central row: the one with the fewest rarer shingles.
    """
    entries = matrix.select(
        "row_id", "size", "n_shared", posexplode("shingles").alias("rank", "shingle")
    )
    size = col("size")
    n_remaining = col("n_shared") - col("rank")
    prefixes = entries.filter(meets_threshold(n_remaining, size, threshold))
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("n_rows"),
        min_by("row_id", struct(size - n_remaining, "row_id")).alias("block"),
        bool_or(meets_threshold(n_remaining, 2 * size - n_remaining, threshold)).alias(
            "has_smaller_row"
        ),
    )
    blocking_keys = workspace.store(
        shingle_stats.filter("n_rows > 1 AND has_smaller_row"), "prefixes"
    )
    return (
        attach_key_total(prefixes, blocking_keys, ["shingle"])
        .select("block", "row_id", "n_shared")
        .distinct()
    )


def _mark_block_centres(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("is_left", col("row_id") == col("block"))


def _mark_outside_largest_group(blocks: DataFrame) -> DataFrame:
    largest = max_by("group", struct("count", "group")).alias("largest")
    block_stats = (
        blocks.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(F.sum("count").alias("n"), largest)
    )
    with_stats = attach_key_total(blocks, block_stats, ["block"])
    return with_stats.select(
        *blocks.columns, (col("group") != col("largest")).alias("is_left")
    )


def _with_link_counts(
    classes: DataFrame,
    matrix: DataFrame,
    blocks: DataFrame,
    threshold: Fraction,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Add `n_links` to each class: the links among its documents plus their links to earlier classes."""
    blocks_per_row = blocks.groupBy("row_id").agg(collect_list("block").alias("blocks"))
    weighted = blocks.join(blocks_per_row, "row_id").join(
        classes.select("row_id", "n_docs"), "row_id"
    )
    earlier_blocks = F.filter("blocks", lambda block: block < col("block"))
    side_columns = {
        "group": col("row_id"),
        "is_left": lit(True),
        "earlier_blocks": earlier_blocks,
    }
    sides = workspace.store(weighted.withColumns(side_columns).drop("blocks"), "sides")
    tiles = _tiles(sides, matrix, tile_rows, "n_docs", "earlier_blocks")
    counts = tiles.applyInArrow(
        lambda tile: tile_link_counts(tile, threshold), LINK_COUNTS_SCHEMA
    )
    cross_class_counts = counts.groupBy("row_id").agg(F.sum("n_links").alias("n_links"))
    n_links = zeroifnull("n_links") + expr("n_docs * (n_docs - 1) div 2")
    return workspace.store(
        classes.join(cross_class_counts, "row_id", "left").withColumn(
            "n_links", n_links
        ),
        "counted",
    )


def _tiles(
    sides: DataFrame, matrix: DataFrame, tile_rows: int, *carried: str
) -> GroupedData:
    """Partition the product of each block's `is_left` rows and all of its rows into tiles."""
    row_cost = least(
        greatest(col("n_shared"), lit(TILE_ENTRIES // tile_rows)), lit(TILE_ENTRIES)
    )
    grid_shapes = sides.groupBy("block").agg(
        count("*").alias("n_rows"),
        ceil(F.sum(when(col("is_left"), row_cost)) / TILE_ENTRIES).alias("height"),
        ceil(F.sum(row_cost) / TILE_ENTRIES).alias("width"),
    )
    with_grid_shape = attach_key_total(
        sides, grid_shapes.filter("height > 0"), ["block"]
    )
    rows = with_grid_shape.join(matrix.select("row_id", "size", "shingles"), "row_id")

    def assign_tile(grid_row: Column, grid_col: Column, is_left: bool) -> Column:
        return struct(
            (grid_row * col("width") + grid_col).alias("tile"),
            lit(is_left).alias("is_left"),
        )

    row_bucket, col_bucket = (
        pmod(xxhash64("row_id"), dim) for dim in ("height", "width")
    )
    grid_rows, grid_cols = (
        sequence(lit(0), col(dim) - 1) for dim in ("height", "width")
    )
    right_tiles = transform(
        grid_rows, lambda grid_row: assign_tile(grid_row, col_bucket, False)
    )
    left_tiles = transform(
        grid_cols, lambda grid_col: assign_tile(row_bucket, grid_col, True)
    )
    assignments = when(col("is_left"), concat(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    replicated = rows.select(
        "block", "group", "size", "shingles", *carried, inline(assignments)
    )
    return replicated.groupBy("block", "tile")


def _label_groups(sets: DataFrame, members: DataFrame, *sum_columns: str) -> DataFrame:
    """Return each document's `size` and, for candidates, its group's first ids, size and `sum_columns` totals."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("n_classes"),
        F.min("row_id").alias("first_row"),
        F.min("doc_id").alias("component_id"),
        F.sum("n_docs").alias("component_size"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    labelled_classes = attach_key_total(
        members.select("digest", "n_docs", "group"), group_stats, ["group"]
    )
    sizes = sets.select("row_id", "size", "digest")
    labelled_docs = attach_key_total(
        sizes.filter("digest IS NOT NULL"),
        labelled_classes.drop("group", "n_classes"),
        ["digest"],
    )
    return labelled_docs.unionByName(
        sizes.filter("digest IS NULL"), allowMissingColumns=True
    ).drop("digest")
