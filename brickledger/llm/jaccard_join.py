"""Exact Jaccard self-join of word shingle sets, using a count-vector R-tree per index page.

1. Documents are deduplicated by shingle set before the join.
2. Sets are bucketed into cells by their rarest shingles (``compute_prefix_cells``), and sets that
   share a cell are co-located in tiles of bounded size (``join_tiles``).
3. Each tile builds its page's R-tree, probes it and verifies the candidates. It emits per-set link
   counts and a spanning forest instead of pairs. The forests are merged into connected components.

Shingles are stored as 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm.arrays import as_numpy
from brickledger.llm.count_vector_tree import CountVectorTree
from brickledger.llm.join_tiles import SHINGLES_PER_PAGE, TilePartitioner
from brickledger.llm.prefix_cells import (
    SET_ID_TYPE,
    compute_prefix_cells,
    shingle_set_content,
    shingle_set_summary,
)
from brickledger.llm.tasks import document_key
from brickledger.llm.words import SHINGLE_WORDS
from brickledger.operators.components import connected_components
from brickledger.operators.joins import (
    join_group_aggregates,
    join_group_aggregates_salted,
)
from brickledger.operators.key_filter import split_by_key
from brickledger.sources.storage import materialize, scratch_tables

JACCARD_THRESHOLD = 0.75


def jaccard_components(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
    page_shingles: int = SHINGLES_PER_PAGE,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``linked``, ``n_links``, ``leads`` and
    ``document_key`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct
    shingles of ``width`` words, or a single shingle of all its words if it is shorter. Two rows are
    linked when the Jaccard similarity of their sets is at least ``threshold``, and ``component_id``
    is the minimum ``doc_id`` in the component. Null texts and texts without words have no links.
    ``leads`` marks each component's representative, one document with that id. Documents are
    identified by ``document_key``.

    Counting the links among n distinct near duplicates takes n * n / 2 comparisons. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found without
    comparing sets that are already known to be connected.

    Duplicate rows are linked to each other. A row with a null id is linked like any other but never
    supplies a component id. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with scratch_tables(docs.sparkSession, "jaccard-join") as checkpoint:
        summary_cols = alias_columns(
            document_key=document_key(), summary=shingle_set_summary(docs, width)
        )
        summaries = checkpoint(
            docs.select("doc_id", *summary_cols)
            .select("*", "summary.*")
            .drop("summary")
        )
        first_doc = F.min(
            struct(isnull("doc_id").alias("lacks_id"), "doc_id", "document_key")
        )
        set_aggs = alias_columns(count=count("*"), first=first_doc)
        sets = checkpoint(
            summaries.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(*set_aggs)
        )
        cells = checkpoint(compute_prefix_cells(docs, summaries, sets, ratio, width))
        partitioner = TilePartitioner(page_shingles, checkpoint)
        home_cells = partitioner.homes(cells)
        # Checkpoint so that the joins' null filters do not compute the shingles a second time.
        shingles = checkpoint(
            _recompute_shingles(
                docs, sets.join(home_cells, "set_id", "left_semi"), width
            )
        )

        def build_forests(assignments: DataFrame) -> DataFrame:
            with_shingles = checkpoint(assignments).join(shingles, "set_id")
            with_counts = with_shingles.join(sets.select("set_id", "count"), "set_id")
            return checkpoint(_forests(with_counts, ratio, count_links))

        if count_links:
            forests = build_forests(partitioner.seats(home_cells))
        else:
            initial_forests = build_forests(partitioner.scouting_seats(home_cells))
            roots = connected_components(initial_forests.select("set_id", "parent"))
            forests = initial_forests.union(
                build_forests(
                    partitioner.seats(partitioner.in_families(home_cells, roots))
                )
            )
        labelled = join_group_aggregates_salted(
            summaries, _compute_connected_components(sets, forests), ["set_id"], "left"
        )
        output_cols = alias_columns(
            component_id=coalesce("leader.doc_id", "doc_id"),
            linked=isnotnull("n_links"),
            n_links=zeroifnull("n_links"),
            leads=coalesce("leader.document_key", "document_key")
            == col("document_key"),
        )
        result = labelled.select("doc_id", "n_shingles", *output_cols, "document_key")
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per component, preserving all columns.

    Null texts and texts without words have no links, so they are always kept.
    """
    linked = jaccard_components(docs, threshold, width, count_links=False).filter(
        "linked"
    )
    key_counts = linked.groupBy("document_key", "leads").count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT leads"))
    _, unique_docs = split_by_key(docs, document_key(), duplicate_keys.drop("leads"))
    if duplicate_keys.filter("leads").isEmpty():
        return unique_docs
    duplicated_leaders, _ = split_by_key(
        docs, document_key(), duplicate_keys.filter("leads").drop("leads")
    )
    return unique_docs.union(duplicated_leaders.dropDuplicates(["doc_id", "text"]))


def _recompute_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Recompute the ``shingles`` of each set from one representative document."""
    keys = sets.select("first.document_key", "count")
    representatives, _ = split_by_key(
        docs.select("doc_id", "text"), document_key(), keys
    )
    shingles = representatives.select(
        shingle_set_content(docs, width).alias("set")
    ).select("set.*")
    return shingles.dropDuplicates(["set_id"])


def _forests(seated: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Return each tile's spanning forest: ``parent`` and ``n_links`` for each linked ``set_id``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(threshold, count_links, tile)

    schema = f"set_id {SET_ID_TYPE}, parent {SET_ID_TYPE}, n_links long"
    return seated.groupBy("page", "copy").applyInArrow(join_tile, schema)


def _join_tile(threshold: Fraction, count_links: bool, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("indexed", "descending")])
    n_indexed = int(as_numpy(tile["indexed"]).sum())
    row_counts = as_numpy(tile["count"])
    is_family = tile["page"][0]["family"].is_valid
    # Only the first replica compares pairs within a page; a family's sets are already connected.
    first_query = n_indexed if is_family or tile["copy"][0].as_py() > 0 else 0
    tree = CountVectorTree(as_numpy(tile["shingles"]), n_indexed, threshold)
    parents = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    if is_family:
        parents[:n_indexed] = 0

    def prune_connected(entries: np.ndarray, queries: np.ndarray) -> np.ndarray:
        root = parents[entries[0]]
        return (
            queries[parents[queries] != root]
            if (parents[entries] == root).all()
            else queries
        )

    for entry, matches in tree.links(
        first_query, None if count_links else prune_connected
    ):
        n_links[entry] += row_counts[matches].sum()
        n_links[matches] += row_counts[entry]
        parents[np.isin(parents, parents[matches])] = parents[entry]
    forest = [tile["set_id"], tile["set_id"].take(parents), n_links]
    return pa.table(forest, ["set_id", "parent", "n_links"]).filter(n_links > 0)


def _compute_connected_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``count``, the component's ``leader`` and ``n_links`` for each set with linked rows."""
    roots = connected_components(forests.select("set_id", "parent")).toDF(
        "set_id", "root"
    )
    cross_set_links = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked = (
        sets.join(cross_set_links, "set_id", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("count") - 1)
        .filter("n_links > 0")
        .join(roots, "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    leaders = linked.groupBy("root").agg(F.min("first").alias("leader"))
    with_leaders = join_group_aggregates(linked, leaders, ["root"])
    return with_leaders.select("set_id", "count", "leader", "n_links")
