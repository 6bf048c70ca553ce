"""Partition the sets of a similarity join into tiles of bounded size, one task per tile.

Each set that shares a prefix cell with another is indexed on one page, grouped by its largest cell
(``home``). A large home cell is salted across as many pages as it needs. A set also probes every
later page with which it shares a cell, so each candidate pair is compared exactly once. A page with
many probes is replicated, and each replica with its share of the probes forms a tile.

A tile assignment holds a ``set_id``, the tile's ``page`` and ``copy`` (replica number), and whether
the set is ``indexed`` in that tile or only probes it.

When only the components are needed, sets known to be connected need not be compared. A pre-pass
finds such groups (``family``) among the sets of oversized cells, using two assignments per set.
Pages of the same family then do not probe each other, so the cost of a cluster of near duplicates
is linear in its size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm.prefix_cells import SET_ID_TYPE
from brickledger.operators.joins import join_group_aggregates

# Page capacity is measured in shingles. A fixed overhead per set limits the pairs in a tile.
SHINGLES_PER_PAGE = 400_000
SET_OVERHEAD = 256

_FAMILY_TYPE = f"struct<parts: long, root: {SET_ID_TYPE}>"


@dataclass(frozen=True)
class TilePartitioner:
    """Assign sets to tiles, with about ``page_shingles`` shingles per index page.

    ``keep`` checkpoints the DataFrames that are reused.
    """

    page_shingles: int
    keep: Callable[[DataFrame], DataFrame]

    def homes(self, cells: DataFrame) -> DataFrame:
        """Return each set's shared ``cells``, its ``home`` and one oversized cell, if any.

        The oversized cell is stored in ``crowded``.
        """
        shared_cells = cells.groupBy("cell").count().filter("count > 1")
        is_oversized = col("count") * _set_weight() > self.page_shingles
        set_aggs = alias_columns(
            home=F.max(struct("count", "cell")),
            cells=collect_set("cell"),
            crowded=min_by(
                struct("count", "cell"), when(is_oversized, xxhash64("set_id", "cell"))
            ),
        )
        per_set = join_group_aggregates(cells, shared_cells, ["cell"]).groupBy(
            "set_id", "n_shingles"
        )
        return self.keep(
            per_set.agg(*set_aggs).withColumn("family", lit(None).cast(_FAMILY_TYPE))
        )

    def scouting_seats(self, home_cells: DataFrame) -> DataFrame:
        """Return two differently salted pre-pass assignments for each set in an oversized cell.

        One is in its home cell and the other in the oversized cell, which lets components connect
        across pages and home cells.
        """
        both_cells = posexplode(array("home", "crowded")).alias("deal", "home")
        exploded = home_cells.filter(isnotnull("crowded")).select(
            "set_id", "n_shingles", "family", both_cells
        )
        page_counts = exploded.groupBy("deal", "home").agg(self._parts())
        page = _page_key(_salted_partition(col("deal")) * 2 + col("deal"))
        return join_group_aggregates(exploded, page_counts, ["deal", "home"]).select(
            "set_id", *alias_columns(page=page, copy=lit(0), indexed=lit(True))
        )

    def in_families(self, home_cells: DataFrame, roots: DataFrame) -> DataFrame:
        """Assign a ``family`` to each component of ``roots`` (node, root) larger than one page."""
        members = home_cells.drop("family").join(
            roots.toDF("set_id", "root"), "set_id", "left"
        )
        members = members.withColumn("root", coalesce("root", "set_id"))
        large_components = (
            members.groupBy("root").agg(self._parts()).filter("parts > 1")
        )
        families = large_components.select(
            "root", struct("parts", "root").alias("family")
        )
        return self.keep(
            join_group_aggregates(members, families, ["root"], "left").drop("root")
        )

    def seats(self, home_cells: DataFrame) -> DataFrame:
        """Return tile assignments covering all pairs that share a cell, except within a family."""
        page_counts = home_cells.groupBy("family", "home").agg(self._parts())
        indexed_sets = self.keep(
            join_group_aggregates(home_cells, page_counts, ["family", "home"]).select(
                "set_id",
                "n_shingles",
                "cells",
                _page_key(_salted_partition(lit("page"))).alias("page"),
            )
        )
        probes = self.keep(_replicate_to_pages(indexed_sets))
        replica_counts = probes.groupBy("page").agg(self._parts())
        # Skip family pages that have no probes, since their sets are already connected.
        n_replicas = coalesce("parts", when(isnull("page.family"), 1))
        replica_id = explode(sequence(lit(0), n_replicas - 1))
        index_side = join_group_aggregates(
            indexed_sets, replica_counts, ["page"], "left"
        ).select("set_id", "page", *alias_columns(copy=replica_id, indexed=lit(True)))
        probe_side = join_group_aggregates(probes, replica_counts, ["page"]).select(
            "set_id",
            "page",
            *alias_columns(copy=_salted_partition(lit("copy")), indexed=lit(False)),
        )
        return index_side.union(probe_side)

    def _parts(self) -> Column:
        return ceil(F.sum(_set_weight()) / self.page_shingles).alias("parts")


def _set_weight() -> Column:
    return col("n_shingles") + SET_OVERHEAD


def _salted_partition(salt: Column) -> Column:
    return pmod(xxhash64("set_id", salt), col("parts"))


def _page_key(partition: Column) -> Column:
    """Build a page key that sorts by family and home size, so small groups probe large ones."""
    return struct("family", "home", partition.alias("part"))


def _replicate_to_pages(indexed_sets: DataFrame) -> DataFrame:
    """Pair each set with the later pages outside its family that share one of its cells.

    Families are filtered before pages are joined, so a set is never paired with its family's pages.
    """
    by_cell = indexed_sets.withColumn("cell", explode("cells")).drop("cells")
    target_pages = by_cell.select(
        "cell", *alias_columns(host_family="page.family", host="page")
    ).distinct()
    families = target_pages.select("cell", "host_family").distinct()
    candidates = join_group_aggregates(by_cell, families, ["cell"]).filter(
        "page.family IS NULL OR host_family > page.family"
    )
    return (
        join_group_aggregates(candidates, target_pages, ["cell", "host_family"])
        .filter("host > page")
        .select("set_id", "n_shingles", col("host").alias("page"))
        .distinct()
    )
