"""Pair generation for members that co-occur in groups, such as products in the same basket."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import max_by_weight
from shoptrail.primitives.joins import lookup_join
from shoptrail.primitives.partitioning import repartition_for_expansion
from shoptrail.primitives.ranking import top_k_per_group
from shoptrail.runtime import materialize, materialize_with_metrics

TILE_SIZE = 256


def tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
    *,
    settled: str | None = None,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Generate pairs ``<member_col>_a`` < ``<member_col>_b``, once per shared group. Reads ``members`` twice.

    The output is quadratic in group size, so prune groups to candidate members first. Each group is split
    into tiles of about ``tile_size`` members, and tile pairs are distributed across tasks.
    Members flagged by the boolean column ``settled`` are not paired with each other. ``keep`` adds
    expressions over the group columns to each pair.
    """
    is_settled = F.col(settled) if settled else F.lit(False)
    tile_counts = members.groupBy(*group_cols).agg(
        F.count("*").alias("_size"),
        F.ceil(F.count_if(~is_settled) / tile_size).alias("_open_tiles"),
        F.ceil(F.count_if(is_settled) / tile_size).alias("_settled_tiles"),
    )
    # Tiles of settled members get negative ids and appear only on the right side of the self-join.
    member_hash = F.xxhash64(member_col)
    tile_id = F.when(is_settled, -1 - F.pmod(member_hash, "_settled_tiles")).otherwise(
        F.pmod(member_hash, "_open_tiles")
    )
    tiles = (
        lookup_join(
            members, tile_counts.filter(F.col("_size") > 1).drop("_size"), group_cols
        )
        .groupBy(*group_cols, "_settled_tiles", tile_id.alias("_tile"))
        .agg(F.collect_list(member_col).alias("_members"))
    )
    join_keys = [*group_cols, "_partner"]
    right_tile_ids = F.when(
        F.col("_tile") >= 0, F.sequence(-F.col("_settled_tiles"), "_tile")
    )
    right_tiles = tiles.select(
        *group_cols,
        F.col("_tile").alias("_partner"),
        F.col("_members").alias("_partners"),
    )
    pair_cols = (
        F.least("_one", "_other").alias(f"{member_col}_a"),
        F.greatest("_one", "_other").alias(f"{member_col}_b"),
    )
    return (
        repartition_for_expansion(
            tiles.withColumn("_partner", F.explode(right_tile_ids)), *join_keys
        )
        .join(right_tiles, join_keys)
        .withColumn("_one", F.explode("_members"))
        .withColumn("_other", F.explode("_partners"))
        .filter(
            (F.col("_tile") != F.col("_partner")) | (F.col("_one") < F.col("_other"))
        )
        .select(*pair_cols, *keep)
    )


def co_occurring_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    min_shared: int,
    tile_size: int = TILE_SIZE,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return all member pairs that share at least ``min_shared`` groups, with the exact count in ``shared``.

    ``members`` must be distinct on group and member. To avoid expanding large groups into all their pairs,
    each member is excluded from its ``min_shared - 1`` largest ones (prefix filtering, Chaudhuri et al. 2006).
    A qualifying pair is still generated by the smallest group it shares. The excluded groups are then
    checked for the candidate pairs only.

    ``weight`` names the group column that holds the number of identical groups each group represents.
    """
    search = _PairSearch(
        list(group_cols),
        member_col,
        min_shared,
        tile_size,
        F.col(weight) if weight else F.lit(1),
    )
    eligible, has_large_groups = search.prune(members)
    counts = (
        search.count_sitting_out(eligible)
        if has_large_groups
        else search.count_meetings(eligible)
    )
    return counts.filter(F.col("shared") >= min_shared)


def connecting_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    min_shared: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return a subset of :func:`co_occurring_pairs` that yields the same connected components.

    A clique has quadratically many pairs, but one pair per member is enough to connect it. Each large group is
    therefore assigned a hub, and members known to pair with the hub are not compared with each other.
    """
    search = _PairSearch(
        list(group_cols), member_col, min_shared, tile_size, weight=F.lit(1)
    )
    eligible, has_large_groups = search.prune(members)
    if not has_large_groups:
        return (
            search.count_meetings(eligible)
            .filter(F.col("shared") >= min_shared)
            .drop("shared")
        )
    hub_members = materialize(search.attach_to_hubs(eligible))
    flagged = eligible.join(hub_members, [*group_cols, member_col], "left").withColumn(
        "_settled", F.col("_hub").isNotNull()
    )
    remaining_pairs = search.count_sitting_out(flagged, settled="_settled").filter(
        F.col("shared") >= min_shared
    )
    hub_pairs = hub_members.filter(F.col(member_col) != F.col("_hub")).select(
        F.least(member_col, "_hub"), F.greatest(member_col, "_hub")
    )
    return remaining_pairs.drop("shared").union(hub_pairs).distinct()


@dataclass(frozen=True, eq=False)
class _PairSearch:
    """Steps for finding members that share ``min_shared`` groups. A group is large if it exceeds ``tile_size``."""

    group: list[str]
    member: str
    min_shared: int
    tile_size: int
    weight: Column

    @property
    def pair(self) -> list[str]:
        return [f"{self.member}_a", f"{self.member}_b"]

    def prune(self, members: DataFrame) -> tuple[DataFrame, bool]:
        """Return the memberships that can form a pair, with their group ``_size``, and whether any group is large."""
        group_sizes = (
            members.groupBy(*self.group)
            .agg(F.count("*").alias("_size"))
            .filter(F.col("_size") > 1)
        )
        with_sizes = lookup_join(members, group_sizes, self.group)
        totals = with_sizes.groupBy(self.member).agg(F.sum(self.weight).alias("total"))
        frequent = totals.filter(F.col("total") >= self.min_shared).drop("total")
        eligible, metrics = materialize_with_metrics(
            lookup_join(with_sizes, frequent, self.member), largest=F.max("_size")
        )
        return eligible, (metrics["largest"] or 0) > self.tile_size

    def attach_to_hubs(self, eligible: DataFrame) -> DataFrame:
        """Return large-group memberships whose member pairs with the ``_hub``, the group's most frequent member."""
        large_groups = eligible.filter(F.col("_size") > self.tile_size).select(
            *self.group, self.member
        )
        member_frequencies = large_groups.groupBy(self.member).count()
        hubs = (
            lookup_join(large_groups, member_frequencies, self.member)
            .groupBy(*self.group)
            .agg(max_by_weight(self.member, F.col("count")).alias("_hub"))
        )
        with_hubs = lookup_join(large_groups, hubs, self.group)
        qualifying_pairs = (
            with_hubs.groupBy(self.member, "_hub")
            .count()
            .filter(F.col("count") >= self.min_shared)
        )
        return lookup_join(
            with_hubs, qualifying_pairs.drop("count"), [self.member, "_hub"]
        )

    def count_meetings(
        self, members: DataFrame, settled: str | None = None
    ) -> DataFrame:
        """Return each co-occurring pair with its weighted number of common groups in ``shared``."""
        weight = self.weight.alias("shared")
        pairs = tiled_pairs(
            members,
            self.group,
            self.member,
            self.tile_size,
            settled=settled,
            keep=[weight],
        )
        return pairs.groupBy(*self.pair).agg(F.sum("shared").alias("shared"))

    def count_sitting_out(
        self, eligible: DataFrame, settled: str | None = None
    ) -> DataFrame:
        """Count co-occurrences like :meth:`count_meetings`, but only for pairs that pass prefix filtering."""
        membership_cols = [*self.group, self.member]
        large_groups = eligible.filter(
            (F.col("_size") > self.tile_size) & (self.weight == 1)
        )
        largest = top_k_per_group(
            large_groups,
            [self.member],
            [F.desc("_size"), *self.group],
            self.min_shared - 1,
        )
        excluded = materialize(largest.select(*membership_cols))
        candidates = materialize(
            self.count_meetings(
                eligible.join(excluded, membership_cols, "left_anti"), settled
            )
        )

        def find_uncounted(excluded_col: str, other_col: str) -> DataFrame:
            return (
                candidates.join(
                    excluded.withColumnRenamed(self.member, excluded_col), excluded_col
                )
                .join(
                    large_groups.withColumnRenamed(self.member, other_col),
                    [*self.group, other_col],
                    "left_semi",
                )
                .select(*self.pair, *self.group)
            )

        uncounted = (
            find_uncounted(*self.pair)
            .union(find_uncounted(*reversed(self.pair)))
            .distinct()
        )
        return (
            candidates.unionByName(
                uncounted.select(*self.pair, F.lit(1).alias("shared"))
            )
            .groupBy(*self.pair)
            .agg(F.sum("shared").alias("shared"))
        )
