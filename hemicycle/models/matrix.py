"""Yea and Nay ballots as a bit matrix with one row per roll call."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.bitmaps import bitmap_agg, word_index
from hemicycle.functions.votes import YEA
from hemicycle.models.kernels import (
    compute_principal_axes,
    pair_agreements,
    pair_products,
)
from hemicycle.operators.arrow import map_group_chunks
from hemicycle.operators.joins import fits_broadcast, lookup_join
from hemicycle.plans.tallies import filter_yea_nay, with_congress
from hemicycle.scratch import stage

# Identifies one chamber during one congress.
CONGRESS_CHAMBER_KEY = ["congress", "chamber"]


@dataclass(frozen=True)
class BallotMatrix:
    """A bit-packed matrix of ballots by roll call and member.

    ``members`` maps each ``legislator_id``, in sorted order, to a ``member`` index. ``rows`` holds
    each roll call's ``vote_id`` and its ballots in ``words``: a Yea bitmap and a Nay bitmap per 64
    members. ``groups`` lists additional columns that split the matrix into independent submatrices.
    """

    members: DataFrame
    rows: DataFrame
    groups: Sequence[str] = ()

    @classmethod
    def of(cls, ballots: DataFrame, voters: DataFrame | None = None) -> BallotMatrix:
        """Build the matrix for ``voters`` (default: all), packing ballots before the shuffle."""
        ballots = filter_yea_nay(ballots)
        voters = (
            (ballots if voters is None else voters).select("legislator_id").distinct()
        )
        # Use a single partition so that the indices are consecutive and the bitmaps are dense.
        sorted_voters = voters.repartition(1).sortWithinPartitions("legislator_id")
        members = stage(
            sorted_voters.withColumn("member", F.monotonically_increasing_id())
        )
        member = F.col("member")
        is_yea = F.col("position") == YEA
        rows = (
            lookup_join(ballots, members, "legislator_id", "inner", spread_by="vote_id")
            .groupBy("vote_id", word_index(member).alias("word"))
            .agg(
                bitmap_agg(member, is_yea).alias("yea"),
                bitmap_agg(member, ~is_yea).alias("nay"),
            )
            .groupBy("vote_id")
            .agg(F.collect_list(F.struct("word", "yea", "nay")).alias("words"))
        )
        return cls(members, rows)

    def by_congress(self) -> BallotMatrix:
        """Group the matrix by the congress parsed from ``vote_id``."""
        return replace(self, rows=with_congress(self.rows), groups=["congress"])

    def by_sitting(self, roll_calls: DataFrame) -> BallotMatrix:
        """Filter the matrix to ``roll_calls`` and group it by their ``congress`` and ``chamber``."""
        rows = self.rows.join(
            roll_calls.select("vote_id", *CONGRESS_CHAMBER_KEY), "vote_id"
        )
        return replace(self, rows=rows, groups=CONGRESS_CHAMBER_KEY)

    def staged(self) -> BallotMatrix:
        """Materialise the matrix for models that read it repeatedly."""
        return replace(self, rows=stage(self.rows))

    def pairs(
        self, kernel: Callable[..., dict], metric_col: str, metric_type: str
    ) -> DataFrame:
        """Sum ``shared`` and the kernel's ``metric_col`` per group and member pair ``a <= b``.

        Each task computes the Gram matrix of its chunk and Spark sums the partial results, which
        avoids generating a row per pair of ballots.
        """
        # A vote_id starts with its chamber, and single-chamber chunks contain fewer members.
        rows = self.rows.select(
            *self.groups, F.left("vote_id", F.lit(1)).alias("piece"), "words"
        )
        schema = f"a bigint, b bigint, shared bigint, {metric_col} {metric_type}"
        partial_sums = map_group_chunks(rows, [*self.groups, "piece"], kernel, schema)
        sum_exprs = (F.sum(name).alias(name) for name in ("shared", metric_col))
        return partial_sums.groupBy(*self.groups, "a", "b").agg(*sum_exprs)

    def named_pairs(self) -> DataFrame:
        """Return :meth:`pairs` with ``agreed`` counts and legislator ids ``member_a <= member_b``."""
        pairs = self.pairs(pair_agreements, "agreed", "bigint")
        for side, other_side in ("ab", "ba"):
            # A non-broadcast join reads its input twice, because it detects hot keys first.
            pairs = pairs if fits_broadcast(self.members) else stage(pairs)
            pairs = lookup_join(
                pairs,
                self.members.toDF(f"member_{side}", side),
                side,
                spread_by=other_side,
            )
        return pairs

    def principal_axes(self, dimensions: int) -> DataFrame:
        """Return ``votes_cast`` and the coordinates on the leading ``axes`` per group and member.

        The axes are the left singular vectors of the member by roll call matrix, centred per roll
        call. They are computed from its Gram matrix, whose size depends only on the member count.
        """
        output_cols = [*self.groups, "member", "votes_cast", "axes"]
        group_schema = self.rows.select(*self.groups).schema.toDDL()
        axes = (
            self.pairs(pair_products, "product", "double")
            .groupBy(*self.groups)
            .applyInPandas(
                lambda pairs: compute_principal_axes(pairs, dimensions)[output_cols],
                f"{group_schema}, member bigint, votes_cast bigint, axes array<double>",
            )
        )
        return axes.join(self.members, "member")
