"""Two-dimensional member positions on a common scale across all congresses and both chambers."""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.models.kernels import (
    fit_roll_calls,
    logistic_derivatives,
    newton_step,
    smooth_career,
    unpack_ballots,
)
from hemicycle.models.matrix import CONGRESS_CHAMBER_KEY, BallotMatrix
from hemicycle.models.scales import align_to_common_scale
from hemicycle.models.spatial import build_block_cogrouper, compute_spectral_positions
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.tallies import with_congress
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.sources.database import Database
from hemicycle.sources.parquet import empty_dataframe
from hemicycle.tables import BALLOTS, LEGISLATORS, VOTE_META, Table

_SEATS = Table(
    "seats",
    dict.fromkeys(
        [*CONGRESS_CHAMBER_KEY, "legislator_id", "person", "party", "state"], "string"
    )
    | {"member": "bigint", "votes_cast": "bigint", "move": "double"}
    | {"place": "array<double>", "covariance": "array<double>"},
)
_DERIVATIVES = ["score_1", "score_2", "info_11", "info_12", "info_21", "info_22"]
_BLOCKS = Table(
    "blocks",
    dict.fromkeys(CONGRESS_CHAMBER_KEY, "string")
    | {
        "block": "bigint",
        "member": "array<bigint>",
        "votes": "binary",
        "lines": "binary",
    },
)
# Full Newton steps can oscillate for members with few ballots, so the limit decays per iteration.
_INITIAL_MAX_STEP = 0.5
_MAX_STEP_DECAY = 0.9
_TOLERANCE_STD_ERRORS = 0.2


def ideal_points_over_time(spark: SparkSession, location: str) -> DataFrame:
    """Fit a two-dimensional logistic item-response model for every member in every congress.

    Each congress and chamber is fitted independently, iterating over the ballots until no position
    changes by more than 0.2 standard errors. The fits are aligned to a common scale, and each
    member's trajectory is then smoothed so that noise is not mistaken for drift.

    ``dim1`` runs from party D to party R and ``dim2`` is orthogonal to it; both have roughly unit
    variance. The errors are standard errors conditional on the cutting lines, plus alignment error.
    ``drift`` is the distance moved since the member's previous congress. ``polarisation`` is the
    gap between the party means on ``dim1`` in that chamber, in within-party standard deviations.
    """
    database = Database.open(spark, location)
    matrix = BallotMatrix.of(database.read(BALLOTS))
    matrix = matrix.by_sitting(with_congress(database.read(VOTE_META))).staged()
    initial_positions = compute_spectral_positions(matrix, 2).join(
        _resolve_person_ids(database), "legislator_id", "left"
    )
    positions = stage(
        initial_positions.withColumn("person", F.coalesce("person", "legislator_id"))
    )
    if positions.isEmpty():
        return _with_trends(empty_dataframe(spark, _SEATS.schema))
    blocks = _pack_blocks(matrix, positions)
    with ExitStack() as scratch_stack:
        for iteration in count():
            with scratch_stack.pop_all():
                blocks = scratch_stack.enter_context(ScratchFolder(spark)).stage(
                    _refit_blocks(blocks, positions)
                )
            positions = stage(
                _update_positions(
                    blocks, positions, _INITIAL_MAX_STEP * _MAX_STEP_DECAY**iteration
                )
            )
            if positions.agg(F.max("move")).first()[0] <= _TOLERANCE_STD_ERRORS:
                break
    careers = align_to_common_scale(positions).groupBy("person")
    return _with_trends(careers.applyInPandas(smooth_career, _SEATS.schema))


def _resolve_person_ids(database: Database) -> DataFrame:
    """Map each ``legislator_id`` to a person, as a senator's House ballots may use another id."""
    ids = F.explode(F.array("id", "bioguide_id")).alias("legislator_id")
    candidates = database.read(LEGISLATORS).select("*", ids).groupBy("legislator_id")
    person = F.struct(F.col("bioguide_id").alias("person"), "party", "state")
    best_matches = candidates.agg(
        F.max_by(person, F.col("id") == F.col("legislator_id")).alias("best")
    )
    return best_matches.select("legislator_id", "best.*")


def _pack_blocks(matrix: BallotMatrix, positions: DataFrame) -> DataFrame:
    """Pack each roll call block into one row of ``member`` indices, ``votes`` bits and ``lines``."""

    def pack_block(roll_calls: pa.Table, _) -> pa.Table:
        if not len(roll_calls):
            return pa.table({})
        members, votes = unpack_ballots(roll_calls["words"].combine_chunks())
        bits = np.packbits([votes > 0, votes < 0])
        lines = np.zeros((len(votes), 3))
        (block,) = roll_calls.select([*CONGRESS_CHAMBER_KEY, "block"])[:1].to_pylist()
        block |= {"member": members, "votes": bits.tobytes(), "lines": lines.tobytes()}
        return pa.Table.from_pylist([block])

    return stage(
        build_block_cogrouper(matrix)(positions).applyInArrow(
            pack_block, _BLOCKS.schema
        )
    )


def _refit_blocks(blocks: DataFrame, positions: DataFrame) -> DataFrame:
    """Refit the cutting lines with a warm start and add per-member derivatives, in a single pass.

    Positions are joined onto the blocks, so no ballots are shuffled if they can be broadcast.
    """

    def refit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            position_by_member = {
                entry["member"]: entry["place"] for entry in block.pop("seats")
            }
            points = np.array(
                [position_by_member[member] for member in block["member"]]
            )
            lines = np.frombuffer(block["lines"]).reshape(-1, 3)
            bits = np.unpackbits(np.frombuffer(block["votes"], np.uint8)).view(np.int8)
            yea, nay = bits[: 2 * len(lines) * len(points)].reshape(2, len(lines), -1)
            lines = fit_roll_calls(yea - nay, points, lines)
            log_odds = lines[:, 0] + points @ lines[:, 1:].T
            score, information = logistic_derivatives(
                (yea - nay).T, log_odds, lines[:, 1:]
            )
            block |= {"lines": lines.tobytes()}
            block |= dict(
                zip(_DERIVATIVES, np.c_[score, information.reshape(-1, 4)].T.tolist())
            )
            yield pa.RecordBatch.from_pylist([block])

    chamber_positions = positions.groupBy(CONGRESS_CHAMBER_KEY).agg(
        F.collect_list(F.struct("member", "place")).alias("seats")
    )
    joined = lookup_join(
        blocks.select(_BLOCKS.columns),
        chamber_positions,
        CONGRESS_CHAMBER_KEY,
        "inner",
        spread_by="block",
    )
    fields = [_BLOCKS.schema, *(f"{name} array<double>" for name in _DERIVATIVES)]
    return joined.mapInArrow(refit_batches, ", ".join(fields))


def _update_positions(
    blocks: DataFrame, positions: DataFrame, max_step: float
) -> DataFrame:
    """Apply a clipped Newton step to each position, using the refitted ``blocks``' derivatives.

    ``move`` is the size of the update in standard errors. It excludes any affine transform of the
    whole chamber, which would not affect the results.
    """

    def update_chamber(chamber: pd.DataFrame) -> pd.DataFrame:
        sums = chamber[_DERIVATIVES].to_numpy()
        old_points = np.stack(chamber["place"])
        score = sums[:, :2]
        information = sums[:, 2:].reshape(-1, 2, 2)
        new_points = old_points + np.clip(
            newton_step(old_points, score, information, prior=1), -max_step, max_step
        )
        covariance = np.linalg.inv(information + np.eye(2))
        design_matrix = np.c_[old_points, np.ones(len(old_points))]
        std_errors = np.sqrt(np.einsum("sii->si", covariance))
        change = np.abs(
            (new_points - design_matrix @ np.linalg.lstsq(design_matrix, new_points)[0])
            / std_errors
        ).max(axis=1)
        updates = {
            "place": list(new_points),
            "covariance": list(covariance.reshape(-1, 4)),
            "move": change,
        }
        return chamber.assign(**updates)[output_cols]

    member_key = [*CONGRESS_CHAMBER_KEY, "member"]
    output_cols = _SEATS.columns
    partial_sums = blocks.select(
        *CONGRESS_CHAMBER_KEY, F.inline(F.arrays_zip("member", *_DERIVATIVES))
    ).groupBy(member_key)
    totals = stage(
        partial_sums.agg(*(F.sum(name).alias(name) for name in _DERIVATIVES))
    )
    return (
        positions.join(totals, member_key)
        .groupBy(CONGRESS_CHAMBER_KEY)
        .applyInPandas(update_chamber, _SEATS.schema)
    )


def _with_trends(positions: DataFrame) -> DataFrame:
    point = F.col("place")
    covariance = F.col("covariance")
    career_window = Window.partitionBy("person").orderBy(
        F.length("congress"), *CONGRESS_CHAMBER_KEY, "legislator_id"
    )
    deltas = (point[axis] - F.lag(point[axis]).over(career_window) for axis in (0, 1))
    chamber_window = Window.partitionBy(CONGRESS_CHAMBER_KEY)
    d_dim1, r_dim1 = (F.when(F.col("party") == party, point[0]) for party in ("D", "R"))
    party_gap = F.avg(r_dim1).over(chamber_window) - F.avg(d_dim1).over(chamber_window)
    within_party_std = F.sqrt(
        (
            F.var_pop(d_dim1).over(chamber_window)
            + F.var_pop(r_dim1).over(chamber_window)
        )
        / 2
    )
    return positions.select(
        *CONGRESS_CHAMBER_KEY,
        "legislator_id",
        "party",
        "votes_cast",
        point[0].alias("dim1"),
        point[1].alias("dim2"),
        F.sqrt(covariance[0]).alias("dim1_error"),
        F.sqrt(covariance[3]).alias("dim2_error"),
        F.hypot(*deltas).alias("drift"),
        F.try_divide(party_gap, within_party_std).alias("polarisation"),
    )
