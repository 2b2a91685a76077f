"""Align separately fitted chambers to a common scale.

Ballots identify members' positions only up to an affine transform, so each fit has its own axes.
``positions`` holds the fitted parameters: a ``place`` and its ``covariance`` per congress, chamber
and ``person``. These stay on the executors. The driver collects only one transform per congress
and chamber, and moment sums by chamber, party and state.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.models.matrix import CONGRESS_CHAMBER_KEY
from hemicycle.operators.arrow import collect_parameters, register_pickle_by_value
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

register_pickle_by_value(__name__)

_MAJOR_PARTIES = ["D", "R"]
_MIN_BRIDGE_MEMBERS = 8
_DELEGATION_KEY = ["party", "state"]
# The exponents of the x and y coordinates in each moment sum.
_MOMENTS = {
    "n": (0, 0),
    "x": (1, 0),
    "y": (0, 1),
    "xx": (2, 0),
    "xy": (1, 1),
    "yy": (0, 2),
}


class _Map(NamedTuple):
    """An affine transform of positions. ``doubt`` is the uncertainty it adds to their covariance."""

    linear: np.ndarray = np.eye(2)
    shift: np.ndarray = np.zeros(2)
    doubt: np.ndarray = np.zeros((2, 2))

    @classmethod
    def of(cls, values: list[float]) -> "_Map":
        rows = np.reshape(values, (5, 2))
        return cls(rows[:2], rows[2], rows[3:])

    def numbers(self) -> list[float]:
        return np.vstack(self).ravel().tolist()

    def then(self, other: "_Map") -> "_Map":
        """Compose with ``other``, applied second. Only this transform's uncertainty is propagated."""
        uncertainty = other.linear.T @ self.doubt @ other.linear
        return _Map(
            self.linear @ other.linear,
            self.shift @ other.linear + other.shift,
            uncertainty,
        )


class _Cloud(NamedTuple):
    """The count, mean and covariance of a set of positions."""

    size: float
    centre: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> "_Cloud":
        return cls(len(points), points.mean(axis=0), np.cov(points.T, bias=True))

    @classmethod
    def of_sums(cls, sums: pd.DataFrame) -> "_Cloud":
        _, x, y, xx, xy, yy = sums[list(_MOMENTS)].sum() / sums["n"].sum()
        mean = np.array([x, y])
        return cls(sums["n"].sum(), mean, [[xx, xy], [xy, yy]] - np.outer(mean, mean))

    def spread(self) -> np.ndarray:
        """Return the covariance's Cholesky factor, kept invertible even for collinear points."""
        return np.linalg.cholesky(self.scatter + 1e-3 * np.eye(2)).T


def align_to_common_scale(positions: DataFrame) -> DataFrame:
    """Align each chamber's congresses, oldest first, then the chambers. Input must be non-empty."""
    positions = _apply_transforms(
        positions, CONGRESS_CHAMBER_KEY, _chain_congress_transforms(positions)
    )
    (reference_key, reference_sums), *others = _collect_moment_sums(positions).groupby(
        ["chamber"]
    )
    transforms = {reference_key: _Map()} | {
        chamber: _fit_transform_by_parties(sums, reference_sums)
        for chamber, sums in others
    }
    return _standardise_and_orient(
        _apply_transforms(positions, ["chamber"], transforms)
    )


def _chain_congress_transforms(positions: DataFrame) -> dict[tuple, _Map]:
    """Return the transform from each congress and chamber to that chamber's first congress."""

    def fit_to_previous(current: pd.DataFrame, previous: pd.DataFrame) -> pd.DataFrame:
        transform = (
            _fit_transform_by_members(current, previous) if len(previous) else _Map()
        )
        return current[CONGRESS_CHAMBER_KEY][:1].assign(numbers=[transform.numbers()])

    chamber_window = Window.partitionBy("chamber").orderBy(
        F.length("congress"), "congress"
    )
    successors = (
        positions.select(CONGRESS_CHAMBER_KEY)
        .distinct()
        .withColumn("next", F.lead("congress").over(chamber_window))
    )
    lagged = lookup_join(
        positions, stage(successors.dropna()), CONGRESS_CHAMBER_KEY, "inner"
    )
    lagged = stage(lagged.withColumn("congress", F.col("next")))
    cogrouped = positions.groupBy(CONGRESS_CHAMBER_KEY).cogroup(
        lagged.groupBy(CONGRESS_CHAMBER_KEY)
    )
    pairwise_fits = cogrouped.applyInPandas(
        fit_to_previous, "congress string, chamber string, numbers array<double>"
    )
    transforms, latest_by_chamber = {}, {}
    for congress, chamber, values in sorted(
        pairwise_fits.collect(), key=lambda row: (len(row[0]), row)
    ):
        composed = _Map.of(values).then(latest_by_chamber.get(chamber, _Map()))
        transforms[congress, chamber] = latest_by_chamber[chamber] = composed
    return transforms


def _fit_transform_by_members(source: pd.DataFrame, target: pd.DataFrame) -> _Map:
    """Fit the transform between two congresses on their shared members, excluding outliers."""
    moments = (_moment_terms(positions, ["person"]) for positions in (source, target))
    source_points, target_points = _common_group_means(*moments, ["person"])
    if len(source_points) < _MIN_BRIDGE_MEMBERS:
        return _fit_transform_by_parties(
            _moment_terms(source, _DELEGATION_KEY),
            _moment_terms(target, _DELEGATION_KEY),
        )
    inlier_mask = np.ones(len(source_points), bool)
    seen_masks = set()
    while bytes(inlier_mask) not in seen_masks:
        seen_masks.add(bytes(inlier_mask))
        anchors = [source_points[inlier_mask], target_points[inlier_mask]]
        transform = _fit_moment_matching_transform(
            [*map(_Cloud.of_points, anchors)], anchors
        )
        residuals = source_points @ transform.linear + transform.shift - target_points
        distances = np.linalg.norm(residuals, axis=1)
        inlier_mask = distances <= 2.5 * np.median(distances)
    return transform._replace(
        doubt=_Cloud.of_points(residuals[inlier_mask]).scatter / inlier_mask.sum()
    )


def _fit_transform_by_parties(source: pd.DataFrame, target: pd.DataFrame) -> _Map:
    """Fit a transform from per-delegation moment sums, for fits that share too few members.

    Parties are matched instead of members. They are weighted equally on both sides, regardless of
    which has the majority, and the state delegations determine the rotation.
    """
    has_both_parties = all(
        set(_MAJOR_PARTIES) <= set(side["party"]) for side in (source, target)
    )

    def summarise_parties(side: pd.DataFrame) -> list[_Cloud]:
        groups = (
            [side[side["party"] == party] for party in _MAJOR_PARTIES]
            if has_both_parties
            else [side]
        )
        return list(map(_Cloud.of_sums, groups))

    means_by_level = [
        _common_group_means(source, target, key) for key in (["party"], _DELEGATION_KEY)
    ]
    anchors = [np.concatenate(side) for side in zip(*means_by_level)]
    transform = _fit_moment_matching_transform(
        [_balanced_sigma_points(summarise_parties(side)) for side in (source, target)],
        anchors,
    )
    source_cov, target_cov = (
        sum(stats.scatter / stats.size for stats in summarise_parties(side))
        for side in (source, target)
    )
    return transform._replace(
        doubt=(transform.linear.T @ source_cov @ transform.linear + target_cov)
        / (1 + has_both_parties)
    )


def _balanced_sigma_points(groups: list[_Cloud]) -> _Cloud:
    """Pool groups with equal weight, using four sigma points with each one's mean and covariance."""
    offsets = np.sqrt(2) * np.vstack([np.eye(2), -np.eye(2)])
    return _Cloud.of_points(
        np.vstack([group.centre + offsets @ group.spread() for group in groups])
    )


def _fit_moment_matching_transform(
    distributions: list[_Cloud], anchors: list[np.ndarray]
) -> _Map:
    """Fit an affine transform that gives the first distribution the second's mean and covariance.

    Among such transforms, choose the one that minimises the distance between the paired ``anchors``
    (orthogonal Procrustes). Ordinary regression would shrink the scale with every congress.
    """
    means = [dist.centre for dist in distributions]
    cholesky_factors = [dist.spread() for dist in distributions]
    source, target = (
        (points - mean) @ np.linalg.inv(factor)
        for points, mean, factor in zip(anchors, means, cholesky_factors)
    )
    u, _, vt = np.linalg.svd(source.T @ target)
    linear = np.linalg.inv(cholesky_factors[0]) @ u @ vt @ cholesky_factors[1]
    return _Map(linear, means[1] - means[0] @ linear)


def _standardise_and_orient(positions: DataFrame) -> DataFrame:
    """Standardise positions and rotate them so that the party means differ only on the first axis."""
    sums = _collect_moment_sums(positions)
    overall = _Cloud.of_sums(sums)
    whitening = np.linalg.inv(overall.spread())
    party_means = (
        (_group_means(sums, ["party"]) - overall.centre)
        .reindex(_MAJOR_PARTIES)
        .fillna(0)
        .to_numpy()
    )
    angle = np.arctan2(*((party_means[1] - party_means[0]) @ whitening)[::-1])
    linear = whitening @ [
        [np.cos(angle), -np.sin(angle)],
        [np.sin(angle), np.cos(angle)],
    ]
    # The sign of the second dimension is arbitrary, so orient it to have positive skewness.
    dim2 = sum(
        (F.col("place")[axis] - float(overall.centre[axis])) * float(linear[axis, 1])
        for axis in (0, 1)
    )
    linear[:, 1] *= np.copysign(1, positions.agg(F.sum(dim2**3)).first()[0])
    transform = _Map(linear, -overall.centre @ linear)
    return _apply_transforms(
        positions, ["chamber"], {(chamber,): transform for chamber in sums["chamber"]}
    )


def _collect_moment_sums(positions: DataFrame) -> pd.DataFrame:
    x, y = F.col("place")[0], F.col("place")[1]
    sum_exprs = (F.sum(x**a * y**b).alias(name) for name, (a, b) in _MOMENTS.items())
    return collect_parameters(
        positions.groupBy("chamber", *_DELEGATION_KEY).agg(*sum_exprs)
    )


def _moment_terms(positions: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    x, y = np.stack(positions["place"]).T
    return positions[key].assign(
        **{name: x**a * y**b for name, (a, b) in _MOMENTS.items()}
    )


def _group_means(sums: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    totals = sums.groupby(key)[["n", "x", "y"]].sum()
    return totals[["x", "y"]].div(totals["n"], axis=0)


def _common_group_means(
    left: pd.DataFrame, right: pd.DataFrame, key: list[str]
) -> list[np.ndarray]:
    """Return the mean positions in ``left`` and in ``right`` of the groups present in both."""
    means = _group_means(left, key).align(
        _group_means(right, key), join="inner", axis=0
    )
    return [side.to_numpy() for side in means]


def _apply_transforms(
    positions: DataFrame, key: list[str], transforms: dict[tuple, _Map]
) -> DataFrame:
    def transform_group(group: pd.DataFrame) -> pd.DataFrame:
        linear, shift, uncertainty = transforms[tuple(group[key].iloc[0])]
        covariance = (
            linear.T @ np.stack(group["covariance"]).reshape(-1, 2, 2) @ linear
            + uncertainty
        )
        points = np.stack(group["place"]) @ linear + shift
        return group.assign(
            place=list(points), covariance=list(covariance.reshape(-1, 4))
        )

    return stage(
        positions.groupBy(CONGRESS_CHAMBER_KEY).applyInPandas(
            transform_group, positions.schema
        )
    )
