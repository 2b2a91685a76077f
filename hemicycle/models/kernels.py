"""The numpy that runs inside tasks, on one piece of the ballot matrix at a time."""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from hemicycle.operators.arrow import register_pickle_by_value

register_pickle_by_value(__name__)

# The precision of the normal prior that keeps a unanimous roll call's coefficients finite.
_RIDGE_PENALTY = 0.1
# Full Newton steps can swing, so their reach shrinks with each.
_INITIAL_MAX_STEP = 10
_MAX_STEP_DECAY = 0.9
_CONVERGENCE_TOLERANCE = 1e-4
_LINE_FIT_TOLERANCE = 1e-6
# A member's usual move between congresses, and the degrees of freedom of its t distribution.
_STEP_SCALE = 0.15
_STEP_DEGREES_OF_FREEDOM = 4
_NUM_MINHASHES = 32


def unpack_ballots(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The members who voted, and a roll call by member matrix of +1 (Yea), -1 (Nay) and 0."""
    flat = words.flatten()
    numbers, column = np.unique(flat.field("word").to_numpy(), return_inverse=True)
    packed = (
        flat.field(side).to_numpy().astype("<i8").view(np.uint8)
        for side in ("yea", "nay")
    )
    yea, nay = (np.unpackbits(side, bitorder="little").view(np.int8) for side in packed)
    entry, bit = np.divmod(np.flatnonzero(yea - nay), 64)
    slots = 64 * column[entry] + bit
    voted = np.bincount(slots, minlength=64 * len(numbers)) > 0
    row = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    votes = np.zeros((len(words), voted.sum()), np.int8)
    votes[row[entry], np.cumsum(voted)[slots] - 1] = (yea - nay)[64 * entry + bit]
    return (64 * numbers[:, None] + np.arange(64)).ravel()[voted], votes


def pair_agreements(_, piece: pa.RecordBatch) -> dict:
    """Per pair ``a <= b``: on how many roll calls both voted, and on how many they ``agreed``."""
    members, votes = unpack_ballots(piece["words"])
    votes = votes.astype(float)
    pairs, cells = _pairs_with_shared_votes(members, np.abs(votes))
    return pairs | {
        "agreed": (pairs["shared"] + (votes.T @ votes)[cells].astype(np.int64)) // 2
    }


def pair_products(_, piece: pa.RecordBatch) -> dict:
    """Per pair ``a <= b``: the roll calls shared, and the ``product`` of their centred votes."""
    members, votes = unpack_ballots(piece["words"])
    voted = np.abs(votes).astype(float)
    centred = votes - voted * (votes.sum(axis=1) / voted.sum(axis=1))[:, None]
    pairs, cells = _pairs_with_shared_votes(members, voted)
    return pairs | {"product": (centred.T @ centred)[cells]}


def _pairs_with_shared_votes(
    members: np.ndarray, voted: np.ndarray
) -> tuple[dict, tuple]:
    """The columns ``a``, ``b`` and ``shared``, and the pairs' cells in a matrix of members."""
    shared = voted.T @ voted
    a, b = np.nonzero(np.triu(shared))
    return {
        "a": members[a],
        "b": members[b],
        "shared": shared[a, b].astype(np.int64),
    }, (a, b)


def compute_principal_axes(pairs: pd.DataFrame, dimensions: int) -> pd.DataFrame:
    """Each member's entries in the leading unit eigenvectors of the summed ``product``.

    An axis along which nobody differs is all zeros.
    """
    own = pairs[pairs["a"] == pairs["b"]].sort_values("a")
    a, b = (np.searchsorted(own["a"], pairs[end]) for end in ("a", "b"))
    products = np.zeros((max(len(own), dimensions),) * 2)
    products[a, b] = products[b, a] = pairs["product"]
    values, vectors = np.linalg.eigh(products)
    axes = (vectors * (values > 1e-9 * max(values[-1], 1)))[: len(own), ::-1][
        :, :dimensions
    ]
    return own.assign(member=own["a"], votes_cast=own["shared"], axes=list(axes))


def fit_roll_calls(
    votes: np.ndarray, positions: np.ndarray, start: np.ndarray | float = 0.0
) -> np.ndarray:
    """Per roll call, the intercept and slopes of a logistic regression of Yea on position.

    Each has one optimum, so a ``start`` near it only saves steps. A settled line takes no more.
    """
    design = np.c_[np.ones(len(positions)), positions]
    coefficients = np.zeros((len(votes), design.shape[1])) + start
    moving = np.arange(len(votes))
    for number in count():
        lines = coefficients[moving]
        score, information = logistic_derivatives(
            votes[moving], lines @ design.T, design
        )
        reach = _INITIAL_MAX_STEP * _MAX_STEP_DECAY**number
        step = np.clip(
            newton_step(lines, score, information, _RIDGE_PENALTY), -reach, reach
        )
        coefficients[moving] += step
        moving = moving[(np.abs(step) > _LINE_FIT_TOLERANCE).any(axis=1)]
        if not len(moving):
            return coefficients


def logistic_derivatives(
    votes: np.ndarray, log_odds: np.ndarray, design: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``votes``, the gradient and information matrix of its log likelihood."""
    chance = 0.5 + 0.5 * np.tanh(log_odds / 2)
    voted, width = votes != 0, design.shape[1]
    squares = (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)
    information = (voted * chance * (1 - chance)) @ squares
    return (voted * ((votes > 0) - chance)) @ design, information.reshape(
        -1, width, width
    )


def newton_step(
    values: np.ndarray, score: np.ndarray, information: np.ndarray, prior: float
) -> np.ndarray:
    """The Newton step of each row of ``values`` under a centred normal prior of that precision."""
    curvature = information + prior * np.eye(values.shape[1])
    return np.linalg.solve(curvature, (score - prior * values)[..., None])[..., 0]


def smooth_career(career: pd.DataFrame) -> pd.DataFrame:
    """One person's ``place`` and ``covariance`` per congress, under a random-walk prior.

    The steps follow a t distribution, found by reweighting: a move within the errors is mostly
    smoothed away, while a clear jump, such as a change of party, stays.
    """
    career = career.sort_values(["chamber", "legislator_id"])
    career = career.sort_values(
        "congress", key=lambda digits: digits.map(int), kind="stable"
    )
    fitted = np.stack(career["place"]).ravel()
    size = len(career)
    blocks = np.linalg.inv(np.stack(career["covariance"]).reshape(size, 2, 2))
    precision = np.einsum("st,sij->sitj", np.eye(size), blocks).reshape(
        2 * size, 2 * size
    )
    steps = np.kron(np.diff(np.eye(size), axis=0), np.eye(2))
    moved = np.zeros(size - 1)
    while True:
        stiffness = (_STEP_DEGREES_OF_FREEDOM + 2) / (
            _STEP_DEGREES_OF_FREEDOM * _STEP_SCALE**2 + moved**2
        )
        covariance = np.linalg.inv(
            precision + steps.T * np.repeat(stiffness, 2) @ steps
        )
        places = covariance @ precision @ fitted
        before = moved
        moved = np.linalg.norm((steps @ places).reshape(-1, 2), axis=1)
        if not (np.abs(moved - before) > _CONVERGENCE_TOLERANCE).any():
            break
    own_blocks = np.einsum("sisj->sij", covariance.reshape(size, 2, size, 2))
    return career.assign(
        place=list(places.reshape(size, 2)),
        covariance=list(own_blocks.reshape(size, 4)),
    )


def minhash_signatures(key: tuple, piece: pa.RecordBatch) -> dict:
    """A signature per roll call and ordering. Similar patterns tend to share a long start."""
    *_, orderings = key
    members, votes = unpack_ballots(piece["words"])
    present = np.c_[votes > 0, votes < 0]
    elements = pd.util.hash_array(np.r_[2 * members, 2 * members + 1])
    signatures = np.empty((orderings, len(votes), _NUM_MINHASHES), np.uint8)
    for seed, (ordering, place) in enumerate(np.ndindex(orderings, _NUM_MINHASHES)):
        lots = pd.util.hash_array(elements + np.uint64(seed))
        by_lot = np.argsort(lots)
        signatures[ordering, :, place] = (
            lots[by_lot][present[:, by_lot].argmax(axis=1)] & 255
        )
    return {
        "vote_id": pa.concat_arrays([piece["vote_id"]] * orderings),
        "ordering": np.repeat(np.arange(orderings), len(votes)),
        "signature": [
            signature.tobytes() for signature in signatures.reshape(-1, _NUM_MINHASHES)
        ],
    }


def nearest_in_block(block: pa.Table) -> pa.Table:
    """For each roll call of a block, the other one with the greatest Jaccard similarity."""
    block = block.sort_by("vote_id")
    _, votes = unpack_ballots(block["words"].combine_chunks())
    present = np.c_[votes > 0, votes < 0].astype(np.float32)
    common = present @ present.T
    sizes = present.sum(axis=1)
    np.fill_diagonal(common, -1)
    best = (common / (sizes[:, None] + sizes - common)).argmax(axis=1)
    overlap = common[np.arange(len(best)), best].astype(float)
    return (
        block.select(["vote_id", "congress", "chamber"])
        .append_column("neighbor_id", block["vote_id"].take(best))
        .cast(
            pa.schema(
                dict.fromkeys(
                    ["vote_id", "congress", "chamber", "neighbor_id"], "string"
                )
            )
        )
        .append_column(
            "similarity", pa.array(overlap / (sizes + sizes[best] - overlap))
        )
    )
