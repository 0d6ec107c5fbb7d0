"""Recommendation model tables and training hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastemill.functions.numbers import SEED


class Side(NamedTuple):
    """One side of the rating matrix (user or item) and its column names."""

    name: str
    id: str
    index: str


USER = Side("user", "user_id", "user_index")
ITEM = Side("item", "product_id", "item_index")
SIDES = (USER, ITEM)
PAIR_KEY = [USER.id, ITEM.id]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Setting ``alpha`` enables implicit feedback with that confidence weight."""

    rank: int = 10
    reg_param: float = 0.1
    iterations: int = 10
    alpha: float | None = None
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.rank,
                self.reg_param,
                self.iterations,
                1 if self.alpha is None else self.alpha,
            )
            <= 0
        ):
            raise ValueError(
                f"Rank, regularisation, iterations and alpha must be positive: {self}"
            )


def total_rank(settings: Sequence[AlsSettings]) -> int:
    """Return the length of the concatenated factor vectors of all configurations."""
    return sum(config.rank for config in settings)


def vector_parts(settings: Sequence[AlsSettings]) -> list[slice]:
    """Return each configuration's slice of the concatenated factor vector."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            accumulate((config.rank for config in settings), initial=0)
        )
    ]


@dataclass(frozen=True)
class Vectors:
    """User and product ``features`` in a shared latent space, one row per key.

    The dot product of a user's and a product's features predicts the user's score.
    """

    users: DataFrame
    items: DataFrame
    user_key: str = USER.id
    item_key: str = ITEM.id


@dataclass(frozen=True)
class Model:
    """User and item vocabularies (id and index) and factor tables (index and ``features``).

    All four tables stay distributed. An id in a vocabulary may have no vector, for example when all of its
    ratings were held out of training.
    """

    user_vocab: DataFrame
    item_vocab: DataFrame
    user_factors: DataFrame
    item_factors: DataFrame
    name: str = "unsaved"

    def vocab(self, side: Side) -> DataFrame:
        return (self.user_vocab if side == USER else self.item_vocab).select(
            side.id, side.index
        )

    def factors(self, side: Side) -> DataFrame:
        return (self.user_factors if side == USER else self.item_factors).select(
            side.index, "features"
        )

    def labelled(self, side: Side) -> DataFrame:
        """Return the id, index and features of each user or item that has a vector."""
        return (
            self.vocab(side)
            .join(self.factors(side), side.index)
            .select(side.id, side.index, "features")
        )

    def vectors(self) -> Vectors:
        """Return the vectors keyed by user and product id."""
        return Vectors(self.labelled(USER).drop(USER.index), self.labelled(ITEM))

    def vectors_by_index(self) -> Vectors:
        """Return the vectors keyed by index, avoiding vocabulary joins for ratings that are already indexed."""
        return Vectors(self.factors(USER), self.factors(ITEM), USER.index, ITEM.index)
