"""Shared model utilities: the train/test split, feature helpers and model persistence."""

import uuid
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from weighbridge.sources.files import Journal
from weighbridge.sources.store import Store

TRAIN, TEST = "train", "test"
SEED = 7

Fitted = TypeVar("Fitted", bound=Model)


def split_by_id() -> Column:
    """Assign every fifth report id to the test set, so that the split is stable across runs."""
    return when(col("id") % 5 == 0, TEST).otherwise(TRAIN)


def positive_total(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the positive values in ``columns``."""
    return expr(" + ".join(f"greatest(`{column}`, 0D)" for column in columns))


def fractions_of(total_column: str, columns: Sequence[str]) -> list[Column]:
    """Divide each column by ``total_column``, returning zero for null or negative values or a zero total."""
    return [
        expr(f"coalesce(try_divide(greatest(`{column}`, 0D), {total_column}), 0D)")
        for column in columns
    ]


def save_model(store: Store, name: str, model: Model) -> None:
    """Save a model as the latest version under ``name``, retaining older versions."""
    version = uuid.uuid4().hex
    model.save(f"{store.folder}/{name}/{version}")
    Journal(store.spark, f"{store.folder}/{name}/_commits").add({"version": version})


def load_model(store: Store, name: str, model_class: type[Fitted]) -> Fitted | None:
    """Load the latest version of a saved model, or return ``None`` if there is none."""
    latest_commit = Journal(store.spark, f"{store.folder}/{name}/_commits").last()
    return (
        model_class.load(f"{store.folder}/{name}/{latest_commit['version']}")
        if latest_commit
        else None
    )
