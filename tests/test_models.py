import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.builders import report, rows
from weighbridge.models import error_risk
from weighbridge.plans.inputs import Inputs
from weighbridge.sources.store import Store


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def read_evaluation(spark, output_dir: str, name: str) -> pd.DataFrame:
    return Store(spark, output_dir).table(f"{name}_evaluation").read().toPandas()


def test_correction_sets_label_without_leaking_into_features(spark, data):
    def build_example(final_tons: float):
        export = [
            report(year="2024", recycled=10),
            report(id=1, recycled=40),
            report(modified=None, recycled=final_tons),
        ]
        return (
            error_risk.build_examples(
                Inputs(spark, data(annual_reports=export)).submitted, 2024
            )
            .where("id = 1")
            .first()
        )

    corrected = build_example(10)
    confirmed = build_example(10.5)
    assert (corrected.corrected, confirmed.corrected) == (True, False)
    assert corrected.features == confirmed.features
