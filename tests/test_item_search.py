"""The item index and item similarity against all pairs."""

import os
import random

import numpy as np
import pytest

from gradwell import jobs
from gradwell.operators.factors import FactorModel

VECTORS = "id bigint, features array<double>"


def test_index_finds_nine_of_ten_items(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = jobs.recommend_top_items(spark, folder).select("user_id", "item_id", "score")
    found = jobs.recommend_from_index(spark, folder).persist()
    n = exact.count()
    assert found.count() == n
    assert found.join(exact, ["user_id", "item_id"]).count() >= 0.9 * n
