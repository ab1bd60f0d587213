"""Tests that distributed boosting does little work per level and matches a naive implementation."""

import pickle

import numpy as np
import pytest
from pyspark import cloudpickle

from roadpulse import runtime
from roadpulse.settings import BoostingSettings

NUM_ROWS = 900
SINGLE_TREE_SETTINGS = BoostingSettings(
    max_trees=1, max_depth=7, row_share=1, feature_share=1, min_leaf_rows=2
)


def test_function_is_pickled_only_once():
    numbers = [1]
    sum_with_offset = runtime.PrePickledFunction(lambda offset: sum(numbers) + offset)
    numbers.append(10)
    assert (
        sum_with_offset(2),
        pickle.loads(cloudpickle.dumps(sum_with_offset))(2),
    ) == (13, 3)
