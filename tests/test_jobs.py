import os

import pytest
from pyspark.sql import functions as F

from gradwell.plans import linear_jobs
from gradwell.plans.descent import DescentSettings
from tests.conftest import lines_frame

# Made-up LIBSVM lines: a 0/1 dataset and a +1/-1 dataset.
CTR = ["1 1:1 3:1", "0 2:1", "1 1:1 2:1", "0 2:2 3:1", "1 3:1", "0"]
PM1 = ["+1 1:1 3:1", "-1 2:1"]


@pytest.fixture(scope="module")
def libsvm_lines(spark):
    rows = [("libsvm/a/part-0", l) for l in CTR] + [("libsvm/pm/part-0", l) for l in PM1]
    rows += [("libsvm/bad/part-0", "1 0:1")]  # made-up malformed line (index 0)
    return lines_frame(spark, rows)


def test_grid_isolates_rejected_runs_and_reports_legs(spark, libsvm_lines):
    runs = spark.createDataFrame(
        [
            (1, "libsvm/a/", "logistic", " l2 ", 0.1, 1.0, 4, 2, 1, None, None),
            (2, "libsvm/pm/", "logistic", "L2", 0.1, 1.0, 3, 1, 1, None, None),
            (3, "libsvm/a/", "hinge", "L1", None, 1.0, 3, 1, 2, None, None),
            (4, "libsvm/a/", "squared", "none", None, 0.1, 3, 1, 1, 0.5, 7),
            (5, "libsvm/bad/", "logistic", "L2", None, 1.0, 3, 1, 1, None, None),
        ],
        "run_id int, dataset string, loss string, reg_type string, reg_param double, step_size double, "
        "num_iterations int, num_legs int, num_dups int, minibatch_fraction double, seed bigint",
    )
    out = {(r.run_id, r.leg): r for r in linear_jobs.run_training_grid(spark, runs, libsvm_lines, None).collect()}
    assert set(out) == {(1, 0), (1, 1), (2, 0), (3, 0), (4, 0), (5, 0)}
    assert out[(5, 0)].status == "failed"
    assert out[(2, 0)].status == "rejected" and out[(2, 0)].loss is None
    assert out[(1, 1)].end_iteration == 4 and out[(1, 1)].status == "ok"
    assert out[(3, 0)].n_examples == 12 and out[(3, 0)].loss is None and out[(3, 0)].error is not None
    assert out[(4, 0)].mse is not None and out[(4, 0)].error is None
    ds = linear_jobs.read_dataset(libsvm_lines, None, "libsvm/a/")
    curve = linear_jobs.logistic_experiment(spark, ds, DescentSettings(penalty="L2", reg_param=0.1, iterations=4, num_legs=2))
    last = curve.orderBy("leg").collect()[-1]
    assert last.loss == pytest.approx(out[(1, 1)].loss, abs=1e-12)
    assert last.objective == pytest.approx(out[(1, 1)].objective, abs=1e-12)
