"""Model jobs: the search sampler, the tracked training job, reloading and scoring with its run."""

from __future__ import annotations

import datetime as dt
import tempfile
from pricetide.plans import scoring as Ps
from pricetide.sources import tables as Tb


def test_no_tagged_model_fails_clearly(spark):
    empty = spark.createDataFrame([], Tb.RUNS)
    try:
        Ps.score_requests(spark.createDataFrame([], Tb.SCORE_REQUESTS), empty)
    except LookupError as err:
        assert "production_candidate" in str(err)
    else:
        raise AssertionError("scoring without a model must fail")
