import os

import pytest

from starmart.plans import scorecard
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["business_monthly_scorecard", "tip_review_overlap"])
def test_equals_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    assert_same(getattr(scorecard, name)(spark, source), getattr(scorecard, name.upper() + "_SQL"), source)
