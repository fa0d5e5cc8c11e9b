"""Feed typing, user features, k-medians steps, upload and quality jobs against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import duck, sf_dir
from theolens.plans import campaign_jobs as CJ
from theolens.plans import quality_jobs as QJ
from theolens.plans import segmentation_jobs as SJ
from theolens.plans.campaign_sql import REFERENCE_SQL as CAMPAIGN_SQL
from theolens.plans.quality_sql import REFERENCE_SQL as QUALITY_SQL
from theolens.plans.segmentation_sql import REFERENCE_SQL as SEGMENTATION_SQL

SQL = {**SEGMENTATION_SQL, **CAMPAIGN_SQL, **QUALITY_SQL}
JOBS = {name: getattr(mod, name)
        for mod, names in ((SJ, SEGMENTATION_SQL), (CJ, CAMPAIGN_SQL), (QJ, QUALITY_SQL))
        for name in names}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, sf):
    df = JOBS[name](spark, sf_dir(sf))
    assert_matches_sql(df, duck(sf), SQL[name])
