"""Results do not depend on how the inputs are partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.conftest import sf_dir
from theolens.operators import audience as A
from theolens.operators import kpi as K
from theolens.operators import quality as Q
from theolens.plans.common import histories
from theolens.sources import read_table


def _shuffled(df, n, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(n).sortWithinPartitions("_r").drop("_r")


@pytest.mark.parametrize("n,seed", [(1, 1), (5, 2), (13, 3)])
def test_audience_and_weekly_kpi_ignore_partitioning(spark, n, seed):
    d = sf_dir("odd")
    h = histories(spark, d)
    h2 = A.Histories(*(_shuffled(x, n, seed) for x in (h.consent, h.game_limit, h.account,
                                                          h.account_status, h.wallet)))
    player = read_table(spark, d, "player_link")
    base = A.eligible_audience(player, h)
    moved = A.eligible_audience(_shuffled(player, n, seed), h2)
    assert_same_rows(rows_of(moved), rows_of(base))

    play = read_table(spark, d, "casino_play")
    rtp = K.rtp_lookup(read_table(spark, d, "game_rtp_daily"))
    a = K.weekly_kpi(play, base, rtp)
    b = K.weekly_kpi(_shuffled(play, n, seed), moved, rtp)
    assert_same_rows(rows_of(b, a.columns), rows_of(a))


def test_quality_report_ignores_partitioning(spark):
    play = read_table(spark, sf_dir("odd"), "casino_play")
    assert_same_rows(rows_of(Q.play_quality_report(_shuffled(play, 7, 9))), rows_of(Q.play_quality_report(play)))
