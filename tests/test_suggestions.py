"""Suggested games: against reference SQL, in blocks of any size, and on awkward play."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import duck, sf_dir
from theolens.operators.suggestions import next_games
from theolens.plans.campaign_jobs import next_game_suggestions
from theolens.plans.campaign_sql import NEXT_GAME_SUGGESTIONS
from theolens.sources import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suggestions_match_reference_sql(spark, sf):
    assert_matches_sql(next_game_suggestions(spark, sf_dir(sf)), duck(sf), NEXT_GAME_SUGGESTIONS)


def test_small_blocks_give_the_same_suggestions(spark):
    play = read_table(spark, sf_dir("sf0.001"), "casino_play")
    rows = lambda df: sorted((r.ggpass_id, r.position, r.game_type, r.score) for r in df.collect())
    games = play.where("ggpass_id IS NOT NULL").select("game_type").distinct().count()
    whole = rows(next_games(play))
    assert whole and rows(next_games(play, max_cells=games * (games // 3))) == whole


def test_ties_repeats_and_users_with_nothing_to_suggest(spark):
    # Made-up play: u1 and u2 share a game, u3 plays alone, and a row has no user.
    play = spark.createDataFrame([("u1", "a"), ("u1", "a"), ("u2", "a"), ("u2", "c"), ("u2", "b"), ("u3", "z"), (None, "y")],
                                 "ggpass_id string, game_type string")
    got = [(r.ggpass_id, r.position, r.game_type, r.score) for r in next_games(play).orderBy("position").collect()]
    assert got == [("u1", 1, "b", 0.707106781), ("u1", 2, "c", 0.707106781)]
    assert next_games(play.where("false")).collect() == []
