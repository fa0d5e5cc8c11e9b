"""Games to suggest to a user: those that players of the same games play."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theolens.operators.lookups import stored

SUGGESTED = "ggpass_id STRING, game_type STRING, score DOUBLE"


def next_games(play: DataFrame, top: int = 3, max_cells: int = 10_000_000) -> DataFrame:
    """The ``top`` games that each user has not played yet and that go best with those they have.

    Two games go together as far as the same users play them (the cosine of their
    sets of users), and a game's score is the sum over the user's games.  Ties go
    to the smaller name; games that share no user with the user's own are left out.

    What goes with what is a square table of the catalogue.  Tasks get it in blocks
    of at most ``max_cells`` numbers, so a large catalogue takes more passes over the
    users rather than more memory.
    """
    spark = play.sparkSession
    users = stored(play.where("ggpass_id IS NOT NULL").groupBy("ggpass_id").agg(
        F.sort_array(F.collect_set("game_type")).alias("games")), "games-played")
    # Users with the same games count together, so the pairs of a common choice are formed once.
    alike = users.groupBy("games").agg(F.count("*").alias("users"))
    pairs = stored(alike.select("users", "games", F.explode("games").alias("game"))
                   .select("users", "game", F.explode("games").alias("other"))
                   .groupBy("game", "other").agg(F.sum("users").alias("both")), "games-together")
    catalogue = pairs.where("game = other").orderBy("game").select("game", "both").toPandas()
    names, players = catalogue["game"].tolist(), catalogue["both"].to_numpy(float)
    if not names:
        return spark.createDataFrame([], f"{SUGGESTED}, position INT")
    place, width = {name: i for i, name in enumerate(names)}, max(1, max_cells // len(names))

    def best_of_block(first: int) -> DataFrame:
        block = names[first:first + width]
        cells = pairs.where(F.col("game").between(block[0], block[-1]) & (F.col("game") != F.col("other"))).toPandas()
        row, column = (cells[c].map(place).to_numpy(int) for c in ("other", "game"))
        together = np.zeros((len(names), len(block)))
        together[row, column - first] = cells["both"].to_numpy(float) / np.sqrt(players[row] * players[column])
        shared = spark.sparkContext.broadcast((place, block, together))

        def suggest(batches):
            place, block, together = shared.value
            for batch in batches:
                found = []
                for user, games in zip(batch["ggpass_id"], batch["games"]):
                    played = np.array([place[g] for g in games])
                    scores = together[played].sum(axis=0).round(9)
                    scores[[i - first for i in played if 0 <= i - first < len(block)]] = 0
                    # Games are in order of name, which a stable sort keeps among equal scores.
                    found += [(user, block[i], scores[i]) for i in np.argsort(-scores, kind="stable")[:top] if scores[i] > 0]
                yield pd.DataFrame(found, columns=["ggpass_id", "game_type", "score"])

        return users.mapInPandas(suggest, SUGGESTED)

    found = reduce(DataFrame.unionByName, [best_of_block(first) for first in range(0, len(names), width)])
    order = Window.partitionBy("ggpass_id").orderBy(F.desc("score"), "game_type")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
