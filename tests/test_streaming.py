"""Streaming jobs: final tables against reference SQL, multi-batch runs and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from theolens.sources import read_table


def _split_by_load_week(spark, src_dir: str, name: str, out_dir: str) -> str:
    """Lays a table out as arriving files, one folder of files per load week, in load order."""
    target = os.path.join(out_dir, f"{name}.parquet")
    df = read_table(spark, src_dir, name)
    ts = "loaded_at" if name == "casino_play" else "updated_at"
    weeks = [r[0] for r in df.select(F.trunc(F.col(ts).cast("date"), "week").alias("w"))
             .distinct().orderBy(F.col("w").asc_nulls_first()).collect()]
    for w in weeks:
        cond = F.trunc(F.col(ts).cast("date"), "week").isNull() if w is None else \
            (F.trunc(F.col(ts).cast("date"), "week") == F.lit(w))
        df.where(cond).coalesce(1).write.mode("append").parquet(target)
    return target


@pytest.fixture(scope="module")
def arriving(spark):
    """The sf0.001 tables with play and consent split into many arriving files."""
    out = tempfile.mkdtemp(prefix="theolens-arriving-")
    src = sf_dir("sf0.001")
    for name in ("casino_play", "marketing_consent"):
        _split_by_load_week(spark, src, name, out)
    for name in ("player_link", "game_limit_history", "account_history", "account_status_history",
                 "wallet_history", "game_rtp_daily", "weekly_kpi_feed", "offer_upload"):
        read_table(spark, src, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_deduplicated_play_is_written_by_small_tasks(spark, monkeypatch, tmp_path):
    """A day with much play does not land in one task, and a later copy of a row is left out."""
    from theolens.operators import play as P
    from theolens.sources.schemas import CASINO_PLAY
    from theolens.streaming.play_streams import play_dedup
    monkeypatch.setattr(P, "ROWS_PER_TASK", 100)
    given = {"aggregated_at": F.lit("2025-03-01"), "gp_id": F.col("id"), "bet": F.lit(1), "ggr": F.lit(1)}
    rows = lambda day: spark.range(4000).select(*[
        given.get(f.name, F.lit(day if f.name == "loaded_at" else None)).cast(f.dataType).alias(f.name) for f in CASINO_PLAY.fields])
    source, work = str(tmp_path / "play"), str(tmp_path / "work")
    for day in ("2025-03-02 01:00:00", "2025-03-03 01:00:00"):
        rows(day).write.mode("append").parquet(source)
        found = play_dedup(spark.readStream.schema(CASINO_PLAY).parquet(source), work)
        assert found.count() == 4000 and found.where("loaded_at < TIMESTAMP_NTZ '2025-03-03 00:00:00'").count() == 4000
    files = spark.read.parquet(os.path.join(work, "deduplicated_play")).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 1000
