"""Forecasts from raw observations: against a plain rebuild, and against the files they write."""

from __future__ import annotations

import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_frames
from fluxcast.plans import feed
from fluxcast.sources import files


@pytest.fixture(scope="module")
def observations(spark, sf01) -> pd.DataFrame:
    return feed.ingest_observations(spark, sf01).toPandas().rename(columns={"timestamp": "ts"})


def test_ingest_skips_and_names_unreadable_archive_files(spark, sf01, tmp_path):
    shutil.copy(Path(sf01) / "flux_feed.parquet", tmp_path)
    archive = tmp_path / "flux_archive.parquet"
    archive.mkdir()
    whole = shutil.copy(Path(sf01) / "flux_archive.parquet", archive / "day-1.parquet")
    # Made-up damage for the test: one file is no Parquet file, one has a whole footer but broken pages.
    (archive / "day-2.parquet").write_bytes(b"PAR1 not an archive file PAR1")
    damaged = bytearray(Path(whole).read_bytes())
    damaged[4:len(damaged) // 2] = b"\xff" * (len(damaged) // 2 - 4)
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "day-3.parquet").write_bytes(damaged)
    assert_same_frames(feed.ingest_observations(spark, str(tmp_path)), feed.ingest_observations(spark, sf01))
    named = {Path(r.path).name for r in files.unreadable_files(spark, str(tmp_path)).collect()}
    assert named == {"day-2.parquet", "day-3.parquet"}
