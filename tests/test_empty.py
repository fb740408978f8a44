"""Operators on empty input: no rows out (or the zero-filled histogram), no errors."""

from __future__ import annotations
from loomstat.operators import text as X
from loomstat.operators import weather as W

TEXT = "file string, line_no bigint, text string"
OBS = "seq bigint, file string, station string, obs_date string, element string, value double"


def test_text_operators(spark):
    df = spark.createDataFrame([], TEXT)
    assert X.word_count(df).count() == 0
    assert X.letter_count(df).count() == 0
    assert X.letter_frequency(df).count() == 0
    assert X.running_vocabulary_by_length(df).count() == 0
    hist = X.vocabulary_by_length(df).collect()
    assert len(hist) == 100 and all(r.n_words == 0 for r in hist)
    assert tuple(X.vocabulary_size(df).first()) == (0, 0)


def test_weather_operators(spark):
    obs = spark.createDataFrame([], OBS)
    stations = spark.createDataFrame([], "station string, continent string")
    assert W.pair_in_order(obs).count() == 0
    assert W.pair_by_key(obs).count() == 0
    assert W.daily_mean_range(obs).count() == 0
    assert W.continent_daily_mean_range(obs, stations).count() == 0
    assert W.records_mean_range(W.station_day_records(obs)).count() == 0
    assert W.station_day_records_contiguous(obs).count() == 0
    assert W.duplicate_reading_runs(obs).count() == 0
    assert W.late_readings(obs).count() == 0
