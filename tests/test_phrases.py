"""Fixed expressions and likely misprints on small made-up texts."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, data_dir
from loomstat.operators import phrases as P
from loomstat.plans import jobs


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_pairs_stay_inside_rows_and_ignore_case(spark):
    got = P.word_pairs(lines(spark, "New York, new york", "York", "", None, "don't")).collect()
    assert {(r.first_word, r.second_word): r.n for r in got} == {("new", "york"): 2, ("york", "new"): 1, ("don", "t"): 1}


def test_chance_neighbours_are_no_fixed_expression(spark):
    mixed = [f"{a} {b}" for a in "abcd" for b in "efgh"] * 5
    got = P.collocations(lines(spark, *mixed, *["salt pepper"] * 5, *["rare pair"] * 4)).collect()
    assert [(r.first_word, r.second_word, r.n) for r in got] == [("salt", "pepper", 5)]
    assert P.collocations(lines(spark)).count() == 0


def test_misprints_by_each_kind_of_change(spark):
    common = ["letter " * 200, "cat " * 100, "latter " * 99, "house " * 150, "mouse " * 150]
    odd = ["leter lettter lettar", "cats", "cut", "ltter", "elttre", "rouse", "letter" * 300]
    got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in P.misprint_candidates(lines(spark, *common, *odd)).collect()}
    letter, house = (1, "letter", 200), (1, "house", 150)
    assert got == {"leter": letter, "lettter": letter, "lettar": letter, "ltter": letter, "cats": (1, "cat", 100), "rouse": house}


def test_job_writes_what_its_sql_states_and_refuses_an_existing_folder(spark, duck, scratch_dir):
    source = f"{data_dir()}/text_lines.parquet"
    assert_matches_sql(jobs.collocations_job(spark, source, f"{scratch_dir}/out"), duck, P.COLLOCATIONS_SQL)
    with pytest.raises(jobs.JobError):
        jobs.collocations_job(spark, source, f"{scratch_dir}/out")
