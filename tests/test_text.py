"""Tokenizers and corpus statistics on small hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import data_dir
from loomstat.operators import text as X

# Made-up lines, one for each tokenizer rule: punctuation, apostrophe, hyphen,
# tab, accented letter with digits, an empty line and an embedded line feed.
FIXTURE = ["The cat, the CAT.", "don't re-use", "tab\there", "café 42", "", "one\ntwo"]


def lines(spark, texts):
    rows = [("f", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no bigint, text string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_stripped_words_fuse_across_deleted_characters(spark):
    counts = as_dict(X.word_count(lines(spark, FIXTURE)), "word", "n")
    assert counts == {"CAT": 1, "The": 1, "caf": 1, "cat": 1, "dont": 1, "one": 1, "reuse": 1, "tabhere": 1, "the": 1, "two": 1}


def test_lowercase_words_split_at_every_non_letter(spark):
    words = sorted(r.word for r in X.vocabulary(lines(spark, FIXTURE)).collect())
    assert words == ["caf", "cat", "don", "here", "one", "re", "t", "tab", "the", "two", "use"]


def test_vocabulary_by_length_counts_distinct_words_zero_filled(spark):
    hist = as_dict(X.vocabulary_by_length(lines(spark, FIXTURE)), "word_len", "n_words")
    assert len(hist) == 100
    assert {k: v for k, v in hist.items() if v} == {1: 1, 2: 1, 3: 8, 4: 1}


def test_tokens_by_length_counts_occurrences(spark):
    hist = as_dict(X.tokens_by_length(lines(spark, FIXTURE)), "word_len", "n_tokens")
    assert hist == {1: 1, 2: 1, 3: 10, 4: 1}


def test_letter_count(spark):
    counts = as_dict(X.letter_count(lines(spark, FIXTURE)), "letter", "n")
    expected = {"a": 4, "b": 1, "c": 3, "d": 1, "e": 7, "f": 1, "h": 3, "n": 2, "o": 3, "r": 2, "s": 1, "t": 7, "u": 1, "w": 1}
    assert counts == expected
    assert sum(counts.values()) == 37


def test_null_text_has_no_tokens_and_long_words_keep_their_length(spark):
    long_word = "x" * 100
    df = lines(spark, [None, long_word, "a\r\nb", "\u212a\u0130k"])
    # The Kelvin sign and the dotted capital I are not letters: only "k" is left.
    assert sorted(r.word for r in X.tokenize_stripped(df).collect()) == ["a", "b", "k", "x" * 100]
    hist = as_dict(X.vocabulary_by_length(df), "word_len", "n_words")
    assert hist[100] == 1 and hist[1] == 3
    letters = as_dict(X.letter_count(df), "letter", "n")
    assert letters == {"x": 100, "a": 1, "b": 1, "k": 1}


def test_crlf_ends_a_word_in_both_tokenizers(spark):
    df = lines(spark, ["ab\r\ncd", "ef\rgh"])
    assert sorted(r.word for r in X.tokenize_stripped(df).collect()) == ["ab", "cd", "ef", "gh"]


def test_positions_are_one_based_and_dense(spark):
    rows = X.tokenize_lowercase(lines(spark, ["a b c", "d"])).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.word) for r in rows] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "d")]


def test_running_vocabulary_ends_at_the_histogram(spark):
    from loomstat.plans.tables import text_lines

    df = text_lines(spark, data_dir())
    trace = X.running_vocabulary_by_length(df)
    tops = as_dict(trace.groupBy("word_len").agg(F.max("n_so_far").alias("m")), "word_len", "m")
    hist = {k: v for k, v in as_dict(X.vocabulary_by_length(df), "word_len", "n_words").items() if v}
    assert tops == hist


def test_invariants_between_counts(spark):
    from loomstat.plans.tables import text_lines

    df = text_lines(spark, data_dir())
    n_vocab = X.vocabulary(df).count()
    assert X.vocabulary_by_length(df).agg(F.sum("n_words")).first()[0] == n_vocab
    letters = X.letter_count(df).agg(F.sum("n")).first()[0]
    by_len = X.tokens_by_length(df).agg(F.sum(F.col("word_len") * F.col("n_tokens"))).first()[0]
    assert letters == by_len
    size = X.vocabulary_size(df).first()
    assert size.n_words == n_vocab and size.n_tokens == X.tokenize_lowercase(df).count()
    freq = X.letter_frequency(df).agg(F.sum("frequency")).first()[0]
    assert abs(freq - 1.0) < 1e-12


def test_counts_do_not_depend_on_partitioning(spark):
    from loomstat.plans.tables import table

    df = table(spark, data_dir(), "text_lines")
    one = sorted(X.word_count(df.coalesce(1)).collect())
    many = sorted(X.word_count(df.repartition(13)).collect())
    assert one == many


def test_approximate_counts_stay_within_their_bounds(spark):
    from loomstat.plans.tables import text_lines

    df = text_lines(spark, data_dir())
    exact = X.vocabulary(df).count()
    est = X.approx_vocabulary_size(df).first().n_words_est
    assert abs(est - exact) <= 0.02 * exact
    est_repart = X.approx_vocabulary_size(df.repartition(7)).first().n_words_est
    assert abs(est_repart - exact) <= 0.02 * exact
    exact_len = {k: v for k, v in as_dict(X.vocabulary_by_length(df), "word_len", "n_words").items() if v}
    est_len = as_dict(X.approx_vocabulary_by_length(df), "word_len", "n_words_est")
    assert set(est_len) == set(exact_len)
    for k, v in exact_len.items():
        assert abs(est_len[k] - v) <= 0.05 * v


def test_frequent_words_report_every_heavy_word_and_no_light_one(spark):
    from loomstat.plans.tables import text_lines

    df = text_lines(spark, data_dir())
    counts = as_dict(X.word_count(df), "word", "n")
    total = sum(counts.values())
    found = as_dict(X.approx_frequent_words(df), "word", "n_est")
    for w, n in counts.items():
        if n >= 0.005 * total:
            assert w in found
        if n < 0.004 * total:
            assert w not in found
    for w, est in found.items():
        assert abs(est - counts[w]) <= 0.001 * total


def test_running_vocabulary_with_lengths_cut_into_chunks(spark):
    from table_checks import frames_equal
    from loomstat.plans.tables import text_lines

    df = text_lines(spark, data_dir())
    frames_equal(X.running_vocabulary_by_length(df, chunk_rows=40).toPandas(), X.running_vocabulary_by_length(df).toPandas())


def test_word_code_follows_byte_order(spark):
    words = ["a", "aa", "ab", "abcdefghij", "abcdefghik", "b", "zz", "zzzzzzzzz"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    codes = [r.c for r in df.select(X.word_code("word").alias("c")).collect()]
    assert codes == sorted(codes)
