from kestrel.operators import text
from tests.conftest import rows


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def test_raw_tokens_keep_case_and_punctuation(spark):
    got = rows(text.word_count_raw(lines(spark, ["Café caf, CAFÉ!", "don't é"])), "word", "n")
    assert sorted(got) == sorted([("Caf", 1), ("caf,", 1), ("CAF!", 1), ("don't", 1)])


def test_raw_tokens_split_on_python_whitespace(spark):
    # Made-up line with a no-break space, a tab, a carriage return and U+0085.
    got = {r[0] for r in rows(text.word_count_raw(lines(spark, ["a b\tc\r\u0085d  e"])))}
    assert got == {"a", "b", "c", "d", "e"}


def test_normalised_words(spark):
    got = sorted(rows(text.word_count_normalized(lines(spark, ["Café caf, CAFÉ!", "don't é"]))))
    assert got == [("caf", "caf", 1), ("café", "caf", 2), ("don", "don", 1), ("t", "t", 1)]


def test_numbers_and_underscores_are_word_characters(spark):
    got = {r[0] for r in rows(text.word_count_normalized(lines(spark, ["x² snake_case 42", "a-b"])))}
    assert got == {"x²", "snake_case", "42", "a", "b"}


def test_final_sigma_matches_python(spark):
    samples = ["ΟΔΟΣ ΣΑΣ Σ. ΑΣ'Α", "ΛΟΓΟΣ, ΚΟΣΜΟΣ!", "σοφός", "ʰΣ x", "ΑΣ＇Α", "Α" + "'" * 40 + "Σ"]
    got = {r[0] for r in rows(text.word_token_rows(lines(spark, samples)))}
    expected = set()
    for s in samples:
        import re

        expected |= set(re.findall(r"[^\W]+", s.lower()))
    assert got == expected


def test_case_does_not_matter(spark):
    a = sorted(rows(text.word_count_normalized(lines(spark, ["Hello World hello"]))))
    b = sorted(rows(text.word_count_normalized(lines(spark, ["HELLO world HeLLo"]))))
    assert a == b


def test_sorted_counts_rarest_first(spark):
    got = rows(text.word_count_sorted(lines(spark, ["b a b c c c"])), "token", "n")
    assert got == [("a", 1), ("b", 2), ("c", 3)]
