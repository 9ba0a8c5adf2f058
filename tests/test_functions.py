from quarry.functions.text import (
    abbreviate_key,
    code_points,
    count_matching_ends,
    first_tokens_contain,
    jvm_space_tokens,
    sql_space_tokens,
    tail_pattern_count,
    top_code_label,
    whitespace_tokens,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_tail_pattern_count(spark):
    vals = ["hixxhi", "xaxxaxaxx", "axxxaaxx", "xxxx", "xxx", "", "x", "ab", "ßßß"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(code_points("v").alias("c"))
    assert [r[0] for r in df.select(tail_pattern_count("c")).collect()] == [1, 1, 2, 2, 1, 0, 0, 0, 1]


def test_matching_ends_and_early_word(spark):
    vals = ["aba xyz aa x bbb", " xy xyx xx", "aaa be abc hello", "anna, Anna", "", "a the\tb"]
    assert _one(spark, vals, count_matching_ends(whitespace_tokens("v"))) == [3, 2, 1, 0, 0, 0]
    early = ["a b c the", "a b c d the", "The the,", "", "x the"]
    assert _one(spark, early, first_tokens_contain(whitespace_tokens("v"), "the", 4)) == [True, False, False, False, True]


def test_three_tokenisers(spark):
    assert _one(spark, ["a  b "], jvm_space_tokens("v")) == [["a", "", "b"]]
    assert _one(spark, ["", "   ", " a"], jvm_space_tokens("v")) == [[""], [], ["", "a"]]
    assert _one(spark, ["A  b "], sql_space_tokens("v")) == [["a", "", "b", ""]]
    assert _one(spark, ["A  b \t-- c"], whitespace_tokens("v", lowercase=True)) == [["a", "b", "--", "c"]]


def test_short_keys_and_labels(spark):
    assert _one(spark, ["spring", "Hello", "a", "xyz", "ab", ""], abbreviate_key("v")) == ["spng", "Helo", "", "xyyz", "abab", ""]
    assert _one(spark, [4, 9, 10, 99], top_code_label("v"), "v int") == [
        "Number of calls: 4", "Number of calls: 9", "Number of calls: many", "Number of calls: many"]
