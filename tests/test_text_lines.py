import pytest

from quarry.plans import text_lines as tl
from tests.helpers import assert_matches_sql

CASES = [
    (tl.word_count_lines, tl.WORD_COUNT_LINES_SQL),
    (tl.word_count_lower, tl.WORD_COUNT_LOWER_SQL),
    (tl.merge_case_counts_job, tl.MERGE_CASE_COUNTS_SQL),
    (tl.word_frequency_sorted, tl.WORD_FREQUENCY_SORTED_SQL),
    (tl.top_words, tl.TOP_WORDS_SQL),
    (tl.top_words_per_file, tl.TOP_WORDS_PER_FILE_SQL),
    (tl.word_index, tl.WORD_INDEX_SQL),
    (tl.char_frequency, tl.CHAR_FREQUENCY_SQL),
    (tl.tail_pattern_count, tl.TAIL_PATTERN_COUNT_SQL),
    (tl.count_matching_ends, tl.COUNT_MATCHING_ENDS_SQL),
    (tl.occurs_early, tl.OCCURS_EARLY_SQL),
    (tl.sort_by_last_element, tl.SORT_BY_LAST_ELEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_matches_sql(job(spark, root), root, sql)
