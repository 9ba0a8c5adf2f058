"""Column expressions used by the jobs; all run JVM-side, no Python UDFs."""

from quarry.functions.casts import lenient_int, plain_decimal
from quarry.functions.text import (
    UNICODE_SPACE_RUN,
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
from quarry.functions.scraped import share_count, strip_blank, url_host, url_param

__all__ = [
    "lenient_int", "plain_decimal", "UNICODE_SPACE_RUN", "code_points",
    "count_matching_ends", "first_tokens_contain", "jvm_space_tokens",
    "sql_space_tokens", "tail_pattern_count", "top_code_label", "whitespace_tokens",
    "share_count", "strip_blank", "url_host", "url_param",
    
]
