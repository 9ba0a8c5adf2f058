"""Small tables that the corpus tests build."""

DOCS_SCHEMA = "doc_id long, text string, source string, size string, kept int, component_id string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, or given as {doc_id: text}, with columns named like the operators' own."""
    items = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    rows = [(i, t, sources[n] if sources else "a", "x", 7, "c", None if t is None else len(t)) for n, (i, t) in enumerate(items)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def odd_documents(spark):
    """NULLs in every column, empty and blank texts, one very long text, and repeated rows."""
    long = " ".join(f"word{i % 997}{'.' if i % 9 == 0 else ''}" for i in range(60_000))
    rows = [(0, None, None, None, None, None, None), (1, "", "a", "x", 1, "c", 0), (2, " \n\t ", "b", "x", 1, "c", 4),
            (3, long, "a", "x", 1, "c", len(long)), (4, "one word", "", "x", 1, "c", 8), (4, "one word", "", "x", 1, "c", 8),
            (None, "nobody's text", "a", "x", 1, "c", 13)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)
