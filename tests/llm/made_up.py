"""Documents made up for tests."""

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, score string, size string, fingerprint string, keep string, __slot string, __at string, __row string")
PROSE = "the quick brown fox jumps over the lazy dog while nobody in the village looks"


def documents(spark, rows):
    """``rows`` of (doc_id, text, lang, source), with columns whose names operations use too."""
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), "a", "b", "c", "d", "e", "f", "g", "h")
         for i, text, lang, source in rows], SCHEMA)
