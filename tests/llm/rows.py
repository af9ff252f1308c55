"""Small document rows made up for the tests, odd ones included."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = ("The harbour lay quiet before dawn and the boats rocked against the old stone wall. "
         "Nobody had seen the keeper since the storm, though his lamp still burned upstairs. ")


def documents(spark, texts):
    """Rows with ids from 0, or from (id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in pairs], DOCUMENTS)


ODD_TEXTS = [None, "", " ", "\n\n", "   two  gaps \n\n here ", "naïve ÉCOLE über Straße", "日本語のテキスト", "😀 emoji 😀", "don't 'quote' it's",
             "word" * 500, " hard space \x1c", "<|endoftext|> inside <|endoftext|>", "a\r\nb\t c", "Ünï 123 ٣٤ x²", PROSE, PROSE]
