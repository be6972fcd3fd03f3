"""Small document tables with odd rows, made up for the tests."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two  spaces", " the cat's 12,5 end. ", "Ünï é́ ŒÎ İSTANBUL ΣΑΣ", "<|endoftext|> plain <|endoftext|>",
    "x\x1c y", "日本語 テキスト 👩‍👩‍👧", "a \nb", "don't!! ?? #1", "same text", "same text", "long " * 5000, "longer word" * 3000,
]


def odd_documents(spark):
    """Odd texts with a null id, a repeated row and extra columns named like results."""
    rows = [(i * 3, t, 0.5, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (39, "same text", 0.5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, start string").repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
